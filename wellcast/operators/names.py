"""Match misspelt station names to the plant registry.

Names that differ by at most two characters share one of their rarest runs of four
characters, as two edits change eight runs at most.  So names meet by their nine
rarest runs, and common words such as "Treatment Works" bring nothing together.
Short names may share no run; they meet by what is left when up to two characters
are taken out of each.  Only names that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.plants import name_key
from wellcast.storage import write_table

MAX_DISTANCE = 2
RUN = 4
#: Runs that two edits can change.
CHANGED = RUN * MAX_DISTANCE


def _runs(name: Column) -> Column:
    """The different runs of a name; none if it is too short."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name) - RUN + 1, F.lit(1)))
    return F.when(F.length(name) >= RUN, F.array_distinct(F.transform(places, lambda i: F.substring(name, i, F.lit(RUN))))).otherwise(
        F.array().cast("array<string>"))


def _without_one(name: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _shortened(name: Column) -> Column:
    """A name and what is left of it without one or two characters."""
    one = _without_one(name)
    return F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, _without_one))))


def _meeting_keys(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, key``: names within two edits of each other have a key in common."""
    runs = names.select("name", _runs(F.col("name")).alias("runs"))
    rarest = runs.select("name", F.explode("runs").alias("run")).join(counts, "run", "left").groupBy("name").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run"))), 1, CHANGED + 1).alias("rarest"))
    by_run = rarest.select("name", F.explode(F.transform("rarest", lambda r: F.concat(F.lit("r"), r["run"]))).alias("key"))
    few = runs.where(F.size("runs") <= CHANGED)
    by_rest = few.select("name", F.explode(F.transform(_shortened(F.col("name")), lambda s: F.concat(F.lit("s"), s))).alias("key"))
    return by_run.unionByName(by_rest)


def match_names(reported: DataFrame, plants: DataFrame) -> DataFrame:
    """The plants nearest to each reported name (``reported_id, reported_name``).

    ``distance`` is the number of characters to insert, delete or replace, NULL
    above two; ``candidates`` counts the plants at that distance, and ``plant_id``
    is set if there is only one.  A NULL name matches nothing.
    """
    registry = write_table(plants.where(F.col("station").isNotNull()).groupBy(name_key("station").alias("name")).agg(
        F.count(F.lit(1)).alias("plants"), F.min("plant_id").alias("plant_id")), "registry_names")
    asked = write_table(reported.where(F.col("reported_name").isNotNull()).select(name_key("reported_name").alias("name")).distinct(), "asked_names")
    counts = write_table(registry.select(F.explode(_runs(F.col("name"))).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n")), "name_runs")
    own = _meeting_keys(asked, counts)
    theirs = _meeting_keys(registry.select("name"), counts).withColumnRenamed("name", "other")
    met = own.join(theirs, "key").where(F.abs(F.length("name") - F.length("other")) <= MAX_DISTANCE).select("name", "other").distinct()
    apart = F.levenshtein("name", "other", MAX_DISTANCE)
    near = met.withColumn("distance", apart).where(F.col("distance") >= 0).join(registry.withColumnRenamed("name", "other"), "other")
    # A struct's smallest value goes by distance first; plants at larger distances aren't counted.
    by_distance = near.groupBy("name", "distance").agg(F.sum("plants").alias("candidates"), F.min("plant_id").alias("plant_id"))
    best = by_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates", "plant_id")).alias("b"))
    found = reported.select("reported_id", "reported_name", name_key("reported_name").alias("name")).join(best, "name", "left")
    return found.select("reported_id", "reported_name", F.col("b.distance").cast("int").alias("distance"),
                        F.coalesce("b.candidates", F.lit(0)).cast("long").alias("candidates"),
                        F.when(F.col("b.candidates") == 1, F.col("b.plant_id")).alias("plant_id"))
