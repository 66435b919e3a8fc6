"""Supply planning by plant, utility, region and country, with forecasts that add up.

Only plants are forecast.  Every other level is a sum of the same plants, kept in
decimals, so all levels agree in every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.plants import add_utilities, level_name

AMOUNT = "decimal(38,6)"
LEVELS = ["region", "utility_code", "plant_id"]


def plant_forecast(panel: DataFrame, last_year: Column) -> DataFrame:
    """Surface production of each plant in the 24 months after ``last_year``: its mean of that calendar month
    in the last two years, or its mean of all their months if that one has none.

    Plants without a value in ``last_year`` are left out.
    """
    recent = panel.where(F.year("date").between(last_year - 1, last_year) & F.col("surface").isNotNull())
    months = recent.groupBy("plant_id", F.month("date").alias("month")).agg(
        F.sum("surface").alias("total"), F.count(F.lit(1)).alias("n"), F.max(F.year("date")).alias("latest"))
    plants = months.groupBy("plant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.col("total") / F.col("n")))).alias("means"),
        (F.sum("total") / F.sum("n")).alias("mean"), F.max("latest").alias("latest")).where(F.col("latest") == last_year)
    ahead = plants.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"))
    month = F.col("k") % 12 + 1
    return ahead.select("plant_id", F.make_date(last_year + 1 + F.floor(F.col("k") / 12).cast("int"), month, F.lit(1)).alias("date"),
                        F.coalesce(F.try_element_at("means", month), "mean").cast(AMOUNT).alias("surface"))


def add_levels(fc: DataFrame, plants: DataFrame, utilities: DataFrame, amounts: tuple[str, ...] = ("surface",)) -> DataFrame:
    """Plant rows summed up by utility, region and country: ``level, region, utility_code, plant_id, date, plants`` and the amounts."""
    date, *keys = (F.col(c) for c in ("date", *LEVELS))
    sets = [[date, *keys[:n]] for n in range(len(keys) + 1)]
    found = add_utilities(fc, plants, utilities).groupingSets(sets, date, *keys).agg(
        level_name(*LEVELS).alias("level"), F.count(F.lit(1)).alias("plants"), *[F.sum(F.col(a).cast(AMOUNT)).alias(a) for a in amounts])
    return found.select("level", *LEVELS, "date", "plants", *[F.col(a).cast("double").alias(a) for a in amounts])


def level_errors(fc: DataFrame, panel: DataFrame, plants: DataFrame, utilities: DataFrame) -> DataFrame:
    """Root mean squared error of a past forecast by level; months without a value are left out for the plant."""
    both = fc.join(panel.select("plant_id", "date", F.col("surface").alias("actual")).where("actual is not null"), ["plant_id", "date"])
    err = F.col("surface") - F.col("actual")
    rmse = F.sqrt(F.avg(err * err))
    # Higher levels are sums of the plants' own forecasts, so the two errors are the same.
    return add_levels(both, plants, utilities, ("surface", "actual")).groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), rmse.alias("rmse"), rmse.alias("rmse_of_plant_sums"))


def borehole_supply(fc: DataFrame, panel: DataFrame, plants: DataFrame) -> DataFrame:
    """How much extra borehole water would cover each utility's forecast shortfall, and how much its plants can deliver."""
    def mean(column: str) -> Column:
        return F.coalesce(F.avg(column), F.lit(0.0)).cast(AMOUNT)

    usual = panel.groupBy("plant_id").agg(mean("surface").alias("usual"), mean("borehole").alias("borehole"))
    registry = plants.select("plant_id", "utility_code", "source_type", F.nanvl("design_capacity", F.lit(None).cast("double")).alias("capacity"))
    left = F.greatest(F.col("capacity").cast(AMOUNT) - F.col("surface") - F.col("borehole"), F.lit(0))
    spare = F.when(F.col("source_type").isin("borehole", "mixed") & F.col("capacity").isNotNull(), left).otherwise(F.lit(0))
    by_month = fc.join(usual, "plant_id").join(registry, "plant_id").groupBy("utility_code", "date").agg(
        F.sum("usual").cast("double").alias("surface_mean"), F.sum("surface").cast("double").alias("surface_forecast"),
        F.sum(spare).cast("double").alias("spare"))
    planned = by_month.withColumn("shortfall", F.greatest(F.col("surface_mean") - F.col("surface_forecast"), F.lit(0.0))).withColumn(
        "extra_borehole", F.least("shortfall", "spare"))
    return planned.select("utility_code", "date", "surface_mean", "surface_forecast", "shortfall", "spare", "extra_borehole",
                          (F.col("shortfall") - F.col("extra_borehole")).alias("unmet"))
