"""Readings by registered plant: matching names, one gapless monthly series per
plant, and production by region.

Return files write a plant's name in several ways.  Names are compared without
white space at their edges and in lower case.  A name that fits no plant or
several is set aside, with the reason, and never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code, nan_to_null, strip_edges
from wellcast.operators.cleaning import latest_revision
from wellcast.operators.panel import month_start

MONTH_KEY = ["plant_id", "year", "month"]


def name_key(name: Column | str) -> Column:
    """The form in which station names are compared."""
    return F.lower(strip_edges(name))


def match_plants(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Every reading with its ``plant_id``, or with the ``reason`` why it has none.

    Reasons: ``missing_station``, ``missing_year``, ``bad_month``, and
    ``unknown_plant`` or ``ambiguous_plant`` by the registry.  ``month`` is the
    zero-based code.
    """
    registry = plants.groupBy(name_key("station").alias("_name")).agg(F.count(F.lit(1)).alias("_n"), F.min("plant_id").alias("_plant"))
    code = month_code("month")
    reason = (F.when(F.col("station").isNull(), F.lit("missing_station"))
              .when(~F.coalesce(F.col("year").between(1, 9999), F.lit(False)), F.lit("missing_year"))
              .when(code.isNull(), F.lit("bad_month"))
              .when(F.col("_n").isNull(), F.lit("unknown_plant"))
              .when(F.col("_n") > 1, F.lit("ambiguous_plant")))
    return readings.join(registry, name_key("station") == F.col("_name"), "left").select(
        F.when(reason.isNull(), F.col("_plant")).alias("plant_id"), "year", code.alias("month"),
        nan_to_null("surface").alias("surface"), nan_to_null("borehole").alias("borehole"),
        "submission_id", "line_no", "received_at", reason.alias("reason"))


def plant_months(matched: DataFrame) -> DataFrame:
    """The latest reading of each plant and month, with its values as reported."""
    lines = matched.where(F.col("reason").isNull()).drop("reason")
    return latest_revision(lines, MONTH_KEY).select(*MONTH_KEY, "surface", "borehole")


def plant_panel(months: DataFrame) -> DataFrame:
    """One row per plant and calendar month from its first to its last reading.

    A month without a reading, or without a value in it, takes the plant's last
    earlier value.  Each reading is repeated up to the month before the next one,
    so months are filled in without a join to a calendar.
    """
    order = Window.partitionBy("plant_id").orderBy("_at")
    until_now = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.withColumn("_at", F.col("year") * 12 + F.col("month")).select(
        "plant_id", "_at", F.lead("_at").over(order).alias("_next"),
        *[F.last(c, ignorenulls=True).over(until_now).alias(c) for c in ("surface", "borehole")])
    every = filled.withColumn("_month", F.explode(F.sequence("_at", F.coalesce(F.col("_next") - 1, "_at"))))
    return every.select(
        "plant_id", month_start(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12).alias("date"),
        "surface", "borehole", (F.col("_month") == F.col("_at")).alias("reported"))


def add_utilities(df: DataFrame, plants: DataFrame, utilities: DataFrame) -> DataFrame:
    """Add each plant's ``utility_code`` and that utility's ``region``, NULL if it isn't listed."""
    regions = utilities.groupBy("utility_code").agg(F.min("region").alias("region"))
    owners = plants.select("plant_id", "utility_code").join(regions, "utility_code", "left")
    return df.join(owners, "plant_id", "left")


def level_name(*columns: str) -> Column:
    """What a row of grouping sets stands for: the innermost column that it isn't summed over, or the country."""
    name = F.lit("country")
    for column in columns:
        name = F.when(F.grouping(column) == 0, F.lit(column.removesuffix("_code").removesuffix("_id"))).otherwise(name)
    return name


def regional_production(panel: DataFrame, plants: DataFrame, utilities: DataFrame) -> DataFrame:
    """Monthly production of the country, each region and each utility.

    Plants are added up by utility once; the levels above are groupings of those
    sums.  Sums are exact decimals, so all levels have the same totals.
    """
    def total(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(38,6)")).alias(column)

    owned = add_utilities(panel, plants, utilities)
    by_utility = owned.groupBy("date", "region", "utility_code").agg(
        F.count(F.lit(1)).alias("plants"), F.count_if("reported").alias("reported"), total("surface"), total("borehole"))
    date, region, utility = (F.col(c) for c in ("date", "region", "utility_code"))
    levels = by_utility.groupingSets([[date], [date, region], [date, region, utility]], date, region, utility).agg(
        level_name("region", "utility_code").alias("level"), F.sum("plants").alias("plants"), F.sum("reported").alias("reported"),
        total("surface"), total("borehole"))
    return levels.select("level", "region", "utility_code", "date", "plants", "reported",
                         F.col("surface").cast("double").alias("surface"), F.col("borehole").cast("double").alias("borehole"))
