"""Jobs on registered plants: their gapless monthly series and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import plant_series, regional
from wellcast.operators import plants as by_plant
from wellcast.plans.panel_jobs import once_per_input
from wellcast.sources import tables
from wellcast.storage import write_table


def plant_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of each plant and month; readings that can't be used are written with the reason."""
    def build() -> DataFrame:
        matched = write_table(by_plant.match_plants(tables.readings(spark, tables_dir), tables.plants(spark, tables_dir)), "plant_readings")
        write_table(matched.where(F.col("reason").isNotNull()).select("submission_id", "line_no", "reason"), "plant_quarantine")
        return write_table(by_plant.plant_months(matched), "plant_months")

    return once_per_input(spark, tables_dir, "plant_months", build, ("readings", "plants"))


def plant_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gapless monthly series per registered plant, written as a table."""
    return once_per_input(spark, tables_dir, "plant_panel",
                          lambda: write_table(by_plant.plant_panel(plant_months(spark, tables_dir)), "plant_panel"), ("readings", "plants"))


def regional_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly production of the country, each region and each utility."""
    return by_plant.regional_production(plant_panel(spark, tables_dir), tables.plants(spark, tables_dir), tables.utilities(spark, tables_dir))


def plant_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, season and remainder of each plant's surface production; peak and low months are written beside it."""
    def build() -> DataFrame:
        seasons = write_table(plant_series.plant_seasons(plant_months(spark, tables_dir)), "plant_seasons")
        write_table(plant_series.seasonal_peaks(seasons), "plant_seasonal_peaks")
        return seasons

    return once_per_input(spark, tables_dir, "plant_seasons", build, ("readings", "plants"))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a plant's surface production jumped to another level."""
    return plant_series.level_shifts(plant_seasons(spark, tables_dir))


def _last_year(panel: DataFrame) -> int | None:
    return panel.agg(F.max(F.year("date"))).first()[0]


def regional_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast surface production for two years at all levels.

    A forecast of the last two years made in the same way is compared with what
    came; its errors by level are written as a table.
    """
    panel, plants, utilities = plant_panel(spark, tables_dir), tables.plants(spark, tables_dir), tables.utilities(spark, tables_dir)
    last = F.lit(_last_year(panel)).cast("int")
    past = regional.plant_forecast(panel, last - 2)
    write_table(regional.level_errors(past, panel, plants, utilities), "regional_errors")
    return write_table(regional.add_levels(regional.plant_forecast(panel, last), plants, utilities), "regional_forecast")


def borehole_supply_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra borehole water that covers each utility's forecast surface shortfall; the plants' forecasts are written beside it."""
    panel = plant_panel(spark, tables_dir)
    fc = write_table(regional.plant_forecast(panel, F.lit(_last_year(panel)).cast("int")), "plant_forecasts")
    return regional.borehole_supply(fc, panel, tables.plants(spark, tables_dir))
