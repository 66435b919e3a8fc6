"""Seasonal decomposition jobs and the historical report of every station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import describe, seasonal
from wellcast.plans.panel_jobs import prepared_panel
from wellcast.storage import write_table


def _decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.seasonal_decompose(prepared_panel(spark, tables_dir))


def moving_average_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = seasonal.eligible_rows(prepared_panel(spark, tables_dir))
    return seasonal.moving_average_trend(rows).select("station", "date", "trend")


def seasonal_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = seasonal.eligible_rows(prepared_panel(spark, tables_dir))
    return seasonal.seasonal_indices(seasonal.moving_average_trend(rows)).select(
        "station", F.col("phase").cast("int").alias("phase"), "seasonal")


def seasonal_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of each eligible station, written as a table."""
    dec = write_table(_decomposition(spark, tables_dir), "decomposition")
    return dec.select("station", "date", "observed", "trend", "seasonal", "resid")


def seasonal_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.seasonal_extremes(_decomposition(spark, tables_dir))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.trend_direction(_decomposition(spark, tables_dir))


def historical_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station: summary, slopes, variability and, where the
    history allows, the seasonal pattern and trend direction.

    Also writes the decomposition, the yearly summary and the findings
    tables that the report's detail views read.
    """
    panel = prepared_panel(spark, tables_dir)
    write_table(describe.annual_summary(panel), "annual_summary")
    write_table(describe.series_insights(panel), "findings")
    dec = write_table(seasonal.seasonal_decompose(panel), "decomposition")

    pos = describe.series_position(panel)
    stats = pos.groupBy("station").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("surface").alias("surface_mean"), F.avg("borehole").alias("borehole_mean"),
        describe.slope("surface").alias("surface_slope"),
        describe.slope("borehole").alias("borehole_slope"),
        F.stddev_samp("surface").alias("_std"))
    stats = stats.select(
        "*", F.try_divide(F.col("_std"), F.col("surface_mean")).alias("cv"),
        F.when(describe.is_highly_variable("surface_mean", "_std"), F.lit("high"))
        .otherwise(F.lit("stable")).alias("variability_label"))
    pattern = seasonal.seasonal_extremes(dec).join(
        seasonal.trend_direction(dec).select("station", F.col("direction").alias("trend_direction")), "station")
    out = stats.join(pattern, "station", "left")
    return out.select("station", "first_year", "last_year", "n_rows", "surface_mean", "borehole_mean",
                      "surface_slope", "borehole_slope", "cv", "variability_label", "peak_month",
                      "trough_month", "amplitude", "trend_direction")


def seasonal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of eligible stations whose decomposition residual is unusually large."""
    return seasonal.seasonal_anomalies(_decomposition(spark, tables_dir))
