"""Historical reports over every station: yearly statistics, trends,
variability, correlations and the combined historical analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast.operators import describe
from wellcast.operators.ranks import rank_correlation_matrix
from wellcast.plans.panel_jobs import prepared_panel
from wellcast.storage import write_table


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean, max, min and sample std per station, rounded to two places."""
    return describe.annual_summary(prepared_panel(spark, tables_dir))


def annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.annual_means(prepared_panel(spark, tables_dir))


def annual_means_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.annual_means_long(prepared_panel(spark, tables_dir))


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.series_summary(prepared_panel(spark, tables_dir))


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.linear_trend(prepared_panel(spark, tables_dir))


def variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.variability(prepared_panel(spark, tables_dir))


def series_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three findings per station, written as a table."""
    return write_table(describe.series_insights(prepared_panel(spark, tables_dir)), "findings")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.correlation_matrix(prepared_panel(spark, tables_dir))


def rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlations of the panel, which a few extreme months can't sway, for spotting monotonic relations."""
    return rank_correlation_matrix(prepared_panel(spark, tables_dir))


def approx_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel correlation matrix for very large panels.

    The exact matrix is already one scan with map-side partial moments, so
    it is as cheap as any sampled estimate and has no estimation error.
    """
    return describe.correlation_matrix(prepared_panel(spark, tables_dir))


def per_station_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.per_series_correlation(prepared_panel(spark, tables_dir))


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.approx_series_count(prepared_panel(spark, tables_dir))


def persistence_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.persistence_metrics(prepared_panel(spark, tables_dir))
