"""Audit jobs over the raw return lines, the submitted files and the uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast.operators import audit
from wellcast.plans.panel_jobs import prepared_panel
from wellcast.sources import tables


def month_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.month_codes(tables.readings(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.exact_duplicate_rows(tables.readings(spark, tables_dir))


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.validate_submissions(tables.submissions(spark, tables_dir), tables.readings(spark, tables_dir))


def restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.restatement_report(tables.readings(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.station_name_variants(tables.readings(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.normalize_headers(tables.upload_lines(spark, tables_dir))


def forward_fill_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.forward_fill_file_order(tables.readings(spark, tables_dir))


def lag_features_across_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.lag_features_across_series(prepared_panel(spark, tables_dir))


def late_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each utility's monthly return files that arrived late."""
    return audit.late_returns(tables.submissions(spark, tables_dir))
