"""Readers for the Parquet tables a deployment keeps in one folder.

``tables_dir`` holds one ``<name>.parquet`` per table.  Readers only declare
the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines as loaded: one row per data line of a monthly return file."""
    return read_table(spark, tables_dir, "readings")


def plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plants")


def utilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "utilities")


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines")
