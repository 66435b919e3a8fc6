"""Reading the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def groups_for(docs: DataFrame, group_bytes: int, least: int) -> int:
    """In how many groups to deal the words of ``docs`` (``text``), so that a group's share stays near ``group_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least, -(-total // group_bytes))
