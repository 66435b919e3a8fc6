"""Where jobs write their tables and checkpoints.

Jobs write intermediate and result tables under one root folder.  On a
cluster that root must be shared storage, so it is read from the session:
``wellcast.output.dir`` if set, else ``spark.checkpoint.dir``.  Each written
table gets its own fresh folder so concurrent or repeated runs never clobber
each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "wellcast.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, taken from the session configuration."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/wellcast-tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back.

    Reading the written table back cuts the lineage: later stages restart
    from the files, not from the whole upstream plan, which also keeps a
    lost executor from forcing a recomputation from the raw input.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


class StoredTable:
    """A Parquet table that jobs add to over many runs; it is there, empty, from the first use on.

    With ``partition_by`` it has a folder for each partition, which can be replaced.
    With ``sort_by`` each file is sorted, so that a filter on these columns skips
    most of it by its statistics.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path, schema
        self.partition_by, self.sort_by = list(partition_by), list(sort_by)
        self.add(spark.createDataFrame([], schema))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, rows: DataFrame) -> None:
        ordered = rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        ordered.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the partitions that they belong to; others stay as they are."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.path))


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
