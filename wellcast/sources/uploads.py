"""CSV return files sent through the upload form.

Uploads are kept as text lines (``upload_lines``).  ``write_upload_files``
lays them out as one CSV file per upload, the way they were sent, and
``read_upload_folder`` reads such a folder back with line numbers, ready for
parsing with each file's own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_upload_files(upload_lines: DataFrame, folder: str) -> None:
    """Write one CSV file per upload under ``folder/upload_id=<id>/``.

    All lines of an upload go to one task, sorted by line number, so each
    upload becomes exactly one file whose lines are in their original order.
    """
    (upload_lines.select("upload_id", "line_no", "line")
     .repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
     .select("upload_id", "line")
     .write.mode("errorifexists").partitionBy("upload_id").text(folder))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``upload_id, line_no, line`` for every text line of every file in ``folder``."""
    lines = spark.read.schema("line STRING, upload_id BIGINT").text(folder)
    return number_lines(lines).select("upload_id", "line_no", "line")


def number_lines(lines: DataFrame) -> DataFrame:
    """Text lines as read from files, with their ``file`` and ``line_no`` in it.

    No file has to fit into one task: the rows of each split of a file carry
    consecutive ids, so a row's number is the count of lines in earlier splits of
    its file plus its place in its own.
    """
    raw = lines.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id"))
    splits = raw.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    return raw.join(offsets, ["file", "_start"]).select(*lines.columns, "file", line_no.alias("line_no"))
