"""Keep a current table of readings: one row per station-month holding its
latest revision.

Merging is "keep the later revision" per key, which is associative,
commutative and idempotent: applying batches in any split or order, or
applying one twice after a restart, gives the same table.  That property is
what lets batch and streaming refreshes recover from failures by simply
re-applying a batch.

Accepted lines are only ever added to a table of revisions.  The current table is
derived from it month by month, so a refresh that stops midway loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import nan_to_null
from wellcast.operators.cleaning import latest_revision, valid_lines
from wellcast.storage import StoredTable

#: Lines of one month that a task merges; a larger month is dealt to several.
PART_ROWS = 1_000_000
CURRENT_COLUMNS = ["station", "year", "month", "surface", "borehole", "submission_id", "line_no", "received_at"]


def revisions(readings: DataFrame) -> DataFrame:
    """Valid lines of a batch of readings in the current table's shape."""
    return valid_lines(readings).select(*CURRENT_COLUMNS)


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current rows updated by ``batch``: a stored row is replaced only by a later revision."""
    rows = batch if current is None else current.select(*CURRENT_COLUMNS).unionByName(batch)
    return latest_revision(rows).select(*CURRENT_COLUMNS)


def reading_versions(readings: DataFrame) -> DataFrame:
    """Every version of each station-month's reading, with the time in which it was the current one.

    A later reading with the same values starts no new version.  All windows share
    one partitioning and order, so the readings are shuffled once.
    """
    key = ["station", "year", "month"]
    in_order = Window.partitionBy(*key).orderBy("received_at", "submission_id", "line_no")
    after = F.lead("received_at").over(in_order)
    last_of_instant = revisions(readings).withColumn("_after", after).where(
        F.col("_after").isNull() | (F.col("_after") != F.col("received_at")))
    values = F.struct("surface", "borehole")
    changed = last_of_instant.withColumn("_before", F.lag(values).over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    return changed.select(*key, F.row_number().over(in_order).alias("version"), "surface", "borehole", "submission_id",
                          F.col("received_at").alias("valid_from"), after.alias("valid_to"))


def compare_with_current(uploads: DataFrame, current: DataFrame) -> DataFrame:
    """The last uploaded line of each station-month, the current reading, and how they compare."""
    key, measures = ["station", "year", "month"], ["surface", "borehole"]
    last = uploads.groupBy(*key).agg(F.max(F.struct("upload_id", "line_no", *[nan_to_null(c).alias(c) for c in measures])).alias("_u"))
    stored = current.select(*key, *[F.col(c).alias(f"current_{c}") for c in measures], F.lit(True).alias("_known"))
    same = F.lit(True)
    for c in measures:
        same &= F.col(c).eqNullSafe(F.col(f"current_{c}"))
    status = F.when(F.col("_known").isNull(), F.lit("new")).when(same, F.lit("same")).otherwise(F.lit("changed"))
    return last.select(*key, "_u.*").join(stored, key, "left").select(
        *key, "upload_id", "line_no", *measures, *[f"current_{c}" for c in measures], status.alias("status"))


class CurrentReadings:
    """The current readings under ``root``, as a plain Parquet table in a folder for each month."""

    def __init__(self, spark: SparkSession, root: str):
        kind = "station string, surface double, borehole double, submission_id long, line_no int, received_at timestamp, year int, month int"
        self.revisions = StoredTable(spark, f"{root}/revisions", kind + ", period int", sort_by=["period"])
        self.current = StoredTable(spark, f"{root}/current", kind, partition_by=["year", "month"])

    def apply(self, readings: DataFrame) -> None:
        """Merge return lines into the months that they report on; other months aren't touched."""
        lines = revisions(readings).withColumn("period", F.col("year") * 12 + F.col("month"))
        self.revisions.add(lines)
        # At most one row for each calendar month.
        periods = [row[0] for row in lines.select("period").distinct().collect()]
        if periods:
            known = self.revisions.read().where(F.col("period").isin(periods))
            most = known.groupBy("period").count().agg(F.max("count")).first()[0]
            # Rows are dealt and sorted as they are written, so the folders cost no shuffle of their own.
            part = F.pmod(F.xxhash64("station"), F.lit(-(-most // PART_ROWS)))
            latest = latest_revision(known.drop("period").withColumn("_part", part), ["year", "month", "_part", "station"], dealt_by=3)
            self.current.replace(latest.drop("_part"))

    def read(self) -> DataFrame:
        return self.current.read().select(*CURRENT_COLUMNS)
