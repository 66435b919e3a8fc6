"""From raw return lines to accepted lines and their latest revisions.

Return files arrive dirty: some files were loaded twice, some lines leave
the station or year blank (meaning "same as the line above" in that file),
months come in many spellings, and corrected files re-issue the same
station-months later.  These operators fix what can be fixed, set the rest
aside with a reason, and keep the latest revision of every station-month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code, nan_to_null
from wellcast.operators.ordering import BLOCK, dealt_by_block, fill_down

LINE_KEY = ["submission_id", "line_no"]
REVISION_ORDER = ["received_at", "submission_id", "line_no"]


def drop_copies(readings: DataFrame, order: Sequence[str] = LINE_KEY) -> DataFrame:
    """Drop exact repeated rows.

    Lines equal in file and line number are copies of one loaded line, so
    after this there is one row per (submission_id, line_no).  Copies are neighbours
    once rows are sorted, first by ``order``, which a later step in that order
    needs as well.  Spark takes NaN for equal to NaN and NULL to NULL here.
    """
    columns = [*order, *[c for c in readings.columns if c not in order]]
    after = F.lead(F.lit(1)).over(Window.partitionBy(*columns).orderBy(columns[0]))
    return readings.withColumn("_after", after).where(F.col("_after").isNull()).select(*readings.columns)


def measures_as_null(df: DataFrame, cols=("surface", "borehole")) -> DataFrame:
    """Turn NaN measures into NULL."""
    return df.select(*[nan_to_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_within_file(lines: DataFrame, cols=("station", "year"), raw: DataFrame | None = None) -> DataFrame:
    """A blank station or year takes the nearest earlier non-NULL value in its file.

    ``raw`` (the lines before dropping copies) lets the cross-block carry be
    summarised from a narrow scan instead of the deduplicated rows.
    """
    summary = None if raw is None else raw.select("submission_id", "line_no", *cols)
    return fill_down(lines, list(cols), ["submission_id"], "line_no", summarise=summary)


def classify_lines(readings: DataFrame) -> DataFrame:
    """Deduplicated, filled lines with ``month_code`` and a rejection ``reason``.

    ``reason`` is NULL for accepted lines, else ``missing_station``,
    ``missing_year`` or ``bad_month`` (first that applies).
    """
    raw = readings.select("submission_id", "line_no", "station", "year", "month", "surface", "borehole",
                          "received_at")
    # Copies are in the same block, so one shuffle and one sort serve both steps.
    lines = measures_as_null(drop_copies(dealt_by_block(raw, ["submission_id"], "line_no"), ["submission_id", BLOCK, "line_no"]))
    filled = fill_within_file(lines, raw=raw)
    code = month_code("month")
    reason = (F.when(F.col("station").isNull(), F.lit("missing_station"))
              .when(F.col("year").isNull(), F.lit("missing_year"))
              .when(code.isNull(), F.lit("bad_month")))
    return filled.withColumn("month_code", code).withColumn("reason", reason)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("submission_id", "line_no", "reason")


def accepted_lines(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("station", "year", F.col("month_code").alias("month"), "surface", "borehole",
                    "submission_id", "line_no", "received_at"))


def valid_lines(readings: DataFrame) -> DataFrame:
    """Lines with a station, a year and a valid month, without the in-file fill.

    NaN measures become NULL; ``month`` is the code.  Copied lines are kept:
    they are identical and tie exactly in revision order, so the revision
    aggregates that consume these lines (``max_by``, ``min_by``, distinct
    file counts) give the same result and collapse them map-side, without a
    separate deduplication shuffle.
    """
    lines = measures_as_null(readings)
    return (lines.withColumn("month", month_code("month"))
            .where(F.col("station").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
            .select("station", "year", "month", "surface", "borehole",
                    "submission_id", "line_no", "received_at"))


def latest_revision(lines: DataFrame, key=("station", "year", "month"), dealt_by: int = 1) -> DataFrame:
    """One row per station-month: the line with the latest received_at, then
    the larger submission_id, then the larger line_no.

    Rows are dealt by the first ``dealt_by`` columns of the key and sorted once.  A later
    step on what these have in common, in the order of the key, needs no other shuffle or sort.
    """
    key = list(key)
    payload = [c for c in lines.columns if c not in key]
    order = [*REVISION_ORDER, *[c for c in payload if c not in REVISION_ORDER]]
    after = F.lead(F.lit(1)).over(Window.partitionBy(*key).orderBy(*order))
    return lines.repartition(*key[:dealt_by]).withColumn("_after", after).where(F.col("_after").isNull()).select(*key, *payload)
