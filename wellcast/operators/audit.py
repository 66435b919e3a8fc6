"""Data-quality audits of the raw return lines and uploads.

These reports show senders and stewards what the cleaning pipeline had to
fix: copied lines, files whose line count disagrees with their declaration,
restated station-months, station names spelled several ways, month
spellings and upload headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code, nan_to_null, strip_whitespace
from wellcast.operators.cleaning import LINE_KEY, REVISION_ORDER, valid_lines
from wellcast.operators.ordering import fill_down_global
from wellcast.storage import write_table


def month_codes(readings: DataFrame) -> DataFrame:
    """Every distinct month text (NULL included) with its code or NULL."""
    texts = readings.select("month").distinct()
    return texts.select(F.col("month").alias("month_text"), month_code("month").alias("month"))


def exact_duplicate_rows(readings: DataFrame) -> DataFrame:
    """Lines loaded more than once, with the number of copies.

    Rows equal in file and line number are copies of one line, so counting
    per (submission_id, line_no) counts exact copies; the count is a partial
    aggregate, so a hot line is reduced before the shuffle.
    """
    counts = readings.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def validate_submissions(submissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Per submitted file: distinct data lines, the most copies of any line,
    lines with an invalid month, and whether the declared count matches."""
    per_line = readings.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(month_code("month").isNull().cast("int")).alias("_bad"))
    per_file = per_line.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("data_lines"), F.max("_copies").alias("copies"),
        F.sum("_bad").cast("long").alias("invalid_month_lines"))
    joined = submissions.select("submission_id", "declared_rows").join(per_file, "submission_id", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    return joined.select(
        "submission_id", "declared_rows", data_lines.alias("data_lines"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
        F.coalesce(F.col("invalid_month_lines"), F.lit(0)).cast("long").alias("invalid_month_lines"),
        (F.col("declared_rows").cast("long") == data_lines).alias("count_matches"))


def restatement_report(readings: DataFrame) -> DataFrame:
    """Station-months reported in at least two files: the first and the latest
    values and whether they changed (NULL against a value is a change)."""
    lines = valid_lines(readings)
    order = F.struct(*REVISION_ORDER)
    values = F.struct("surface", "borehole")
    g = lines.groupBy("station", "year", "month").agg(
        F.countDistinct("submission_id").alias("files"),
        F.min_by(values, order).alias("_first"), F.max_by(values, order).alias("_latest"))
    g = g.where(F.col("files") >= 2)
    changed = ~(F.col("_first.surface").eqNullSafe(F.col("_latest.surface"))
                & F.col("_first.borehole").eqNullSafe(F.col("_latest.borehole")))
    return g.select("station", "year", "month", "files",
                    F.col("_first.surface").alias("first_surface"), F.col("_first.borehole").alias("first_borehole"),
                    F.col("_latest.surface").alias("latest_surface"),
                    F.col("_latest.borehole").alias("latest_borehole"), changed.alias("changed"))


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Names that differ only in case or edge white space, grouped by their folded key."""
    names = readings.where(F.col("station").isNotNull()).groupBy("station").agg(F.count(F.lit(1)).alias("_n"))
    keyed = names.withColumn("name_key", F.lower(strip_whitespace("station")))
    g = keyed.groupBy("name_key").agg(F.sort_array(F.collect_list("station")).alias("variants"),
                                      F.sum("_n").alias("n_rows"))
    return g.where(F.size("variants") >= 2)


def header_columns(header_line) -> F.Column:
    """Normalised column names of a CSV header line: drop a byte-order mark and a
    trailing carriage return, split on commas, strip, lower-case, spaces to '_'."""
    text = F.regexp_replace(F.regexp_replace(header_line, "^\\x{FEFF}", ""), "\r$", "")
    return F.transform(F.split(text, ",", -1),
                       lambda c: F.regexp_replace(F.lower(strip_whitespace(c)), " ", "_"))


def normalize_headers(upload_lines: DataFrame) -> DataFrame:
    """Per upload: its normalised column names and whether two of them collide."""
    headers = upload_lines.where(F.col("line_no") == 1).groupBy("upload_id").agg(F.min("line").alias("_line"))
    cols = header_columns(F.col("_line"))
    return headers.select("upload_id", cols.alias("columns"),
                          (F.size(F.array_distinct(cols)) < F.size(cols)).alias("collision"))


def forward_fill_file_order(readings: DataFrame) -> DataFrame:
    """Whole-table forward fill in (submission_id, line_no) order after dropping copies.

    Every NULL (NaN for the measures) takes the nearest non-NULL value above
    it, across stations and files; leading gaps stay NULL.  The order is cut
    into balanced ranges so no task holds more than one range.
    """
    lines = readings.select("submission_id", "line_no", "station", "year", "month",
                            nan_to_null("surface").alias("surface"),
                            nan_to_null("borehole").alias("borehole")).distinct()
    return fill_down_global(lines, ["station", "year", "month", "surface", "borehole"], LINE_KEY)


def lag_features_across_series(panel: DataFrame, lags=(1, 2)) -> DataFrame:
    """Lags whose gaps are filled down the whole panel in station-code, date order.

    Each station's first lags are taken from the previous station's last
    rows; only what precedes every value becomes 0.0.  Stations are filled by
    themselves first.  Then only their last values are carried from station to
    station, and only rows that still have a gap are joined to them.
    """
    w = Window.partitionBy("station").orderBy("date")
    until_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [f"surface_lag_{k}" for k in lags]
    lagged = panel.select("station", "station_encoded", "date", F.lead(F.lit(1)).over(w).isNull().alias("_last"),
                          *[F.lag("surface", k).over(w).alias(c) for k, c in zip(lags, cols)])
    filled = write_table(lagged.select("station", "station_encoded", "date", "_last", *[
        F.last(c, ignorenulls=True).over(until_now).alias(c) for c in cols]), "station_lags")
    ends = fill_down_global(filled.where("_last").select("station_encoded", *cols), cols, ["station_encoded"])
    # Codes are ranks, so the next station has the next code.
    before = ends.select((F.col("station_encoded") + 1).alias("station_encoded"), *[F.col(c).alias(f"_before_{c}") for c in cols])
    gap = F.greatest(*[F.col(c).isNull() for c in cols])
    carried = filled.where(gap).join(before, "station_encoded", "left").select(
        "station", "date", *[F.coalesce(c, f"_before_{c}", F.lit(0.0)).alias(c) for c in cols])
    return filled.where(~gap).select("station", "date", *cols).unionByName(carried)


def late_returns(submissions: DataFrame, months_late: int = 2) -> DataFrame:
    """Per utility and reported month: files, files arriving more than
    ``months_late`` whole months after the month ended, and their share."""
    period_start = F.make_date("period_year", "period_month", F.lit(1))
    due = F.add_months(period_start, months_late + 1)
    # Arrival instants are compared by their UTC calendar date, whatever the session time zone.
    arrived = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz")))
    late = arrived >= due
    g = submissions.groupBy("utility_code", "period_year", "period_month").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(late, F.lit(1))).alias("late_files"))
    return g.withColumn("late_share", F.col("late_files") / F.col("files"))
