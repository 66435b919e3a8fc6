"""Parse uploaded CSV lines into typed readings using each file's own header.

Files differ in header spelling and column order; fields are matched by
normalised header name.  Lines that cannot be read are set aside with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code, strip_whitespace
from wellcast.operators.audit import header_columns

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Header names that mean the same column.
HEADER_SYNONYMS = {"bore_hole": "borehole"}


def canonical_names(cols: Column) -> Column:
    """Replace header synonyms by the canonical column name."""
    synonyms = F.create_map(*[F.lit(x) for pair in HEADER_SYNONYMS.items() for x in pair])
    return F.transform(cols, lambda c: F.coalesce(F.try_element_at(synonyms, c), c))


def parse_upload_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` from ``upload_id, line_no, line`` rows.

    ``rows``: ``upload_id, line_no, year, month, station, surface, borehole``.
    ``rejected``: ``upload_id, line_no, reason`` with reason ``field_count``,
    ``bad_year`` or ``bad_month``.  Blank lines are skipped.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("upload_id", canonical_names(header_columns(F.col("line"))).alias("_cols")))
    data = lines.where((F.col("line_no") > 1) & (strip_whitespace(F.regexp_replace("line", "\r$", "")) != ""))
    joined = data.join(headers, "upload_id")
    fields = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)
    joined = joined.withColumn("_f", fields)

    def raw(name: str) -> Column:
        return F.try_element_at(F.col("_f"), F.nullif(F.array_position(F.col("_cols"), F.lit(name)), F.lit(0)).cast("int"))

    def cell(name: str) -> Column:
        v = strip_whitespace(raw(name))
        return F.when(v != "", v)

    year_txt, month_txt = cell("year"), cell("month")
    year = F.when(year_txt.rlike(_DIGITS), year_txt.try_cast("int"))
    month = month_code(month_txt)

    def number(name: str) -> Column:
        v = cell(name)
        return F.when(v.rlike(_DECIMAL), v.try_cast("double"))

    station_raw = raw("station")
    station = F.when(strip_whitespace(station_raw) != "", station_raw)
    reason = (F.when(F.size("_f") != F.size("_cols"), F.lit("field_count"))
              .when(year.isNull(), F.lit("bad_year"))
              .when(month.isNull(), F.lit("bad_month")))
    parsed = joined.select("upload_id", "line_no", year.alias("year"), month.alias("month"),
                           station.alias("station"), number("surface").alias("surface"),
                           number("borehole").alias("borehole"), reason.alias("reason"))
    rows = parsed.where(F.col("reason").isNull()).drop("reason")
    rejected = parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")
    return rows, rejected
