"""Read monthly panel CSV files: ``Year, Month, Station, Surface, Borehole``
with a header in any spelling and order, and space-padded numbers.

Files are read as text lines, and each file's columns are found by its own header.
A malformed cell becomes NULL; a line that doesn't fit its header is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.columns import nan_to_null, strip_whitespace
from wellcast.operators.audit import header_columns
from wellcast.operators.uploads import canonical_names
from wellcast.sources.uploads import number_lines

COLUMNS = ["year", "month", "station", "surface", "borehole"]
#: A comma outside quotes: an even number of quotes follows it.
_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def normalize_column_names(names: list[str]) -> list[str]:
    """Strip, lower-case and replace spaces with underscores; reject collisions."""
    out = [n.strip().lower().replace(" ", "_") for n in names]
    dupes = sorted({n for n in out if out.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalisation: {dupes}")
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name."""
    return df.toDF(*normalize_column_names(df.columns))


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Panel rows from the CSV files at ``path`` (file or folder), with ``file, line_no`` and ``reason``.

    ``year`` becomes an integer, ``surface`` and ``borehole`` doubles (NaN as NULL);
    ``month`` and ``station`` stay text, with an empty cell as NULL.  ``reason`` is
    NULL, ``bad_header`` for lines of a file without one of the columns or with one
    twice, or ``field_count``.  Blank lines are skipped.  A missing path raises.
    """
    lines = number_lines(spark.read.schema("line STRING").text(path)).withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = lines.where("line_no = 1").select("file", canonical_names(header_columns(F.regexp_replace("line", '"', ""))).alias("_names"))
    rows = lines.where((F.col("line_no") > 1) & (strip_whitespace("line") != "")).join(headers, "file").withColumn("_cells", F.split("line", _COMMA, -1))

    def cell(name: str) -> Column:
        text = F.try_element_at("_cells", F.nullif(F.array_position("_names", F.lit(name)), F.lit(0)).cast("int"))
        text = F.when(text.rlike('^".*"$'), F.regexp_replace(F.regexp_replace(text, '^"|"$', ""), r'\\"|""', '"')).otherwise(text)
        return F.when(strip_whitespace(text) != "", text)

    def number(name: str, kind: str) -> Column:
        value = strip_whitespace(cell(name)).try_cast(kind)
        return nan_to_null(value) if kind == "double" else value

    once = F.lit(True)
    for name in COLUMNS:
        once &= F.size("_names") - F.size(F.array_remove("_names", name)) == 1
    reason = F.when(~once, F.lit("bad_header")).when(F.size("_cells") != F.size("_names"), F.lit("field_count"))
    return rows.select("file", "line_no", number("year", "int").alias("year"), cell("month").alias("month"), cell("station").alias("station"),
                       number("surface", "double").alias("surface"), number("borehole", "double").alias("borehole"), reason.alias("reason"))
