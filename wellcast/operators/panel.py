"""The prepared monthly panel: one row per station and month.

Columns: station, year, month (0..11), surface, borehole, station_encoded,
surface_lag_1, surface_lag_2, date.  Every analysis and model reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.operators.cleaning import (
    accepted_lines,
    classify_lines,
    latest_revision,
    rejected_lines,
)
from wellcast.operators.ordering import global_row_index

PANEL_COLUMNS = ["station", "year", "month", "surface", "borehole", "station_encoded",
                 "surface_lag_1", "surface_lag_2", "date"]


def series_window(key: str = "station", order=("year", "month")):
    return Window.partitionBy(key).orderBy(*order)


def month_start(year="year", month="month"):
    """First day of a month from a year and a zero-based month code."""
    y, m = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return F.when(y.between(1, 9999) & m.between(0, 11), F.make_date(y, m + 1, F.lit(1)))


def station_dictionary(df: DataFrame, col: str = "station", code: str = "station_code") -> DataFrame:
    """Distinct values of ``col`` with their 0-based rank in code-point order.

    Spark compares strings by UTF-8 bytes, which orders them by code point.
    The ranking is distributed: see ``global_row_index``.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = global_row_index(distinct, [col], code)
    return ranked.select(col, F.col(code).cast("int").alias(code))


def fill_series(df: DataFrame, cols=("surface", "borehole"), key: str = "station",
                order=("year", "month")) -> DataFrame:
    """A NULL measure takes the series' last earlier non-NULL value; leading NULLs stay."""
    running = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(running).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def add_lags(df: DataFrame, col: str = "surface", lags=(1, 2), key: str = "station",
             order=("year", "month"), fill: float | None = 0.0) -> DataFrame:
    """``<col>_lag_<k>``: the value k rows earlier in the series (rows, not months).

    With ``fill`` set, a missing or NULL lag becomes that value.
    """
    w = series_window(key, order)
    out = df
    for k in lags:
        lagged = F.lag(col, k).over(w)
        if fill is not None:
            lagged = F.coalesce(lagged, F.lit(float(fill)))
        out = out.withColumn(f"{col}_lag_{k}", lagged)
    return out


def panel_from_revisions(latest: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Panel rows from one latest revision per station-month.

    ``lines`` may name the lines that the revisions were chosen from; the stations
    are then listed from them, without choosing the revisions a second time.
    """
    series = fill_series(latest.select("station", "year", "month", "surface", "borehole"))
    series = add_lags(series).withColumn("date", month_start())
    codes = station_dictionary(latest if lines is None else lines, "station", "station_encoded")
    return series.join(codes, "station").select(*PANEL_COLUMNS)


def prepare_panel(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean raw return lines into ``(panel, rejected)``.

    Steps: drop copied lines; fill blank station and year within each file;
    reject lines still lacking them or with an invalid month; keep the latest
    revision of each station-month; fill NULL measures forward within each
    station; add the global station code, two lags and the month's date.
    ``rejected`` holds ``submission_id, line_no, reason``.
    """
    classified = classify_lines(readings)
    accepted = accepted_lines(classified)
    return panel_from_revisions(latest_revision(accepted), accepted), rejected_lines(classified)
