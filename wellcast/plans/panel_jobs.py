"""Jobs that build the prepared panel and read it back.

``prepared_panel`` runs the cleaning pipeline once per session and input,
writes the panel and the quarantined lines as tables under the session's
output folder, and hands later jobs the written panel.  Reading the written
table starts every report from compact Parquet instead of re-running the
cleaning plan, and survives lost executors.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code
from wellcast.operators import describe
from wellcast.operators.cleaning import accepted_lines, classify_lines, latest_revision, rejected_lines
from wellcast.operators.ordering import fill_down_global
from wellcast.operators.panel import panel_from_revisions, station_dictionary
from wellcast.sources import tables
from wellcast.sources.csv_panel import read_panel_csv
from wellcast.storage import write_table

_lock = threading.RLock()
_built: dict[tuple, object] = {}


def once_per_input(spark: SparkSession, tables_dir: str, what: str, build: Callable, reads: tuple[str, ...] = ("readings",)):
    """What ``build()`` returned when it was first called in this session for the tables named in ``reads`` as they are now.

    A changed table is told by its rows and its files' times, on any storage.
    """
    files = [tables.read_table(spark, tables_dir, name).agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
             for name in reads]
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), what, *map(tuple, files))
    with _lock:
        if key not in _built:
            _built[key] = build()
        return _built[key]


def build_prepared_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean ``readings`` and write ``(panel, quarantine)`` tables; return them read back."""
    classified = write_table(classify_lines(tables.readings(spark, tables_dir)), "classified_lines")
    quarantine = write_table(rejected_lines(classified), "quarantine")
    accepted = accepted_lines(classified)
    return write_table(panel_from_revisions(latest_revision(accepted), accepted), "panel"), quarantine


def prepared_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return once_per_input(spark, tables_dir, "panel", lambda: build_prepared_tables(spark, tables_dir))


def prepared_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared panel of ``tables_dir``'s readings (built once per session)."""
    return prepared_tables(spark, tables_dir)[0]


# --- jobs -----------------------------------------------------------------

def prepare_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw return lines to the clean monthly panel (also writes the quarantine table)."""
    return prepared_panel(spark, tables_dir)


def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected return lines with the reason, as written by the panel build."""
    return prepared_tables(spark, tables_dir)[1]


def station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dictionary: name and 0-based code-point rank."""
    return station_dictionary(prepared_panel(spark, tables_dir))


def list_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct panel stations in code-point order."""
    return prepared_panel(spark, tables_dir).select("station").distinct().orderBy("station")


def sorted_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel in canonical order: station code, year, month."""
    return prepared_panel(spark, tables_dir).orderBy("station_encoded", "year", "month")


def series_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row position in time and series length for every panel row."""
    return describe.series_position(prepared_panel(spark, tables_dir)).select("station", "date", "t", "n")


def single_station_history(spark: SparkSession, tables_dir: str, station: str | None = None) -> DataFrame:
    """Monthly history of one station (verbatim name).

    Without a name, the first station in sorted order is shown, as a
    selection list would preselect it.
    """
    panel = prepared_panel(spark, tables_dir)
    if station is None:
        first = panel.agg(F.min("station").alias("s"))
        chosen = panel.join(first, panel["station"] == first["s"], "left_semi")
    else:
        chosen = panel.where(F.col("station") == F.lit(station))
    return chosen.select("date", "surface", "borehole")


def history_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.history_eligibility(prepared_panel(spark, tables_dir))


def monthly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.monthly_gaps(prepared_panel(spark, tables_dir))


def unregistered_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel stations whose verbatim name matches no registered plant."""
    panel = prepared_panel(spark, tables_dir)
    registry = tables.plants(spark, tables_dir).select("station")
    counts = panel.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(registry, "station", "left_anti")


def panel_from_csv(spark: SparkSession, path: str, whole_file_fill: bool = False) -> DataFrame:
    """Prepared panel from panel CSV files (``Year, Month, Station, Surface, Borehole``, in any order).

    Blank station and year cells take the value above them in file order.
    With ``whole_file_fill`` every blank cell, measures included, takes the
    value above it in file order, across stations (the behaviour of a plain
    spreadsheet fill); otherwise measures are filled within each station in
    date order.  Lines that can't be used are written as a table with file, line
    number and reason; when a station-month appears twice, the later line in file
    order wins.  Codes, lags and dates are then added as for return lines.
    """
    raw = write_table(read_panel_csv(spark, path), "csv_lines")
    fill_cols = ["station", "year", "month", "surface", "borehole"] if whole_file_fill else ["station", "year"]
    lines = fill_down_global(raw.where("reason is null"), fill_cols, ["file", "line_no"]).withColumn("month", month_code("month"))
    reason = (F.when(F.col("station").isNull(), F.lit("missing_station")).when(F.col("year").isNull(), F.lit("missing_year"))
              .when(F.col("month").isNull(), F.lit("bad_month")))
    lines = write_table(lines.withColumn("reason", reason), "csv_panel_lines")
    unused = raw.where("reason is not null").unionByName(lines.withColumn("month", F.col("month").cast("string")).where("reason is not null"))
    write_table(unused.select("file", "line_no", "reason"), "csv_quarantine")
    last = lines.where("reason is null").groupBy("station", "year", "month").agg(
        F.max_by(F.struct("surface", "borehole"), F.struct("file", "line_no")).alias("_v"))
    return panel_from_revisions(last.select("station", "year", "month", "_v.surface", "_v.borehole"))
