"""Uploaded CSV files: write each upload as a file, read the folder back with
line numbers, and parse every file by its own header."""

from __future__ import annotations

import tempfile

import pytest

from wellcast.operators.uploads import parse_upload_lines
from wellcast.plans.panel_jobs import panel_from_csv
from wellcast.sources.csv_panel import read_panel_csv
from wellcast.sources.uploads import read_upload_folder, write_upload_files


def test_uploads_round_trip_and_parse(spark):
    # Made-up upload files: a byte-order mark, carriage returns, a blank line,
    # a short line, bad year and month cells, padded numbers and a Station-first header.
    first = ["\ufeffYear,Month,Station,Surface,Bore Hole\r",
             "2013,  Jan,Plant A 01, 250.5 ,0\r",
             "\r",
             "2013,  Feb,Plant A 01,260.25\r",
             "20x3,  Mar,Plant A 01,1,2\r",
             "2013,jan,Plant A 01,1,2\r",
             "2013,  Apr,Plant A 01,abc,  \r"]
    second = ["Station , Year , Month,Surface,Borehole",
              "Plant B 02,2014,Dec,  7 ,8.5",
              "",
              "Plant B 02,2015,Jan,.5,-1"]
    rows = [(1, "u/one.csv", i + 1, line) for i, line in enumerate(first)] + \
           [(2, "u/two.csv", i + 1, line) for i, line in enumerate(second)]
    lines = spark.createDataFrame(rows, "upload_id bigint, file_name string, line_no int, line string")
    folder = tempfile.mkdtemp(prefix="wellcast-uploads-") + "/files"
    write_upload_files(lines, folder)
    read_back = {(r.upload_id, r.line_no): r.line for r in read_upload_folder(spark, folder).collect()}
    # The line reader drops the line ending and a leading byte-order mark.
    assert read_back == {(u, n): text.rstrip("\r").lstrip("\ufeff") for u, _, n, text in rows}

    typed, rejected = parse_upload_lines(read_upload_folder(spark, folder))
    got = {(r.upload_id, r.line_no): (r.year, r.month, r.station, r.surface, r.borehole) for r in typed.collect()}
    assert got == {
        (1, 2): (2013, 0, "Plant A 01", 250.5, 0.0),
        (1, 7): (2013, 3, "Plant A 01", None, None),
        (2, 2): (2014, 11, "Plant B 02", 7.0, 8.5),
        (2, 4): (2015, 0, "Plant B 02", 0.5, -1.0),
    }
    reasons = {(r.upload_id, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {(1, 4): "field_count", (1, 5): "bad_year", (1, 6): "bad_month"}


def test_panel_csv_round_trip(spark, small_dir):
    from pyspark.sql import functions as F

    from wellcast.functions.columns import MONTH_ABBREVIATIONS
    from wellcast.plans.panel_jobs import prepared_panel

    panel = prepared_panel(spark, small_dir).where(F.col("surface").isNotNull() & F.col("borehole").isNotNull())
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    padded = panel.select(
        F.col("year").cast("string").alias(" Year "),
        F.concat(F.lit("  "), F.element_at(names, F.col("month") + 1)).alias("Month"),
        F.col("station").alias("Station"),
        F.format_string(" %.1f ", "surface").alias("Surface"),
        F.format_string("%.1f  ", "borehole").alias("Bore Hole"))
    folder = tempfile.mkdtemp(prefix="wellcast-csv-") + "/panel"
    padded.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(folder)
    back = read_panel_csv(spark, folder)
    assert back.where("reason is not null").count() == 0
    expected = panel.select("year", F.element_at(names, F.col("month") + 1).alias("m"), "station",
                            F.round("surface", 1).alias("surface"), F.round("borehole", 1).alias("borehole"))
    got = back.select("year", F.trim("month").alias("m"), "station", "surface", "borehole")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_panel_from_csv_matches_panel(spark, small_dir):
    from pyspark.sql import functions as F

    from wellcast.functions.columns import MONTH_ABBREVIATIONS
    from wellcast.plans.panel_jobs import prepared_panel

    panel = prepared_panel(spark, small_dir)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    csv = panel.orderBy("station", "year", "month").select(
        F.col("year").cast("string").alias("Year"),
        F.concat(F.lit("  "), F.element_at(names, F.col("month") + 1)).alias("Month"),
        F.col("station").alias("Station"),
        F.when(F.col("surface").isNotNull(), F.format_string(" %s ", F.col("surface").cast("string"))).alias("Surface"),
        F.when(F.col("borehole").isNotNull(), F.format_string("%s ", F.col("borehole").cast("string"))).alias("Borehole"))
    folder = tempfile.mkdtemp(prefix="wellcast-panelcsv-") + "/panel"
    csv.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(folder)
    back = panel_from_csv(spark, folder)
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0


def test_panel_from_dirty_csv(spark, tmp_path):
    # A made-up file with padded numbers, empty cells, a blank station and a bad month.
    text = "Year,Month,Station,Surface,Bore Hole\n2020,  Jan,b, 1.0 ,\n2020,  Feb,,2.0  ,0.5\n" \
           "2020,  Jan,a,, 0.7\n2020,  Feb,a, 4.0 ,\n2020,jan,a,9,9\n"
    (tmp_path / "panel.csv").write_text(text)
    rows = {(r.station, r.month): r for r in panel_from_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {("a", 0), ("a", 1), ("b", 0), ("b", 1)}
    assert (rows[("b", 1)].surface, rows[("b", 1)].borehole) == (2.0, 0.5)
    assert rows[("a", 0)].surface is None and rows[("a", 1)].borehole == 0.7
    assert (rows[("a", 0)].station_encoded, rows[("b", 0)].station_encoded) == (0, 1)
    whole = {(r.station, r.month): r for r in panel_from_csv(spark, str(tmp_path), whole_file_fill=True).collect()}
    assert whole[("a", 0)].surface == 2.0 and whole[("b", 0)].borehole is None


def test_each_panel_csv_is_read_by_its_own_header(spark, tmp_path):
    """Files made up for the test: other column orders, quotes, lines that don't fit and a header without a column."""
    (tmp_path / "a.csv").write_text('Year,Month,Station,Surface,Borehole\n2020,Jan,"A, ""main""",1,2\n2020,Feb,x\n\n2020,Mar,A,1,2,3\n')
    (tmp_path / "b.csv").write_bytes(b"\xef\xbb\xbfBore Hole, station ,MONTH,year,surface\r\n 2.5 ,B,  Jan,2021, 7 \r\n1,B,never,2021,1\r\n")
    (tmp_path / "c.csv").write_text("Year,Month,Station,Surface\n2020,Jan,C,1\n")
    found = {(r["file"][-5:], r["line_no"]): r for r in read_panel_csv(spark, str(tmp_path)).collect()}
    assert {k: r["reason"] for k, r in found.items()} == {
        ("a.csv", 2): None, ("a.csv", 3): "field_count", ("a.csv", 5): "field_count", ("b.csv", 2): None, ("b.csv", 3): None, ("c.csv", 2): "bad_header"}
    assert tuple(found["a.csv", 2])[2:7] == (2020, "Jan", 'A, "main"', 1.0, 2.0)
    assert tuple(found["b.csv", 2])[2:7] == (2021, "  Jan", "B", 7.0, 2.5)
    panel = {r["station"]: (r["year"], r["month"], r["surface"], r["borehole"]) for r in panel_from_csv(spark, str(tmp_path)).collect()}
    assert panel == {'A, "main"': (2020, 0, 1.0, 2.0), "B": (2021, 0, 7.0, 2.5)}


def test_command_line_selects_a_station_and_years(spark, small_dir, tmp_path):
    from wellcast.__main__ import main
    from wellcast.plans.panel_jobs import prepared_panel

    panel = prepared_panel(spark, small_dir)
    name = panel.agg({"station": "max"}).first()[0]
    out = str(tmp_path / "plant")
    assert main(["single_station_history", small_dir, out, "--station", name]) == 0
    expected = panel.where(panel["station"] == name).select("date", "surface", "borehole")
    assert spark.read.parquet(out).exceptAll(expected).count() == 0
    assert spark.read.parquet(out).count() == expected.count()
    advice = str(tmp_path / "advice")
    assert main(["recommendations", small_dir, advice, "--years"]) == 0
    assert spark.read.parquet(advice).groupBy("station").count().where("count <> 7").count() == 0
    with pytest.raises(SystemExit):
        main(["annual_summary", small_dir, out, "--station", name])
