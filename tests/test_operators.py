"""Operators on small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellcast.functions.columns import month_code, round_half_even
from wellcast.operators import audit, describe, features, forecast, seasonal
from wellcast.operators.audit import lag_features_across_series
from wellcast.operators.ordering import fill_down_global
from wellcast.operators.panel import add_lags
from wellcast.plans.modelling import award_medals

SEASON = [3, -4, 2, 1, 0, -1, 5, -2, -3, 1, -1, -1]


def _panel(spark, rows):
    """rows: (station, year, month, surface, borehole)."""
    df = spark.createDataFrame(rows, "station string, year int, month int, surface double, borehole double")
    return df.withColumn("date", F.make_date("year", F.col("month") + 1, F.lit(1)))


@pytest.fixture(scope="module")
def planted(spark):
    rows = []
    for t in range(36):
        rows.append(("p", 2020 + t // 12, t % 12, 10 + 0.5 * t + SEASON[t % 12], 1.0))
    return _panel(spark, rows)


def test_month_code_is_strict(spark):
    # Made-up spellings: padded, tab, case variants, full names, a dot, empty and NULL.
    texts = ["  Jan", "Dec", "\tMar", " Feb ", "jan", "JAN", "January", "Jan.", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(month_code("m")).collect()]
    assert got == [0, 11, 2, 1, None, None, None, None, None, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.285,), (1.005,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 0.28, 1.0, 2.68]


def test_decomposition_recovers_planted_pattern(spark, planted):
    dec = seasonal.seasonal_decompose(planted).orderBy("date").toPandas()
    for t, r in dec.iterrows():
        if 6 <= t <= 29:
            assert math.isclose(r["trend"], 10 + 0.5 * t, abs_tol=1e-9)
            assert abs(r["resid"]) < 1e-9
        else:
            assert r["trend"] is None or math.isnan(r["trend"])
        assert math.isclose(r["seasonal"], SEASON[t % 12], abs_tol=1e-9)
    ext = seasonal.seasonal_extremes(seasonal.seasonal_decompose(planted)).first()
    assert (ext["peak_month"], ext["trough_month"]) == ("July", "February")
    assert math.isclose(ext["amplitude"], 9.0, abs_tol=1e-9)
    direction = seasonal.trend_direction(seasonal.seasonal_decompose(planted)).first()
    assert direction["direction"] == "Increasing"
    assert math.isclose(direction["first_level"], 14.25) and math.isclose(direction["last_level"], 23.25)


def test_decomposition_needs_two_full_years(spark, planted):
    assert seasonal.seasonal_decompose(planted.where(F.col("date") < "2022-01-01")).count() == 24
    assert seasonal.seasonal_decompose(planted.where(F.col("date") < "2021-12-01")).count() == 0


def test_planted_statistics(spark, planted):
    s = describe.annual_summary(planted).where("year = 2020").first()
    assert (s["surface_mean"], s["surface_max"], s["surface_min"], s["surface_std"]) == (12.75, 18.0, 6.5, 2.79)
    slope = describe.linear_trend(planted).first()["surface_slope"]
    t = np.arange(36)
    y = 10 + 0.5 * t + np.array([SEASON[i % 12] for i in t])
    assert math.isclose(slope, np.polyfit(t, y, 1)[0], rel_tol=1e-12)
    assert math.isclose(slope, 0.483012, abs_tol=1e-6)
    v = describe.variability(planted).first()
    assert math.isclose(v["cv"], 0.301867, abs_tol=1e-6)
    labels = {r["code"]: r["label"] for r in describe.series_insights(planted).collect()}
    assert labels == {"surface_trend": "increasing", "borehole_trend": "decreasing", "surface_variability": "high"}


def test_flat_and_short_series(spark):
    zeros = _panel(spark, [("z", 2020 + t // 12, t % 12, 0.0, 0.0) for t in range(24)])
    v = describe.variability(zeros).first()
    assert v["cv"] is None
    labels = {r["code"]: r["label"] for r in describe.series_insights(zeros).collect()}
    assert labels["surface_variability"] == "stable" and labels["surface_trend"] == "decreasing"
    one = _panel(spark, [("o", 2020, 0, 5.0, 1.0)])
    assert describe.annual_summary(one).first()["surface_std"] is None
    assert describe.linear_trend(one).first()["surface_slope"] is None


def test_lag_edges_per_series_and_across(spark):
    rows = [("a", 2020, m, float(m + 1), 0.0) for m in range(4)] + [("b", 2020, 0, 10.0, 0.0)] + \
           [("c", 2020, m, float(100 * (m + 1)), 0.0) for m in range(3)]
    panel = _panel(spark, rows).withColumn(
        "station_encoded", F.when(F.col("station") == "a", 0).when(F.col("station") == "b", 1).otherwise(2))
    per = add_lags(panel).orderBy("station", "date").select("surface_lag_1", "surface_lag_2").collect()
    assert [tuple(r) for r in per] == [(0, 0), (1, 0), (2, 1), (3, 2), (0, 0), (0, 0), (100, 0), (200, 100)]
    across = lag_features_across_series(panel).orderBy("station", "date").select(
        "surface_lag_1", "surface_lag_2").collect()
    assert [tuple(r) for r in across] == [(0, 0), (1, 0), (2, 1), (3, 2), (3, 2), (3, 2), (100, 2), (200, 100)]


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 5.0, 3.0), (None, 9.0, 3.0), (7.0, None, 3.0),
                                (4.0, 4.0, 3.0)], "surface double, borehole double, month double")
    df = df.withColumn("year", F.lit(1.0))
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in describe.correlation_matrix(df).collect()}
    assert len(m) == 16
    assert math.isclose(m[("surface", "borehole")], 0.5) and math.isclose(m[("borehole", "surface")], 0.5)
    assert m[("surface", "surface")] == 1.0
    assert m[("month", "surface")] is None and m[("year", "year")] is None



def test_scaling_values(spark):
    df = spark.createDataFrame([(1.0,), (5.0,)], "x double")
    assert [r[0] for r in df.select(features.scale(F.col("x"), 1.0, 3.0)).collect()] == [0.0, 2.0]
    df = spark.createDataFrame([(7.0,), (9.0,), (None,)], "x double")
    assert [r[0] for r in df.select(features.scale(F.col("x"), 7.0, 7.0)).collect()] == [0.0, 0.0, None]


@pytest.mark.parametrize("n,expected", [(576, 116), (432, 87)])
def test_holdout_split_is_exact_and_partition_free(spark, n, expected):
    base = spark.range(n).select(F.concat(F.lit("s"), (F.col("id") % 7).cast("string")).alias("station"),
                                 F.date_add(F.lit(dt.date(2000, 1, 1)), F.col("id").cast("int")).alias("date"))
    a = features.holdout_split(base.repartition(1)).where("is_test").select("station", "date")
    b = features.holdout_split(base.repartition(8, "date")).where("is_test").select("station", "date")
    assert a.count() == expected
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_regression_scores(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "y double, p double")
    r = describe.regression_scores(df, "y", "p").first()
    assert math.isclose(r["rmse"], 1.0) and math.isclose(r["r2"], 0.2)
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert describe.regression_scores(flat, "y", "p").first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    assert describe.regression_scores(off, "y", "p").first()["r2"] == 0.0


@pytest.mark.parametrize("r2,medals", [([0.7, 0.8, 0.9], ["gold", "gold", "gold"]),
                                       ([0.9, 0.8, 0.7], ["gold", "bronze", "silver"])])
def test_medals(spark, r2, medals):
    names = ["linear", "random_forest", "gradient_boosting"]
    df = spark.createDataFrame(list(zip(names, r2)), "model string, r2 double")
    got = {r["model"]: r["medal"] for r in award_medals(df, names).collect()}
    assert [got[n] for n in names] == medals


@pytest.fixture(scope="module")
def two_month_history(spark):
    panel = _panel(spark, [("h", 2021, 10, 3.0, 1.0), ("h", 2021, 11, 4.0, 1.0)])
    panel = add_lags(panel).withColumn("station_encoded", F.lit(0))
    return panel


def test_one_row_history_gives_no_forecast(spark):
    panel = add_lags(_panel(spark, [("x", 2021, 11, 4.0, 1.0)])).withColumn("station_encoded", F.lit(0))
    assert forecast.fold_forecast(forecast.forecast_seed(panel, min_rows=2), forecast.fixed_rule).count() == 0


@pytest.mark.parametrize("r2,medals", [([0.7, 0.8, 0.9], ["bronze", "silver", "gold"]),
                                       ([0.9, 0.8, 0.7], ["gold", "silver", "bronze"])])
def test_medals_by_rank(spark, r2, medals):
    names = ["linear", "random_forest", "gradient_boosting"]
    df = spark.createDataFrame(list(zip(names, r2)), "model string, r2 double")
    got = {r["model"]: r["medal"] for r in award_medals(df, names, mode="rank").collect()}
    assert [got[n] for n in names] == medals


def test_read_dirty_panel_csv(spark, tmp_path):
    from wellcast.operators.ordering import fill_down_global
    from wellcast.sources.csv_panel import read_panel_csv

    # A made-up file with padded numbers, a two-word header and empty cells.
    text = " Year ,Month,Station,Surface,Bore Hole\n2020,  Jan,b, 1.0 ,\n2020,  Feb,b,2.0  ,0.5\n" \
           "2020,  Jan,a,, 0.7\n2020,  Feb,a, 4.0 ,\n"
    (tmp_path / "panel.csv").write_text(text)
    df = read_panel_csv(spark, str(tmp_path))
    rows = df.withColumn("code", month_code("month")).orderBy("line_no").collect()
    assert [r["code"] for r in rows] == [0, 1, 0, 1]
    assert [r["surface"] for r in rows] == [1.0, 2.0, None, 4.0]
    filled = fill_down_global(df, ["borehole"], ["line_no"]).orderBy("line_no").collect()
    assert [r["borehole"] for r in filled] == [None, 0.5, 0.7, 0.7]


def test_column_name_collisions_are_rejected():
    from wellcast.sources.csv_panel import normalize_column_names

    assert normalize_column_names([" Bore Hole", "Year"]) == ["bore_hole", "year"]
    with pytest.raises(ValueError):
        normalize_column_names(["Station", " station "])


def test_late_returns_use_utc_dates(spark):
    from wellcast.operators.audit import late_returns

    # Made-up files: one arrives at 23:30 UTC on the due date's eve, one just after midnight UTC.
    subs = spark.createDataFrame(
        [("U1", 2020, 1, dt.datetime(2020, 3, 31, 23, 30, tzinfo=dt.timezone.utc)),
         ("U1", 2020, 1, dt.datetime(2020, 4, 1, 0, 30, tzinfo=dt.timezone.utc))],
        "utility_code string, period_year int, period_month int, received_at timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = late_returns(subs).first()
            assert (r["files"], r["late_files"], r["late_share"]) == (2, 1, 0.5), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_constant_series_have_no_correlation_however_they_are_split(spark):
    from wellcast.operators import describe

    rows = [(f"s{i}", 0.1 * i + 0.7, float(k), float(k)) for i in range(300) for k in range(23)]
    panel = spark.createDataFrame(rows, "station string, surface double, borehole double, guess double").repartition(11)
    assert describe.per_series_correlation(panel).where("corr is not null").count() == 0
    scores = describe.regression_scores(panel, "surface", "guess", ["station"])
    assert scores.where("r2 <> 0").count() == 0
    perfect = describe.regression_scores(panel.withColumn("guess", panel["surface"]), "surface", "guess", ["station"])
    assert perfect.where("r2 <> 1").count() == 0


def test_lags_across_series_carry_one_row_per_station(spark, monkeypatch):
    rows = [(s, 2020 + m // 12, m % 12, None if s == "b" else float(m), 0.0) for s in "abc" for m in range(30)]
    panel = _panel(spark, rows).withColumn("station_encoded", F.ascii("station") - 97)
    carried = []
    monkeypatch.setattr(audit, "fill_down_global", lambda df, *rest: carried.append(df.count()) or fill_down_global(df, *rest))
    found = lag_features_across_series(panel).orderBy("station", "date").collect()
    assert carried == [3] and len(found) == 90
    assert {tuple(r)[2:] for r in found[30:61]} == {(28.0, 27.0)}
