"""Model jobs: least squares against NumPy, the two forecast executions against
each other, and properties of the tree models and approximate reports."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellcast.operators import features, forecast
from wellcast.plans import forecasting, history, modelling, panel_jobs
from wellcast.plans.panel_jobs import prepared_panel


def test_linear_fit_matches_lstsq(spark, small_dir):
    rows = modelling.model_rows(spark, small_dir).toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy() for c in features.FEATURE_COLUMNS])
    y = rows["label"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = dict((r["term"], r["coefficient"]) for r in modelling.linear_fit(spark, small_dir).collect())
    ours = np.array([fitted[t] for t in ["intercept", *features.FEATURES]])
    assert np.allclose(x @ ours, x @ beta, rtol=1e-6, atol=1e-6 * np.abs(y).max())


def test_linear_scores_residuals_sum_to_zero(spark, small_dir):
    s = modelling.linear_scores(spark, small_dir).agg(F.sum("residual"), F.sum("label")).first()
    assert abs(s[0]) <= 1e-6 * abs(s[1])


def test_feature_importances_sum_to_one(spark, small_dir):
    imp = modelling.feature_importance(spark, small_dir).toPandas()
    assert list(imp["feature"]) == list(features.FEATURES)
    assert (imp["importance"] >= 0).all() and math.isclose(imp["importance"].sum(), 1.0, abs_tol=1e-9)


def test_boosted_forecast_covers_every_station(spark, small_dir):
    fc = forecasting.boosted_forecast(spark, small_dir).toPandas()
    panel = panel_jobs.prepared_panel(spark, small_dir)
    eligible = panel.groupBy("station").count().where("count >= 2").count()
    assert len(fc) == 24 * eligible
    assert np.isfinite(fc["predicted_surface"]).all()
    assert (fc.groupby("station").size() == 24).all()


def test_model_comparison(spark, small_dir):
    scores = {r["model"]: r for r in modelling.model_comparison(spark, small_dir).collect()}
    assert list(scores) and set(scores) == {"linear", "random_forest", "gradient_boosting"}
    assert scores["linear"]["medal"] == "gold"
    for r in scores.values():
        assert r["rmse"] >= 0 and r["r2"] <= 1
    rf, gb = scores["random_forest"], scores["gradient_boosting"]
    assert rf["medal"] == ("gold" if rf["r2"] >= scores["linear"]["r2"] else "bronze")
    best = max(scores["linear"]["r2"], rf["r2"])
    assert gb["medal"] == ("gold" if gb["r2"] >= best else "silver")


@pytest.fixture(scope="module")
def planted_rows(spark):
    """Made-up feature rows whose label depends on two features, with some of one missing."""
    u = [F.rand(seed=i).alias(c) for i, c in enumerate(features.FEATURE_COLUMNS)]
    rows = spark.range(0, 1500, 1, 4).select(F.lit("s").alias("station"), F.col("id").alias("date"), *u)
    lag = F.col("f_lag_1")
    rows = rows.withColumn("label", 100 * F.col("f_month") + F.when(lag > 0.5, 80.0).otherwise(0.0))
    return rows.withColumn("f_borehole", F.when(F.col("date") % 5 > 0, F.col("f_borehole")))


def _r2(scored) -> float:
    rows = scored.select("label", "prediction").toPandas()
    rest = ((rows["label"] - rows["prediction"]) ** 2).sum()
    return 1 - rest / ((rows["label"] - rows["label"].mean()) ** 2).sum()


def test_fits_score_every_row(spark, small_dir):
    forest = modelling.random_forest_fit(spark, small_dir)
    assert forest.count() == modelling.holdout_split(spark, small_dir).where("is_test").count()
    assert _r2(forest) > 0
    boosted = modelling.boosting_fit(spark, small_dir)
    assert boosted.count() == panel_jobs.prepared_panel(spark, small_dir).where("surface is not null").count()
    assert _r2(boosted) > 0


def test_backtest_intervals_and_choice_of_model(spark, small_dir):
    """The back-test covers the last two years; ranges and the chosen model follow from its errors."""
    tested = forecasting.boosted_backtest(spark, small_dir).toPandas()
    panel = prepared_panel(spark, small_dir).toPandas()
    last = panel.groupby("station")["year"].max()
    rows = panel.assign(last=panel["station"].map(last))
    enough = rows[rows["year"] <= rows["last"] - 2].groupby("station").size()
    held = rows[rows["station"].isin(enough[enough >= 24].index) & (rows["year"] > rows["last"] - 2) & rows["surface"].notna()]
    assert set(zip(tested["station"], tested["date"])) == set(zip(held["station"], held["date"]))
    scores = forecasting.forecast_backtest(spark, small_dir).toPandas().set_index("station")
    err = (tested["predicted_surface"] - tested["actual"]).groupby(tested["station"])
    np.testing.assert_allclose(scores["bias"].sort_index(), err.mean())

    ranges = forecasting.forecast_intervals(spark, small_dir).toPandas()
    assert (ranges["lower"] <= ranges["upper"]).all() and ranges["months_ahead"].between(1, 24).all()
    assert (ranges["kind"] == "backtest").sum() == len(tested) and not ranges.duplicated(["station", "date"]).any()

    best = forecasting.best_model_forecast(spark, small_dir).toPandas()
    assert set(best[~best["station"].isin(tested["station"])]["model"]) <= {"boosted"}
    known = panel.dropna(subset="surface").sort_values("date")
    same = known.groupby(["station", "month"])["surface"].last()
    latest = known.groupby("station")["surface"].last()
    for row in best[best["model"] == "last_year"].itertuples():
        assert row.predicted_surface == same.get((row.station, row.month), latest[row.station])



@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_reports(spark, request, which):
    d = request.getfixturevalue(which)
    approx = {r["year"]: r["stations"] for r in history.approx_series_count(spark, d).collect()}
    exact = {r["year"]: r["n"] for r in panel_jobs.prepared_panel(spark, d).groupBy("year")
             .agg(F.countDistinct("station").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    found = {(r[0], r[1]): r[2] for r in history.approx_correlation_matrix(spark, d).collect()}
    columns = sorted({a for a, _ in found})
    exact = panel_jobs.prepared_panel(spark, d).select(*columns).toPandas().astype(float).corr()
    assert len(found) == len(columns) ** 2
    for (a, b), value in found.items():
        assert (value is None) == bool(np.isnan(exact.loc[a, b]))
        assert value is None or abs(value - exact.loc[a, b]) <= 0.01
