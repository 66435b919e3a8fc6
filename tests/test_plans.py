"""Physical-plan checks: the jobs stay in the JVM, and reports over the whole
panel never funnel it through a single partition."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wellcast.operators import cleaning, features, forecast, ordering, panel, seasonal
from wellcast.plans import audit_jobs, forecasting, history, modelling, panel_jobs, seasonal_jobs
from wellcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


GROUPED = {
    "annual_summary": history.annual_summary,
    "linear_trend": history.linear_trend,
    "persistence_metrics": history.persistence_metrics,
    "monthly_gaps": panel_jobs.monthly_gaps,
    "seasonal_decompose": seasonal_jobs.seasonal_decompose,
    "historical_analysis": seasonal_jobs.historical_analysis,
    "validate_submissions": audit_jobs.validate_submissions,
    "restatement_report": audit_jobs.restatement_report,
    "exact_duplicate_rows": audit_jobs.exact_duplicate_rows,
    "fixed_model_forecast": forecasting.fixed_model_forecast,
    "feature_matrix": modelling.feature_matrix,
}


@pytest.mark.parametrize("name", sorted(GROUPED))
def test_grouped_reports_stay_partitioned(spark, small_dir, name):
    plan = _plan(GROUPED[name](spark, small_dir))
    assert "SinglePartition" not in plan, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("name", ["forward_fill_file_order", "lag_features_across_series", "holdout_split",
                                  "station_codes", "correlation_matrix"])
def test_order_dependent_jobs_use_no_python(spark, small_dir, name):
    jobs = {"forward_fill_file_order": audit_jobs.forward_fill_file_order,
            "lag_features_across_series": audit_jobs.lag_features_across_series,
            "holdout_split": modelling.holdout_split, "station_codes": panel_jobs.station_codes,
            "correlation_matrix": history.correlation_matrix}
    plan = _plan(jobs[name](spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(audit_jobs.exact_duplicate_rows(spark, small_dir))
    assert "ReadSchema: struct<submission_id:bigint,line_no:int>" in plan


@pytest.fixture
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_decomposition_shuffles_once(spark, small_dir, no_broadcast):
    plan = _plan(seasonal.seasonal_decompose(panel_jobs.prepared_panel(spark, small_dir)))
    assert plan.count("Exchange ") == 1 and "Join" not in plan, plan


def test_holdout_marks_stay_partitioned(spark, small_dir):
    matrix = modelling.model_rows(spark, small_dir)
    plan = _plan(features.holdout_split(matrix))
    assert "SinglePartition" not in plan and "Python" not in plan, plan


def test_panel_build_sorts_lines_once_for_each_shuffle(spark, small_dir, no_broadcast):
    lines = tables.readings(spark, small_dir).drop("utility_code")
    copies = cleaning.drop_copies(ordering.dealt_by_block(lines, ["submission_id"], "line_no"), ["submission_id", ordering.BLOCK, "line_no"])
    above = F.last("station", ignorenulls=True).over(Window.partitionBy("submission_id", ordering.BLOCK).orderBy("line_no"))
    series = panel.add_lags(panel.fill_series(cleaning.latest_revision(cleaning.valid_lines(lines))))
    for plan in (_plan(copies.withColumn("station", above)), _plan(series)):
        assert plan.count("Exchange ") == plan.count("Sort [") == 1 and "Aggregate" not in plan, plan


def test_forecast_seeds_need_no_sort_of_the_panel(spark, small_dir):
    plan = _plan(forecast.forecast_seed(panel_jobs.prepared_panel(spark, small_dir)))
    assert "SortAggregate" not in plan and "Sort [" not in plan, plan


def test_moving_average_sorts_the_panel_once(spark, small_dir):
    plan = _plan(seasonal_jobs.moving_average_trend(spark, small_dir))
    assert plan.count("Exchange ") == plan.count("Sort [") == 1, plan


def test_decomposition_sorts_once(spark, small_dir):
    plan = _plan(seasonal.seasonal_decompose(panel_jobs.prepared_panel(spark, small_dir)))
    assert plan.count("Sort [") == 1, plan


def test_seasonal_extremes_sort_months_once(spark, small_dir):
    plan = _plan(seasonal_jobs.seasonal_extremes(spark, small_dir))
    assert plan.count("Exchange ") == 1, plan


def test_anomalies_read_the_decomposition_once(spark, small_dir, no_broadcast):
    plan = _plan(seasonal_jobs.seasonal_anomalies(spark, small_dir))
    assert plan.count("Exchange ") == 1 and "Join" not in plan, plan
