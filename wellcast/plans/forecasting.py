"""Forecast jobs: the calendar and seed of every station, recursive
forecasts with a fixed rule, the least-squares model and boosted trees, and
the planning reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.operators import features, forecast, intervals, models, reports
from wellcast.plans import modelling
from wellcast.plans.panel_jobs import once_per_input, prepared_panel
from wellcast.sources import tables
from wellcast.storage import write_table


def future_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.future_calendar(prepared_panel(spark, tables_dir))


def forecast_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_seed(prepared_panel(spark, tables_dir)).drop("n_rows")


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_seed(prepared_panel(spark, tables_dir), min_rows=2)


def fixed_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 months per station from the rule ``2 * lag1 - lag2``."""
    return forecast.fold_forecast(_seeds(spark, tables_dir), forecast.fixed_rule)


def linear_recursive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 months per station from the least-squares model on scaled features."""
    b = modelling.bounds(spark, tables_dir)
    terms = models.linear_terms(modelling.linear_model(spark, tables_dir))

    def rule(inputs: dict[str, Column]) -> Column:
        return models.linear_expression(terms, features.scaled_features(b, inputs))

    return forecast.fold_forecast(_seeds(spark, tables_dir), rule)


def boosted_predictions(spark: SparkSession, tables_dir: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Recursive 24-month forecast with the 150-stage boosted model, for all stations or the named ones."""
    predict = modelling.step_predictor(modelling.boosting_model(spark, tables_dir), modelling.bounds(spark, tables_dir))
    seeds = _seeds(spark, tables_dir)
    return forecast.roll_forecast(seeds if stations is None else seeds.where(F.col("station").isin(list(stations))), predict)


def boosted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train boosted trees on all stations, roll every station forward 24 months,
    and write the forecast, its yearly summaries and the recommendations."""
    fc = write_table(boosted_predictions(spark, tables_dir), "boosted_forecast")
    panel = prepared_panel(spark, tables_dir)
    summary = write_table(reports.forecast_year_summary(fc), "boosted_forecast_summary")
    write_table(reports.recommendations(summary, panel), "boosted_recommendations")
    return fc


def forecast_report(spark: SparkSession, tables_dir: str, stations: Sequence[str] | None = None,
                    years: Sequence[int] | None = None) -> DataFrame:
    """Planning report on the boosted forecast, for all stations or the named ones.

    Covers the two years that each station's forecast has, or the two given ones.
    The monthly forecast behind it and the recommendations are written as tables.
    """
    fc = write_table(boosted_predictions(spark, tables_dir, stations), "report_forecast")
    panel = prepared_panel(spark, tables_dir)
    write_table(reports.recommendations(reports.forecast_year_summary(fc, years), panel, years), "report_recommendations")
    return reports.forecast_report(fc, panel, years).select(
        "station", "year", "n_months", "mean_value", "max_value", "min_value", "peak_month", "low_month", "historical_mean",
        "change_pct", "swing_pct")


def _fixed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_year_summary(fixed_model_forecast(spark, tables_dir))


def forecast_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_summary(spark, tables_dir)


def forecast_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_vs_history(_fixed_summary(spark, tables_dir), prepared_panel(spark, tables_dir))


def forecast_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_swing(_fixed_summary(spark, tables_dir))


def peak_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_capacity(_fixed_summary(spark, tables_dir), prepared_panel(spark, tables_dir))


def recommendations(spark: SparkSession, tables_dir: str,
                    years: Sequence[int] | None = reports.REPORT_YEARS) -> DataFrame:
    """Planning recommendations per station, written as a table.

    With ``years=None`` each station is reported on for the two years that
    its own forecast covers, whenever its history ended.
    """
    summary = reports.forecast_year_summary(fixed_model_forecast(spark, tables_dir), years)
    recs = reports.recommendations(summary, prepared_panel(spark, tables_dir), years)
    return write_table(recs, "recommendations")


def forecast_detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_detail_table(fixed_model_forecast(spark, tables_dir))


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.history_with_forecast(prepared_panel(spark, tables_dir), fixed_model_forecast(spark, tables_dir))


def capacity_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.capacity_exceedance(peak_capacity(spark, tables_dir), tables.plants(spark, tables_dir))


def held_back(panel: DataFrame, min_train: int = 24) -> DataFrame:
    """Panel rows with ``held``: the last two calendar years of stations that have ``min_train`` rows before them.

    ``start_year`` is the year before the held-back ones.
    """
    by_station = Window.partitionBy("station")
    marked = panel.withColumn("start_year", F.max("year").over(by_station) - 2)
    enough = F.count_if(F.col("year") <= F.col("start_year")).over(by_station) >= min_train
    return marked.withColumn("held", enough & (F.col("year") > F.col("start_year")))


def _backtest_seeds(marked: DataFrame) -> DataFrame:
    """The last kept row of each station with held-back rows, from which it is forecast."""
    starts = marked.where("held").select("station", "start_year").distinct()
    seeds = forecast.forecast_seed(marked.where("not held").join(starts, "station", "left_semi"), min_rows=2)
    return seeds.drop("last_year").join(starts.withColumnRenamed("start_year", "last_year"), "station")


def _with_actual(fc: DataFrame, marked: DataFrame) -> DataFrame:
    """Forecast rows of held-back months with a known value, which is added as ``actual``."""
    actual = marked.where("held and surface is not null").select("station", "date", F.col("surface").alias("actual"))
    return fc.join(actual, ["station", "date"])


def boosted_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosted forecast of each station's last two years by a model that hasn't seen them, with the actual values.

    Made as the real forecast is: scaler and trees know the kept rows only, and
    each station is rolled forward from its last kept row, from January on.
    """
    def build() -> DataFrame:
        marked = held_back(prepared_panel(spark, tables_dir))
        kept = marked.where("not held")
        b = features.collect_bounds(features.feature_bounds(kept))
        matrix = write_table(features.labelled_rows(features.feature_matrix(kept, b)), "backtest_training")
        if matrix.isEmpty():
            fc = forecast.fold_forecast(_backtest_seeds(marked), forecast.fixed_rule).limit(0)
        else:
            fc = forecast.roll_forecast(_backtest_seeds(marked), modelling.step_predictor(models.fit_gradient_boosting(matrix, stages=150), b))
        return write_table(_with_actual(forecast.with_months_ahead(fc), marked), "boosted_backtest")

    return once_per_input(spark, tables_dir, "boosted_backtest", build)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the boosted forecast predicts each station's last two years: ``n, rmse, mae``
    and ``bias`` (mean of forecast minus actual)."""
    err = F.col("predicted_surface") - F.col("actual")
    return boosted_backtest(spark, tables_dir).groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosted forecast with a range for each month that should hold the true value four times out of five.

    The back-test's months get ranges in the same way; the share of them that held
    the actual value is written by months ahead.
    """
    marked = held_back(prepared_panel(spark, tables_dir))
    fc = write_table(forecast.with_months_ahead(boosted_predictions(spark, tables_dir)), "boosted_forecast")
    ranges = write_table(intervals.add_intervals(
        boosted_backtest(spark, tables_dir), fc, intervals.spread(marked.where("not held")), intervals.spread(marked)), "forecast_intervals")
    write_table(intervals.coverage(ranges), "interval_coverage")
    return ranges


def _rules(rows: DataFrame, seeds: DataFrame, linear, scaler: dict) -> DataFrame:
    """Forecasts of the two models that need no trees: ``linear`` and ``last_year``."""
    terms = models.linear_terms(linear)
    by_line = forecast.fold_forecast(seeds, lambda inputs: models.linear_expression(terms, features.scaled_features(scaler, inputs)))
    return by_line.withColumn("model", F.lit("linear")).unionByName(
        forecast.last_year_forecast(rows, by_line.drop("predicted_surface")).withColumn("model", F.lit("last_year")))


def best_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every station with the model that predicted its own last two years best.

    The choice is among the boosted trees, the least-squares model and the latest
    value of the same calendar month; stations without a back-test use the trees.
    Each station's error by model is written as a table.
    """
    panel = prepared_panel(spark, tables_dir)
    marked = held_back(panel)
    kept = marked.where("not held")
    scaler = features.collect_bounds(features.feature_bounds(kept))
    linear = models.fit_linear(features.model_rows(features.feature_matrix(kept, scaler)))
    tried = _with_actual(_rules(kept, _backtest_seeds(marked), linear, scaler), marked).unionByName(
        boosted_backtest(spark, tables_dir).drop("months_ahead").withColumn("model", F.lit("boosted")))
    errors = write_table(forecast.model_errors(tried), "model_errors")
    best = errors.where(F.col("rmse").isNotNull()).groupBy("station").agg(F.min_by("model", F.struct("rmse", forecast.preference("model"))).alias("best"))
    seeds = _seeds(spark, tables_dir)
    every = _rules(panel, seeds, modelling.linear_model(spark, tables_dir), modelling.bounds(spark, tables_dir)).unionByName(
        boosted_predictions(spark, tables_dir).withColumn("model", F.lit("boosted")))
    chosen = every.join(best, "station", "left").where(F.col("model") == F.coalesce("best", F.lit("boosted")))
    return write_table(chosen.select("station", "year", "month", "date", "model", "predicted_surface"), "best_model_forecast")


def capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly production of each registered plant against its design capacity."""
    return reports.capacity_utilisation(prepared_panel(spark, tables_dir), tables.plants(spark, tables_dir))
