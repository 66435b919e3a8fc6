"""Recursive month-by-month forecasts for every series at once.

A forecast starts from the series' last observation: lag 1 is its surface
value, lag 2 its first lag, and borehole production and the station code are
frozen.  Each step predicts the next month, then shifts the prediction into
the lags.  Forecast months are every month of the calendar years after the
series' last year, starting in January.

Two executions of the same recursion:

* ``fold_forecast`` for models that are a Column expression (a fixed rule or
  a linear model): the whole horizon is folded with ``aggregate`` over one
  row per series, in a single pass.
* ``roll_forecast`` for any fitted MLlib model: one ``transform`` per step
  over a state table with one row per series, checkpointed every few steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.operators.panel import month_start
from wellcast.storage import checkpointed

SEED_COLUMNS = ["station_encoded", "date", "year", "surface", "borehole", "surface_lag_1"]


def forecast_seed(panel: DataFrame, key: str = "station", min_rows: int = 1) -> DataFrame:
    """Each series' last observation: ``key, station_encoded, last_date, last_year,
    surface, borehole, surface_lag_1`` (and ``n_rows``).

    Each column is picked by itself: Spark can keep plain values in a hash table, but
    would sort the whole panel to pick them together.
    """
    last = [F.max_by(c, "date").alias({"date": "last_date", "year": "last_year"}.get(c, c)) for c in SEED_COLUMNS]
    return panel.groupBy(key).agg(*last, F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_rows)


def future_calendar(panel: DataFrame, key: str = "station", years: int = 2) -> DataFrame:
    """Every month of the ``years`` calendar years after each series' latest year."""
    last = panel.groupBy(key).agg(F.max("year").alias("_last"))
    k = F.explode(F.sequence(F.lit(0), F.lit(12 * years - 1))).alias("_k")
    steps = last.select(key, "_last", k)
    cal = steps.select(key, (F.col("_last") + 1 + F.floor(F.col("_k") / 12)).cast("int").alias("year"),
                       (F.col("_k") % 12).cast("int").alias("month"))
    return cal.withColumn("date", month_start())


StepRule = Callable[[dict[str, Column]], Column]


def _step_inputs(seed_cols: dict[str, Column], lag1: Column, lag2: Column,
                 step: Column) -> dict[str, Column]:
    return {
        "month": (step % 12).cast("int"),
        "year": (seed_cols["last_year"] + 1 + F.floor(step / 12)).cast("int"),
        "station_encoded": seed_cols["station_encoded"],
        "borehole": seed_cols["borehole"],
        "surface_lag_1": lag1,
        "surface_lag_2": lag2,
    }


def fold_forecast(seeds: DataFrame, rule: StepRule, key: str = "station", years: int = 2) -> DataFrame:
    """Forecast with a Column-expression ``rule`` over step inputs.

    ``rule`` receives ``month, year, station_encoded, borehole,
    surface_lag_1, surface_lag_2`` as Columns and returns the prediction.
    Output: ``key, year, month, date, predicted_surface``.
    """
    horizon = 12 * years
    seed_cols = {c: F.col(c) for c in ("last_year", "station_encoded", "borehole")}
    init = F.struct(F.col("surface").cast("double").alias("lag1"),
                    F.col("surface_lag_1").cast("double").alias("lag2"),
                    F.array().cast("array<double>").alias("preds"))

    def step(acc: Column, k: Column) -> Column:
        pred = rule(_step_inputs(seed_cols, acc["lag1"], acc["lag2"], k)).cast("double")
        return F.struct(pred.alias("lag1"), acc["lag1"].alias("lag2"),
                        F.concat(acc["preds"], F.array(pred)).alias("preds"))

    folded = seeds.select(key, "last_year",
                          F.aggregate(F.sequence(F.lit(0), F.lit(horizon - 1)), init, step)["preds"].alias("_p"))
    out = folded.select(key, "last_year", F.posexplode("_p").alias("_k", "predicted_surface"))
    out = out.select(key, (F.col("last_year") + 1 + F.floor(F.col("_k") / 12)).cast("int").alias("year"),
                     (F.col("_k") % 12).cast("int").alias("month"), "predicted_surface")
    return out.select(key, "year", "month", month_start().alias("date"), "predicted_surface")


def roll_forecast(seeds: DataFrame, predict: Callable[[DataFrame, dict[str, Column]], DataFrame],
                  key: str = "station", years: int = 2, checkpoint_every: int = 6,
                  calendar: str | None = None) -> DataFrame:
    """Forecast with any model: ``predict(state, inputs)`` returns ``state`` with a
    ``prediction`` column, given the step's raw inputs as Columns.

    The state has one row per series; each step is one distributed pass
    over it, and the state is checkpointed every ``checkpoint_every`` steps
    so the plan and the recovery path stay short.  By default the steps are
    the months of the ``years`` calendar years after ``last_year``; with
    ``calendar`` naming an array column of ``(year, month)`` structs on the
    seeds, the steps are those months instead (as many as the longest array;
    shorter series stop predicting when their calendar ends).
    """
    if calendar is None:
        horizon = 12 * years
        cal = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda k: F.struct(
            (F.col("last_year") + 1 + F.floor(k / 12)).cast("int").alias("year"), (k % 12).cast("int").alias("month")))
    else:
        horizon = seeds.agg(F.max(F.size(calendar))).first()[0] or 0
        cal = F.col(calendar)
    state = seeds.select(key, "station_encoded", "borehole", cal.alias("_cal"),
                         F.col("surface").cast("double").alias("_lag1"),
                         F.col("surface_lag_1").cast("double").alias("_lag2"),
                         F.array().cast("array<double>").alias("_preds"))
    base_cols = [key, "station_encoded", "borehole", "_cal"]
    for k in range(horizon):
        month = F.try_element_at(F.col("_cal"), F.lit(k + 1))
        inputs = {"month": month["month"], "year": month["year"], "station_encoded": F.col("station_encoded"),
                  "borehole": F.col("borehole"), "surface_lag_1": F.col("_lag1"), "surface_lag_2": F.col("_lag2")}
        scored = predict(state, inputs)
        pred = F.when(F.size("_cal") > k, F.col("prediction").cast("double"))
        state = scored.select(*base_cols, pred.alias("_lag1"), F.col("_lag1").alias("_lag2"),
                              F.when(F.size("_cal") > k, F.concat(F.col("_preds"), F.array(pred)))
                              .otherwise(F.col("_preds")).alias("_preds"))
        if (k + 1) % checkpoint_every == 0 and k + 1 < horizon:
            state = checkpointed(state)
    out = state.select(key, F.arrays_zip(F.col("_cal"), F.col("_preds")).alias("_z"))
    out = out.select(key, F.explode("_z").alias("_s"))
    out = out.select(key, F.col("_s._cal.year").alias("year"), F.col("_s._cal.month").alias("month"),
                     F.col("_s._preds").alias("predicted_surface"))
    out = out.where(F.col("year").isNotNull())
    return out.select(key, "year", "month", month_start().alias("date"), "predicted_surface")


def fixed_rule(inputs: dict[str, Column]) -> Column:
    """Stand-in model ``2 * lag1 - lag2`` on unscaled inputs (linear extrapolation)."""
    return 2 * inputs["surface_lag_1"] - inputs["surface_lag_2"]


def with_months_ahead(fc: DataFrame, key: str = "station") -> DataFrame:
    """Add ``months_ahead``: 1 for the January in which a series' forecast starts."""
    first = F.min("year").over(Window.partitionBy(key))
    return fc.withColumn("months_ahead", ((F.col("year") - first) * 12 + F.col("month") + 1).cast("int"))


def last_year_forecast(panel: DataFrame, calendar: DataFrame, key: str = "station") -> DataFrame:
    """``calendar`` with each series' latest known value of the same calendar month, or of any month if that has none."""
    known = panel.where(F.col("surface").isNotNull())
    by_month = known.groupBy(key, "month").agg(F.max_by("surface", "date").alias("_same"))
    latest = known.groupBy(key).agg(F.max_by("surface", "date").alias("_any"))
    return calendar.join(by_month, [key, "month"], "left").join(latest, key, "left").select(
        *calendar.columns, F.coalesce("_same", "_any").alias("predicted_surface"))


#: Models from the one that is preferred when errors are equal.
MODELS = ("last_year", "linear", "boosted")


def preference(model: str) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col(model))


def model_errors(tried: DataFrame, key: str = "station") -> DataFrame:
    """Root mean squared error of each series and ``model``; NULL if a prediction is missing."""
    err = F.col("predicted_surface") - F.col("actual")
    complete = F.count("predicted_surface") == F.count(F.lit(1))
    return tried.groupBy(key, "model").agg(F.count(F.lit(1)).alias("n"), F.when(complete, F.sqrt(F.avg(err * err))).alias("rmse"))
