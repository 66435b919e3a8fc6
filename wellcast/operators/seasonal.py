"""Additive seasonal decomposition of every eligible series at once.

A series is eligible when it has at least two full periods of rows and no
NULL value.  Positions count rows, not calendar months.  The trend is the
centred 2 x period moving average; seasonal indices are the mean deviation
from trend at each phase (position mod period), centred to sum to zero.

All steps are windows and aggregates keyed by the series.  The windows share one
order, by date, so Spark shuffles and sorts the panel once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import month_name


def whole_series(key: str):
    """All rows of a series, in the order in which the other windows need them."""
    return Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def eligible_rows(panel: DataFrame, key: str = "station", col: str = "surface",
                  period: int = 12) -> DataFrame:
    """Rows of series with at least ``2 * period`` rows and no NULL ``col``,
    with their position ``t`` and series length ``n``."""
    whole = whole_series(key)
    w = Window.partitionBy(key).orderBy("date")
    rows = (panel.select(key, "date", F.col(col).alias("observed"))
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .withColumn("_nn", F.count("observed").over(whole)))
    rows = rows.where((F.col("n") >= 2 * period) & (F.col("_nn") == F.col("n"))).drop("_nn")
    return rows.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def moving_average_trend(rows: DataFrame, key: str = "station", period: int = 12) -> DataFrame:
    """Adds ``trend``: the centred 2 x ``period`` moving average (even period).

    ``(0.5 y[t-h] + y[t-h+1] + ... + y[t+h-1] + 0.5 y[t+h]) / period`` with
    ``h = period / 2``; NULL for the first and last ``h`` rows.
    """
    h = period // 2
    w = Window.partitionBy(key).orderBy("date")
    inner = F.sum("observed").over(w.rowsBetween(-(h - 1), h - 1))
    ends = (F.lag("observed", h).over(w) + F.lead("observed", h).over(w)) / 2
    return rows.withColumn("trend", (inner + ends) / period)


def seasonal_indices(trended: DataFrame, key: str = "station", period: int = 12) -> DataFrame:
    """``(key, phase, seasonal)``: mean detrended value per phase, centred to sum to zero."""
    phase = (F.col("t") % period).alias("phase")
    per_phase = (trended.where(F.col("trend").isNotNull())
                 .groupBy(key, phase).agg(F.avg(F.col("observed") - F.col("trend")).alias("_a")))
    centre = F.avg("_a").over(Window.partitionBy(key))
    return per_phase.select(key, "phase", (F.col("_a") - centre).alias("seasonal"))


def seasonal_decompose(panel: DataFrame, key: str = "station", col: str = "surface",
                       period: int = 12) -> DataFrame:
    """``key, date, t, n, observed, trend, seasonal, resid`` for every eligible row.

    The indices equal those of ``seasonal_indices``, but are computed in windows
    of the series, so that the rows keep their one partitioning and order.  Every
    phase has a row with a trend, as an eligible series spans two periods.
    """
    whole = whole_series(key)
    trended = moving_average_trend(eligible_rows(panel, key, col, period), key, period)
    off = F.col("observed") - F.col("trend")
    means = F.array(*[F.avg(F.when(F.col("t") % period == phase, off)).over(whole) for phase in range(period)])
    phased = trended.withColumn("_means", means)
    centre = F.aggregate("_means", F.lit(0.0), lambda total, mean: total + mean) / period
    out = phased.withColumn("seasonal", F.get("_means", F.col("t") % period) - centre)
    return out.select(key, "date", "t", "n", "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"))


def seasonal_extremes(decomposed: DataFrame, key: str = "station") -> DataFrame:
    """Calendar month of the earliest row at the seasonal maximum and minimum, and the amplitude."""
    day = F.unix_date("date")
    g = decomposed.groupBy(key).agg(
        F.max_by("date", F.struct(F.col("seasonal"), -day)).alias("_peak"),
        F.min_by("date", F.struct(F.col("seasonal"), day)).alias("_trough"),
        (F.max("seasonal") - F.min("seasonal")).alias("amplitude"))
    return g.select(key, month_name(F.month("_peak") - 1).alias("peak_month"),
                    month_name(F.month("_trough") - 1).alias("trough_month"), "amplitude")


def trend_direction(decomposed: DataFrame, key: str = "station", period: int = 12) -> DataFrame:
    """Mean trend over the first and the last ``period`` rows, and whether it rose."""
    g = decomposed.groupBy(key).agg(
        F.avg(F.when(F.col("t") < period, F.col("trend"))).alias("first_level"),
        F.avg(F.when(F.col("t") >= F.col("n") - period, F.col("trend"))).alias("last_level"))
    rose = F.col("last_level") > F.col("first_level")
    return g.withColumn("direction", F.when(rose, F.lit("Increasing")).otherwise(F.lit("Decreasing")))


def seasonal_anomalies(decomposed: DataFrame, key: str = "station", threshold: float = 3.5) -> DataFrame:
    """Months whose residual is far outside the series' usual residual spread.

    The spread is the median absolute deviation of the residuals from their
    median, scaled by 1.4826 to estimate a standard deviation; a month is
    flagged when ``|resid - median| / spread > threshold``.  Series whose
    residuals do not vary flag nothing: a spread below ``1e-9`` of the
    series' largest absolute value is rounding noise, not variation.
    Medians are exact per-series aggregates; a series has one row per month.
    """
    by_series = Window.partitionBy(key)
    rows = decomposed.where(F.col("resid").isNotNull())
    dev = rows.withColumn("_dev", F.abs(F.col("resid") - F.percentile("resid", 0.5).over(by_series)))
    spread = dev.withColumn("_spread", F.percentile("_dev", 0.5).over(by_series) * F.lit(1.4826)).withColumn(
        "_scale", F.max(F.abs("observed")).over(by_series))
    scored = spread.where(F.col("_spread") > F.lit(1e-9) * F.col("_scale")).withColumn("score", F.col("_dev") / F.col("_spread"))
    return scored.where(F.col("score") > threshold).select(
        key, "date", "observed", "trend", "seasonal", "resid", "score")
