"""Trend, calendar season and level shifts of plants whose series have gaps.

A series has one value a month at most, so it fits into one row.  Spark brings each
plant's months together and deals out the plants; NumPy solves each series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.columns import month_abbreviation
from wellcast.operators.panel import month_start

#: Plants whose series are worked out before their rows are handed on.
PLANTS = 256
MIN_VALUES = 24
#: Weight of the trend's bends against its distance from the values.
SMOOTHNESS = 100.0
#: Values of a plant closer than this share of its largest value count as equal.
EQUAL = 1e-6

MIN_RUN = 12
#: What a cut must save, in units of the noise's variance and the logarithm of the number of values.
CUT_COST = 10.0


def _bends(n: int) -> np.ndarray:
    """The quadratic form that adds up the squared second differences of ``n`` numbers."""
    form, first = np.zeros((n, n)), np.arange(n - 2)
    for i, a in enumerate((1, -2, 1)):
        for j, b in enumerate((1, -2, 1)):
            form[first + i, first + j] += a * b
    return form


def split_series(months: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """All months from the first to the last, with the values observed, the trend and the season.

    ``months`` count from year 0.  Trend and season minimise the squared distance
    from the values plus ``SMOOTHNESS`` times the trend's squared second
    differences; the twelve seasonal values add up to 0.  Returns None for fewer
    than ``MIN_VALUES`` values or if a calendar month has none.
    """
    every = np.arange(months.min(), months.max() + 1)
    observed = np.full(len(every), np.nan)
    observed[months - every[0]] = values
    known = np.flatnonzero(~np.isnan(observed))
    phase = every % 12
    if len(known) < MIN_VALUES or len(np.unique(phase[known])) < 12:
        return None
    n = len(every)
    system = np.zeros((n + 12, n + 12))
    system[:n, :n] = SMOOTHNESS * _bends(n)
    system[n:, n:] = 1  # the sum of the season, which costs nothing at 0
    season_at = n + phase[known]
    for rows, columns in ((known, known), (known, season_at), (season_at, known), (season_at, season_at)):
        np.add.at(system, (rows, columns), 1)
    right = np.zeros(n + 12)
    right[known] = observed[known]
    np.add.at(right, season_at, observed[known])
    found = np.linalg.solve(system, right)
    return every, observed, found[:n], found[n:][phase]


def _in_rows(batches: Iterator[pa.RecordBatch], solve, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows that ``solve`` gives for each plant's months and values, some ``PLANTS`` at a time."""
    for batch in (whole.slice(at, PLANTS) for whole in batches for at in range(0, whole.num_rows, PLANTS)):
        series = batch.column("series")
        points, ends = series.flatten(), np.cumsum(series.value_lengths().to_numpy())[:-1]
        months, values = (np.split(points.field(c).to_numpy(zero_copy_only=False), ends) for c in ("at", "value"))
        found = [(plant, rows) for plant, *points in zip(batch.column("plant_id").to_numpy(), months, values, strict=True)
                 if (rows := solve(*points)) is not None]
        plants = np.repeat(np.array([plant for plant, _ in found], np.int64), [len(rows[0]) for _, rows in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(plants), *(pa.array(np.concatenate([np.zeros(0), *(rows[i] for _, rows in found)])) for i in range(len(columns)))],
            ["plant_id", *columns])


def _series(rows: DataFrame, at: Column, value: Column) -> DataFrame:
    """One row per plant with its ``series`` in order; a plant has one point a month at most."""
    point = F.struct(at.cast("long").alias("at"), value.cast("double").alias("value"))
    return rows.groupBy("plant_id").agg(F.sort_array(F.collect_list(point)).alias("series"))


def _dates(df: DataFrame) -> DataFrame:
    return df.withColumn("date", month_start(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12).cast("int")))


def plant_seasons(months: DataFrame) -> DataFrame:
    """Trend, season and remainder of each plant's surface production, for every month of its span.

    ``months`` has ``plant_id, year, month, surface``, one row for each month with a reading.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_rows(batches, split_series, ["at", "observed", "trend", "seasonal"])

    found = _series(months, F.col("year") * 12 + F.col("month"), F.col("surface")).mapInArrow(
        run, "plant_id long, at double, observed double, trend double, seasonal double")
    observed = F.nanvl("observed", F.lit(None).cast("double"))
    return _dates(found).select("plant_id", "date", observed.alias("observed"), "trend", "seasonal",
                                (observed - F.col("trend") - F.col("seasonal")).alias("resid"))


def seasonal_peaks(seasons: DataFrame) -> DataFrame:
    """Each plant's peak and lowest calendar month and the difference between them; nearly equal months count as the first."""
    months = seasons.groupBy("plant_id", (F.month("date") - 1).alias("month")).agg(
        F.max("seasonal").alias("seasonal"), F.max(F.abs("observed")).alias("size"))
    plants = months.groupBy("plant_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "seasonal"))).alias("s"), F.max("seasonal").alias("high"),
        F.min("seasonal").alias("low"), (F.max("size") * EQUAL).alias("equal"))

    def first(condition) -> Column:
        return month_abbreviation(F.filter("s", condition)[0]["month"])

    return plants.select("plant_id", first(lambda m: m["seasonal"] >= F.col("high") - F.col("equal")).alias("peak_month"),
                         first(lambda m: m["seasonal"] <= F.col("low") + F.col("equal")).alias("low_month"),
                         (F.col("high") - F.col("low")).alias("amplitude"))


def find_shifts(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Where a series is best cut into runs with a straight line each: the first month after each cut, and
    what the lines before and after it give for that month.

    Of all ways to cut, the one with the least squared distance plus the cuts' cost
    is taken.  Costs within rounding tie: fewer cuts win, then earlier ones.
    """
    n = len(values)
    if n < 2 * MIN_RUN:
        return None
    t, x = at - at.mean(), values - values.mean()
    noise = np.mean(np.diff(values, n=2) ** 2) / 6
    sums = [np.append(0, np.cumsum(part)) for part in (np.ones(n), t, x, t * t, t * x, x * x)]
    count, of_t, of_x, tt, tx, xx = (s[None, :] - s[:, None] for s in sums)
    long_enough = count >= MIN_RUN
    count = np.where(long_enough, count, 1)
    tt, tx, xx = tt - of_t**2 / count, tx - of_t * of_x / count, xx - of_x**2 / count
    slope = np.divide(tx, tt, out=np.zeros_like(tx), where=long_enough & (tt > 0))
    cost = np.where(long_enough, np.maximum(xx - slope * tx, 0), np.inf)
    #: best[k][i]: the least cost of all values from i on with k cuts.
    best = [cost[:, n]]
    for _ in range(n // MIN_RUN - 1):
        best.append(np.min(cost + best[-1][None, :], axis=1))
    totals = np.array([b[0] for b in best]) + CUT_COST * noise * np.log(n) * np.arange(len(best))
    equal = 1e-9 * np.sum(values**2)
    cuts = [0]
    for k in range(int(np.flatnonzero(totals <= totals.min() + equal)[0]), 0, -1):
        cuts.append(int(np.flatnonzero(cost[cuts[-1]] + best[k - 1] <= best[k][cuts[-1]] + equal)[0]))

    def line(start: int, stop: int, place: int) -> float:
        return values[start:stop].mean() + slope[start, stop] * (at[place] - at[start:stop].mean())

    ends = [*cuts[1:], n]
    before = [line(cuts[i], ends[i], ends[i]) for i in range(len(cuts) - 1)]
    after = [line(ends[i], ends[i + 1], ends[i]) for i in range(len(cuts) - 1)]
    return at[cuts[1:]], np.array(before), np.array(after)


def level_shifts(seasons: DataFrame) -> DataFrame:
    """Months in which a plant's production without its season jumped: ``plant_id, date, before, after``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_rows(batches, find_shifts, ["at", "before", "after"])

    known = seasons.where(F.col("observed").isNotNull())
    series = _series(known, F.year("date") * 12 + F.month("date") - 1, F.col("observed") - F.col("seasonal"))
    return _dates(series.mapInArrow(run, "plant_id long, at double, before double, after double")).select("plant_id", "date", "before", "after")
