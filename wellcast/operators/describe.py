"""Descriptive statistics of every series in the panel at once.

Each operator is one grouped aggregation (with a per-station window where
row positions matter), so Spark computes partial aggregates map-side and
shuffles only one small row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import exact_mean, pearson, round_half_even, varies

MEASURES = ("surface", "borehole")


def slope(y: str, t: str = "t"):
    """Least-squares slope of ``y`` on ``t`` as an aggregate; exactly 0 for a constant ``y``."""
    flat = (F.count(y) >= 2) & (F.max(y) == F.min(y))
    return F.when(flat, F.lit(0.0)).otherwise(F.regr_slope(y, t))


def _stats(m: str):
    return [exact_mean(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max"),
            F.min(m).alias(f"{m}_min"), F.stddev_samp(m).alias(f"{m}_std")]


def annual_summary(panel: DataFrame, key: str = "station", measures: Sequence[str] = MEASURES,
                   places: int = 2) -> DataFrame:
    """Per series and year: mean, max, min and sample std of each measure, rounded half to even."""
    aggs = [a for m in measures for a in _stats(m)]
    out = panel.groupBy(key, "year").agg(*aggs)
    stat_cols = [c for c in out.columns if c not in (key, "year")]
    return out.select(key, "year", *[round_half_even(c, places).alias(c) for c in stat_cols])


def annual_means(panel: DataFrame, key: str = "station", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per series and year: unrounded mean of each measure."""
    return panel.groupBy(key, "year").agg(*[F.avg(m).alias(f"{m}_mean") for m in measures])


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     variable: str = "source", value: str = "production",
                     names: Sequence[str] | None = None) -> DataFrame:
    """Wide measure columns to long rows ``(ids..., variable, value)``."""
    names = list(names or measures)
    renamed = df.select(*ids, *[F.col(m).alias(n) for m, n in zip(measures, names)])
    return renamed.unpivot(list(ids), names, variable, value)


def annual_means_long(panel: DataFrame, key: str = "station") -> DataFrame:
    means = annual_means(panel, key)
    return unpivot_measures(means, [key, "year"], ["surface_mean", "borehole_mean"],
                            names=["surface", "borehole"])


def series_summary(panel: DataFrame, key: str = "station", measures: Sequence[str] = MEASURES) -> DataFrame:
    """First and last year, span in years, row count and mean of each measure per series."""
    return (panel.groupBy(key)
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(f"{m}_mean") for m in measures])
            .select(key, "first_year", "last_year",
                    (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("span_years"),
                    "n_rows", *[f"{m}_mean" for m in measures]))


def series_position(panel: DataFrame, key: str = "station", order=("date",)) -> DataFrame:
    """``t``: 0-based row position in the series; ``n``: the series length."""
    w = Window.partitionBy(key).orderBy(*order)
    return (panel.withColumn("t", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int")))


def linear_trend(panel: DataFrame, key: str = "station", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Least-squares slope of each measure against row position, per series.

    Rows with a NULL measure are left out but keep their position; fewer
    than two points give NULL.
    """
    pos = series_position(panel, key)
    return pos.groupBy(key).agg(*[slope(m).alias(f"{m}_slope") for m in measures])


def _variability_aggs(m: str = "surface"):
    return [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]


def variability(panel: DataFrame, key: str = "station", measure: str = "surface") -> DataFrame:
    """Mean, sample std and coefficient of variation (std / mean; NULL for a zero mean)."""
    out = panel.groupBy(key).agg(*_variability_aggs(measure))
    return out.withColumn("cv", F.try_divide(F.col(f"{measure}_std"), F.col(f"{measure}_mean")))


def is_highly_variable(mean, std, limit: float = 0.3):
    """std / mean > limit, or a zero mean with a positive std; NULL std is stable."""
    mean, std = F.col(mean) if isinstance(mean, str) else mean, F.col(std) if isinstance(std, str) else std
    return F.coalesce(F.when(mean == 0, std > 0).otherwise(F.try_divide(std, mean) > F.lit(limit)),
                      F.lit(False))


def series_insights(panel: DataFrame, key: str = "station", cv_limit: float = 0.3) -> DataFrame:
    """Three findings per series: surface trend, borehole trend, surface variability."""
    pos = series_position(panel, key)
    stats = pos.groupBy(key).agg(slope("surface").alias("ss"), slope("borehole").alias("bs"),
                                 *_variability_aggs("surface"))

    def direction(c):
        return F.when(F.col(c) > 0, F.lit("increasing")).otherwise(F.lit("decreasing"))

    high = is_highly_variable("surface_mean", "surface_std", cv_limit)
    findings = F.array(
        F.struct(F.lit(1).alias("ordinal"), F.lit("surface_trend").alias("code"), direction("ss").alias("label")),
        F.struct(F.lit(2).alias("ordinal"), F.lit("borehole_trend").alias("code"), direction("bs").alias("label")),
        F.struct(F.lit(3).alias("ordinal"), F.lit("surface_variability").alias("code"),
                 F.when(high, F.lit("high")).otherwise(F.lit("stable")).alias("label")),
    )
    return stats.select(key, F.inline(findings))


def correlation_matrix(panel: DataFrame, cols: Sequence[str] = ("surface", "borehole", "month", "year")) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair, in one pass.

    One aggregation computes the co-moments of all pairs; the 4 x 4 result
    is then unfolded into ``(col_a, col_b, corr)`` rows.  A pair with fewer
    than two rows or a constant side is NULL; the diagonal is 1.0 otherwise.
    """
    cols = list(cols)
    numeric = panel.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i < j:
                aggs.append(pearson(a, b).alias(f"{a}__{b}"))
            elif i == j:
                aggs.append(F.when(varies(F.col(a)), F.lit(1.0)).alias(f"{a}__{a}"))
    wide = numeric.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            src = f"{a}__{b}" if i <= j else f"{b}__{a}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(src).alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def per_series_correlation(panel: DataFrame, key: str = "station", x: str = "surface",
                           y: str = "borehole") -> DataFrame:
    """Per series: number of complete pairs and their Pearson correlation."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return panel.groupBy(key).agg(F.count(F.when(both, F.lit(1))).alias("n_pairs"),
                                  pearson(x, y).alias("corr"))


def approx_series_count(panel: DataFrame, key: str = "station", by: str = "year",
                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per ``by`` value (relative std ``rsd``)."""
    return panel.groupBy(by).agg(F.approx_count_distinct(key, rsd).alias("stations"))


def history_eligibility(panel: DataFrame, key: str = "station", measure: str = "surface",
                        min_forecast: int = 2, min_decompose: int = 24) -> DataFrame:
    """Row count and whether the series can be forecast and decomposed."""
    return (panel.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.count(measure).alias("_nn"))
            .select(key, "n", (F.col("n") >= min_forecast).alias("can_forecast"),
                    ((F.col("n") >= min_decompose) & (F.col("_nn") == F.col("n"))).alias("can_decompose")))


def regression_scores(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, RMSE and R² of ``prediction`` against ``label``, optionally per group.

    R² is 1 - SSE/SST; when the label is constant it is 1 for a perfect fit
    and 0 otherwise.
    """
    err = F.col(label) - F.col(prediction)
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
                F.regr_syy(F.col(label), F.col(label)).alias("_sst"),
                varies(F.col(label)).alias("_varies"))
    r2 = (F.when(~F.col("_varies"), F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return out.select(*by, "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), r2.alias("r2"))


def persistence_metrics(panel: DataFrame, key: str = "station") -> DataFrame:
    """Scores of the naive forecast "same as last month" (the prepared lag 1)."""
    rows = panel.where(F.col("surface").isNotNull())
    return regression_scores(rows, "surface", "surface_lag_1", [key])


def monthly_gaps(panel: DataFrame, key: str = "station") -> DataFrame:
    """Calendar months missing between a series' first and last row.

    Each row looks at the distance to the next row of its series; only
    pairs more than one month apart expand into the missing months, so the
    work is proportional to the gaps, not to the span.
    """
    w = Window.partitionBy(key).orderBy("date")
    nxt = panel.select(key, "date", F.lead("date").over(w).alias("_next"))
    gaps = nxt.where(F.col("_next").isNotNull() & (F.add_months("date", 1) < F.col("_next")))
    steps = F.sequence(F.lit(1), (F.months_between("_next", "date").cast("int") - 1))
    months = gaps.select(key, "date", F.explode(steps).alias("_k"))
    return months.select(key, F.add_months("date", F.col("_k")).alias("date"))
