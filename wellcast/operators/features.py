"""Model features: min-max scaling fitted on the whole panel and a
repeatable hold-out split.

The six features are month, year, station code, borehole production and
the two surface lags; the label is surface production.  All stations are
pooled into one model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Panel column -> scaled feature column, in model order.
FEATURES = {
    "month": "f_month",
    "year": "f_year",
    "station_encoded": "f_station",
    "borehole": "f_borehole",
    "surface_lag_1": "f_lag_1",
    "surface_lag_2": "f_lag_2",
}
FEATURE_COLUMNS = list(FEATURES.values())
LABEL = "label"
# Scaled features of the panel lie in 0 to 1; trees can tell this value from all of them.
MISSING = -1.0


def feature_bounds(panel: DataFrame) -> DataFrame:
    """``(feature, min_value, max_value)`` of each feature over all panel rows."""
    aggs = []
    for c in FEATURES:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = panel.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value")) for c in FEATURES]
    return wide.select(F.inline(F.array(*rows)))


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The scaler's fitted state: six (min, max) pairs, small by construction."""
    return {r["feature"]: (r["min_value"], r["max_value"]) for r in bounds.collect()}


def scale(x: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``, 0.0 for a constant feature, not clipped; NULL stays NULL."""
    x = x.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def scaled_features(bounds: dict, values: dict[str, Column]) -> dict[str, Column]:
    """Scaled feature columns from raw feature expressions keyed by panel column."""
    return {FEATURES[c]: scale(values[c], *bounds[c]) for c in FEATURES}


def feature_matrix(panel: DataFrame, bounds: dict, key: str = "station") -> DataFrame:
    """``key, date, f_*..., label`` for every panel row."""
    feats = scaled_features(bounds, {c: F.col(c) for c in FEATURES})
    return panel.select(key, "date", *[v.alias(k) for k, v in feats.items()],
                        F.col("surface").alias(LABEL))


def model_rows(matrix: DataFrame) -> DataFrame:
    """Rows whose label and six features are all present."""
    cond = F.col(LABEL).isNotNull()
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return matrix.where(cond)


def labelled_rows(matrix: DataFrame) -> DataFrame:
    """All rows with a label, their missing features marked for tree models."""
    return mark_missing(matrix.where(F.col(LABEL).isNotNull()))


def mark_missing(rows: DataFrame) -> DataFrame:
    """Put ``MISSING`` in the place of NULL features."""
    return rows.fillna(MISSING, FEATURE_COLUMNS)


def holdout_split(rows: DataFrame, ids=("station", "date"), test_fraction: float = 0.2,
                  seed: int = 42, bucket_bits: int = 20) -> DataFrame:
    """Adds ``is_test``: exactly ``ceil(test_fraction * n)`` rows, the ones with the
    smallest ``xxhash64(seed, ids...)`` (ties broken by the ids).

    The marks depend only on the ids and the seed, never on partitioning or
    row order.  Rows are counted per hash bucket (at most ``2^bucket_bits``
    buckets); the bucket holding the cut and the number of rows before it
    (two numbers) come back to the driver.  Every other row is then marked by
    a narrow comparison of its bucket, and only the rows of the cut bucket
    are ranked, so the full data is never shuffled.
    """
    ids = list(ids)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # One row per bucket (bounded by 2^bucket_bits), so these windows are small.
    running = F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_c").over(Window.partitionBy())
    cumulative = counts.select("_b", "_c", running.alias("_upto"), F.ceil(total * F.lit(test_fraction)).alias("_k"))
    cut = cumulative.where(F.col("_upto") >= F.col("_k")).orderBy("_b").select(
        "_b", (F.col("_upto") - F.col("_c")).alias("_before"), "_k").first()
    if cut is None or cut["_k"] == 0:
        return hashed.withColumn("is_test", F.lit(False)).drop("_h", "_b")
    b, before, k = cut["_b"], cut["_before"], cut["_k"]
    settled = hashed.where(F.col("_b") != F.lit(b)).withColumn("is_test", F.col("_b") < F.lit(b))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *ids))
    ranked = hashed.where(F.col("_b") == F.lit(b)).withColumn("is_test", rank <= F.lit(k - before))
    return settled.unionByName(ranked).drop("_h", "_b")
