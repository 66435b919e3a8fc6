"""Properties that hold on real tables: decomposition laws, independence of
series from each other, and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wellcast.operators import describe, seasonal
from wellcast.plans.panel_jobs import prepared_panel


def test_decomposition_laws(spark, odd_dir):
    dec = seasonal.seasonal_decompose(prepared_panel(spark, odd_dir))
    law = dec.where(F.col("trend").isNotNull()).select(
        F.max(F.abs(F.col("observed") - F.col("trend") - F.col("seasonal") - F.col("resid")))).first()[0]
    assert law is None or law < 1e-9
    idx = seasonal.seasonal_indices(seasonal.moving_average_trend(seasonal.eligible_rows(prepared_panel(spark, odd_dir))))
    sums = idx.groupBy("station").agg(F.sum("seasonal").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(abs(r["s"]) < 1e-6 and r["n"] == 12 for r in sums)


def test_series_do_not_influence_each_other(spark, small_dir):
    panel = prepared_panel(spark, small_dir)
    some = [r[0] for r in panel.select("station").distinct().orderBy("station").limit(3).collect()]
    alone = panel.where(F.col("station").isin(some))
    for op, key in [(describe.annual_summary, ["station", "year"]), (describe.linear_trend, ["station"]),
                    (describe.series_insights, ["station", "ordinal"])]:
        full = op(panel).where(F.col("station").isin(some)).orderBy(*key).collect()
        part = op(alone).orderBy(*key).collect()
        assert len(full) == len(part)
        for a, b in zip(full, part):
            for x, y in zip(a, b):
                assert (x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12))
    full_dec = seasonal.seasonal_decompose(panel).where(F.col("station").isin(some)).orderBy("station", "date")
    part_dec = seasonal.seasonal_decompose(alone).orderBy("station", "date")
    assert full_dec.select("station", "date", "seasonal").collect() == part_dec.select(
        "station", "date", "seasonal").collect()


def test_results_ignore_partitioning(spark, small_dir):
    panel = prepared_panel(spark, small_dir)
    a = describe.annual_summary(panel.repartition(1))
    b = describe.annual_summary(panel.repartition(13, "year"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
