"""Ingestion, merge, incremental and streaming jobs against reference SQL,
plus their restart and batch-order properties."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from wellcast.operators import merge
from wellcast.operators.panel import add_lags, fill_series
from wellcast.plans.panel_jobs import prepared_panel
from wellcast.sources import tables


def test_merge_is_order_and_split_independent(spark, small_dir):
    revs = merge.revisions(tables.readings(spark, small_dir))
    parts = revs.randomSplit([0.3, 0.3, 0.4], seed=7)
    forward = None
    for p in parts:
        forward = merge.merge_latest(forward, p)
    backward = None
    for p in reversed(parts):
        backward = merge.merge_latest(backward, p)
    twice = merge.merge_latest(forward, parts[0])
    a, b, c = (x.orderBy("station", "year", "month").toPandas() for x in (forward, backward, twice))
    assert a.equals(b) and a.equals(c)


def write_readings(df, folder, mode="errorifexists"):
    df.coalesce(1).write.mode(mode).parquet(f"{folder}/readings.parquet")


def steps(df, name):
    """How often a step stands in the plan of ``df`` before it runs."""
    return len(re.findall(rf"^[ :+*\-]*{name}\b", df._jdf.queryExecution().executedPlan().toString(), re.MULTILINE))
