"""The skew-safe ordering helpers against brute-force pandas versions.

Tiny block sizes and many ranges force values to cross block and range
edges, which ordinary inputs never do."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wellcast.operators.cleaning import classify_lines
from wellcast.operators.ordering import fill_down, fill_down_global, global_row_index
from wellcast.sources import readings


def _rows(seed: int, groups: int = 6, max_len: int = 40, null_rate: float = 0.6):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        for i in range(rnd.randint(0, max_len)):
            v = None if rnd.random() < null_rate else rnd.randint(0, 99)
            w = None if rnd.random() < 0.9 else f"t{rnd.randint(0, 9)}"
            rows.append((g, i + 1, v, w))
    rows.append((99, 1, None, None))  # a group with no value at all
    rows.append((99, 2, None, None))
    return rows


def _expected(rows, by_group: bool):
    pdf = pd.DataFrame(rows, columns=["g", "i", "v", "w"]).sort_values(["g", "i"]).reset_index(drop=True)
    if by_group:
        filled = pdf.groupby("g")[["v", "w"]].ffill()
    else:
        filled = pdf[["v", "w"]].ffill()
    pdf[["v", "w"]] = filled
    return {(r.g, r.i): (None if pd.isna(r.v) else int(r.v), None if pd.isna(r.w) else r.w)
            for r in pdf.itertuples()}


@pytest.mark.parametrize("seed,block", [(1, 2), (2, 3), (3, 7), (4, 4096)])
def test_fill_down_across_blocks(spark, seed, block):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g int, i int, v int, w string")
    got = {(r.g, r.i): (r.v, r.w) for r in fill_down(df, ["v", "w"], ["g"], "i", block_size=block).collect()}
    assert got == _expected(rows, by_group=True)


def test_fill_down_summary_from_copies(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g int, i int, v int, w string")
    copies = df.unionByName(df.sample(0.5, seed=1))
    got = fill_down(df, ["v", "w"], ["g"], "i", block_size=3, summarise=copies).collect()
    assert {(r.g, r.i): (r.v, r.w) for r in got} == _expected(rows, by_group=True)


@pytest.mark.parametrize("seed,parts", [(6, 1), (7, 5), (8, 16)])
def test_fill_down_global(spark, seed, parts):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g int, i int, v int, w string")
    got = {(r.g, r.i): (r.v, r.w) for r in fill_down_global(df, ["v", "w"], ["g", "i"], partitions=parts).collect()}
    assert got == _expected(rows, by_group=False)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_global_row_index(spark, parts):
    # Made-up names, including a shared prefix that dominates the set.
    names = [f"Reservoir {i:04d}" for i in range(200)] + ["Äbc", "abc", "ABC", "abc ", "Zeta", "é"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = {r.s: r.k for r in global_row_index(df, ["s"], "k", partitions=parts).collect()}
    expected = {n: i for i, n in enumerate(sorted(names, key=lambda x: x.encode("utf-8")))}
    assert got == expected
    assert sorted(got.values()) == list(range(len(names)))


def test_fill_down_ignores_partitioning(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "g int, i int, v int, w string")
    a = fill_down(df.repartition(1), ["v", "w"], ["g"], "i", block_size=3)
    b = fill_down(df.repartition(7, F.col("i")), ["v", "w"], ["g"], "i", block_size=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lines_are_shuffled_once_for_copies_and_blanks(spark, small_dir, capsys):
    classify_lines(readings(spark, small_dir)).explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert shuffles and not [keys for keys in shuffles if "received_at" in keys]
