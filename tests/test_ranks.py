"""Rank correlation against a NumPy version, with ties, gaps and one very common value."""

import numpy as np
import pytest

from wellcast.operators.ranks import average_ranks, rank_correlation_matrix


def plain_ranks(values):
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


@pytest.mark.parametrize("rows", [400, 1, 0])
def test_rank_correlation_equals_a_plain_version(spark, rows):
    pick = np.random.default_rng(3)
    a = np.where(pick.random(rows) < 0.4, 0.0, pick.normal(size=rows).round(1))
    b = np.exp(3 * a) + pick.integers(0, 3, rows)
    table = [(None if i % 11 == 3 else float(x), None if i % 7 == 2 else float(y), i % 12, 5) for i, (x, y) in enumerate(zip(a, b))]
    panel = spark.createDataFrame(table, "a double, b double, c int, flat int")
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in rank_correlation_matrix(panel, ["a", "b", "c", "flat"]).collect()}
    assert len(found) == 16
    values = np.array(table, float).reshape(-1, 4)
    for i, one in enumerate(["a", "b", "c", "flat"]):
        for j, other in enumerate(["a", "b", "c", "flat"]):
            both = values[~np.isnan(values[:, [i, j]]).any(axis=1)][:, [i, j]]
            if len(both) < 2 or "flat" in (one, other):
                assert found[one, other] is None
            else:
                assert found[one, other] == pytest.approx(np.corrcoef(plain_ranks(both[:, 0]), plain_ranks(both[:, 1]))[0, 1], abs=1e-12)


def test_ranks_do_not_depend_on_the_ranges(spark):
    counts = spark.createDataFrame([(g, float(v), v % 4 + 1) for g in "xy" for v in range(50)], "g string, value double, n long")
    one, many = ({(r["g"], r["value"]): r["mid_rank"] for r in average_ranks(counts, ["g"], "value", parts).collect()} for parts in (1, 13))
    assert one == many
    values = np.repeat(np.arange(50.0), np.arange(50) % 4 + 1)
    centred = plain_ranks(values) - (len(values) + 1) / 2
    assert all(one["x", v] == r for v, r in zip(values, centred))
