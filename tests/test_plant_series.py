"""Seasons, level shifts and name matching against planted answers and brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from wellcast.operators.names import match_names
from wellcast.operators.plant_series import _bends, _in_rows, find_shifts, level_shifts, plant_seasons, seasonal_peaks, split_series

SEASON = np.array([3, 1, -2, -5, 0, 4, 6, 2, -1, -3, -4, -1.0])


def test_line_and_season_are_recovered_whatever_is_missing(spark):
    pick = random.Random(4)
    rows = [(1, 2010 + m // 12, m % 12, None if pick.random() < 0.05 else float(50 + 0.3 * m + SEASON[m % 12])) for m in range(120) if pick.random() > 0.1]
    rows += [(2, 2010, m, 5.0) for m in range(12)] + [(3, 2010 + m // 11, m % 11, 5.0) for m in range(60)]
    rows += [(4, 2010 + m // 12, m % 12, 7.0) for m in range(40)]
    months = spark.createDataFrame(rows, "plant_id long, year int, month int, surface double")
    seasons = plant_seasons(months)
    found = seasons.toPandas()
    assert set(found["plant_id"]) == {1, 4}
    own = found[found["plant_id"] == 1].sort_values("date")
    first = min(y * 12 + m for p, y, m, _ in rows if p == 1) - 2010 * 12
    at = np.arange(first, first + len(own))
    np.testing.assert_allclose(own["trend"], 50 + 0.3 * at, atol=1e-6)
    np.testing.assert_allclose(own["seasonal"], SEASON[at % 12], atol=1e-6)
    assert own["resid"].abs().max() < 1e-6 and own["observed"].isna().sum() == own["resid"].isna().sum() > 0
    peaks = {r["plant_id"]: (r["peak_month"], r["low_month"], round(r["amplitude"], 6)) for r in seasonal_peaks(seasons).collect()}
    assert peaks == {1: ("Jul", "Apr", 11.0), 4: ("Jan", "Jan", 0.0)}


def test_trend_and_season_are_the_least_squares_solution():
    rng = np.random.default_rng(2)
    at = np.sort(rng.choice(60, 45, replace=False)) + 24_000
    values = rng.normal(size=45)
    every, observed, trend, season = split_series(at, values)

    def cost(trend, season):
        return np.nansum((observed - trend - season) ** 2) + 100 * np.sum(np.diff(trend, n=2) ** 2)

    least = cost(trend, season)
    for _ in range(50):
        change = rng.normal(size=12) * 1e-3
        assert cost(trend + rng.normal(size=len(trend)) * 1e-3, season + (change - change.mean())[every % 12]) > least


def brute_shifts(at, x):
    """Every way to cut, by trying them all."""
    n, noise = len(x), np.mean(np.diff(x, n=2) ** 2) / 6

    def run(a, b):
        line = np.polyfit(at[a:b] - at[0], x[a:b], 1)
        return np.sum((np.polyval(line, at[a:b] - at[0]) - x[a:b]) ** 2)

    runs = {(a, b): run(a, b) for a in range(n) for b in range(a + 12, n + 1)}
    ways = [cuts for k in range(n // 12) for cuts in itertools.combinations(range(12, n - 11), k)
            if all(b - a >= 12 for a, b in zip((0, *cuts), (*cuts, n)))]
    costs = [sum(runs[p] for p in zip((0, *c), (*c, n))) + 10 * len(c) * noise * np.log(n) for c in ways]
    least = min(costs) + 1e-9 * np.sum(x**2)
    return next(c for c, cost in sorted(zip(ways, costs), key=lambda w: (len(w[0]), w[0])) if cost <= least)


@pytest.mark.parametrize("seed", range(8))
def test_cuts_equal_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    at = np.sort(rng.choice(70, 45, replace=False)).astype(float)
    x = rng.normal(size=45) + 6 * (np.arange(45) > 15 + seed) * (seed % 3 > 0) - 8 * (np.arange(45) > 32) * (seed % 2)
    assert tuple(np.searchsorted(at, find_shifts(at, x)[0])) == brute_shifts(at, x)


def test_planted_shift_is_found_and_flat_series_have_none(spark):
    def rows(plant, value):
        return [(plant, 2010 + m // 12, m % 12, float(value(m))) for m in range(96)]

    jump = rows(1, lambda m: 100 + SEASON[m % 12] + (m * 7 % 5) / 10 + 40 * (m >= 50))
    months = spark.createDataFrame(jump + rows(2, lambda m: 30) + rows(3, lambda m: 2 * jump[m][3]), "plant_id long, year int, month int, surface double")
    found = {r["plant_id"]: r for r in level_shifts(plant_seasons(months)).collect()}
    assert sorted(found) == [1, 3] and str(found[1]["date"]) == "2014-03-01" == str(found[3]["date"])
    assert 30 < found[1]["after"] - found[1]["before"] < 50
    assert found[3]["before"] == pytest.approx(2 * found[1]["before"]) and found[3]["after"] == pytest.approx(2 * found[1]["after"])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_are_matched_as_by_comparing_all(spark):
    """Station names made up for the test."""
    pick = random.Random(8)
    parts = ["Mor", "Ell", "Tav", "Ösk", "Bren", "Lo", "Wick", "Han"]
    names = [f"{pick.choice(parts)}{pick.choice(parts).lower()} {pick.choice(['Treatment Works', 'Reservoir', ''])} {pick.randint(1, 40):02d}" for _ in range(250)]
    names += ["", " ", "a", "ab", "abc", "AB ", "aaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaa", "x" * 200 + "yz"]
    asked = [None, "zzzzzzzz", "b", "aaaaaaaaaaaaaaaaaaa", "x" * 199 + "z"]
    for name in names:
        for _ in range(pick.randint(0, 3)):
            i = pick.randint(0, len(name))
            name = name[:i] + pick.choice(["", "q", "é"]) + name[i + pick.randint(0, 1):]
        asked.append(pick.choice([name, name.upper(), f" {name}\n"]))
    plants = spark.createDataFrame(list(enumerate(names)), "plant_id long, station string")
    reported = spark.createDataFrame(list(enumerate(asked)), "reported_id long, reported_name string")
    form = [n.strip(" \t\r\n").lower() for n in names]
    for row in match_names(reported, plants).collect():
        name = row["reported_name"]
        apart = [distance(name.strip(" \t\r\n").lower(), other) for other in form] if name is not None else [9]
        near = [i for i, d in enumerate(apart) if d == min(apart) <= 2]
        assert (row["distance"], row["candidates"], row["plant_id"]) == (
            min(apart) if near else None, len(near), near[0] if len(near) == 1 else None), name


def test_bends_are_squared_second_differences_and_are_not_kept():
    differences = np.diff(np.eye(40), n=2, axis=0)
    np.testing.assert_array_equal(_bends(40), differences.T @ differences)
    assert not hasattr(_bends, "cache_info")  # kept ones of many lengths would fill the memory of each worker


def test_many_plants_are_worked_out_in_small_parts():
    """Series made up for the test: a batch of many plants must not become one large result in memory."""
    point = pa.struct({"at": pa.int64(), "value": pa.float64()})
    series = pa.array([[{"at": m, "value": None if m == 3 else float(m + plant)} for m in range(5)] for plant in range(600)], pa.list_(point))
    batch = pa.RecordBatch.from_arrays([pa.array(range(600), pa.int64()), series], ["plant_id", "series"])
    parts = [*_in_rows([batch], lambda at, values: (at, values), ["at", "value"])]
    assert [len(part) for part in parts] == [5 * 256, 5 * 256, 5 * 88]
    rows = pa.Table.from_batches(parts).to_pandas()
    assert rows["plant_id"].tolist() == [plant for plant in range(600) for _ in range(5)]
    np.testing.assert_array_equal(rows["value"], np.where(rows["at"] == 3, np.nan, rows["at"] + rows["plant_id"]))
