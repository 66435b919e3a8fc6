"""Planning reports: levels that add up, and reports that agree with their forecast."""

from __future__ import annotations

import numpy as np
import pytest

from wellcast.operators import regional
from wellcast.plans import plant_jobs
from wellcast.plans.panel_jobs import prepared_panel
from wellcast.sources import tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_all_levels_of_the_forecast_add_up(spark, request, which):
    folder = request.getfixturevalue(which)
    found = plant_jobs.regional_forecast(spark, folder).toPandas()
    panel = plant_jobs.plant_panel(spark, folder).toPandas()
    year = panel["date"].map(lambda d: d.year)
    recent = panel[(year == year.max()) & panel["surface"].notna()]
    plants = found[found["level"] == "plant"]
    assert set(plants["plant_id"]) == set(recent["plant_id"]) and len(plants) == 24 * recent["plant_id"].nunique()
    assert np.isfinite(found["surface"]).all() and not found.duplicated(["level", "region", "utility_code", "plant_id", "date"]).any()
    totals = found.groupby(["date", "level"])[["plants", "surface"]].sum().unstack("level")
    for column in ("plants", "surface"):
        np.testing.assert_allclose(totals[column].to_numpy(), totals[column][["country"] * 4].to_numpy(), rtol=1e-9)


def test_seasonal_means_are_forecast(spark):
    rows = [(1, f"{y}-{m:02d}-01", float(m + y - 2020), 0.0, True) for y in (2018, 2019, 2020) for m in range(1, 13) if (y, m) not in ((2019, 5), (2020, 5))]
    rows += [(2, "2019-12-01", 5.0, 0.0, True), (3, "2020-01-01", None, 0.0, True), (4, "2020-06-01", 8.0, 0.0, True)]
    panel = spark.createDataFrame(rows, "plant_id long, date string, surface double, borehole double, reported boolean").selectExpr(
        "plant_id", "to_date(date) date", "surface", "borehole", "reported")
    found = {(r["plant_id"], str(r["date"])): float(r["surface"]) for r in regional.plant_forecast(panel, plant_jobs.F.lit(2020)).collect()}
    assert len(found) == 48 and {p for p, _ in found} == {1, 4}
    assert found[1, "2021-03-01"] == found[1, "2022-03-01"] == 2.5 and found[4, "2022-12-01"] == 8
    assert found[1, "2021-05-01"] == pytest.approx(np.mean([m - 0.5 for m in range(1, 13) if m != 5]), abs=1e-6)


def test_borehole_plan_agrees_with_itself(spark, small_dir):
    plan = plant_jobs.borehole_supply_plan(spark, small_dir).toPandas()
    assert (plan.groupby("utility_code")["surface_mean"].nunique() == 1).all()
    np.testing.assert_allclose(plan["shortfall"], np.maximum(plan["surface_mean"] - plan["surface_forecast"], 0))
    np.testing.assert_allclose(plan["extra_borehole"], np.minimum(plan["shortfall"], plan["spare"]))
    np.testing.assert_allclose(plan["unmet"], plan["shortfall"] - plan["extra_borehole"])
    fc = plant_jobs.regional_forecast(spark, small_dir).where("level = 'utility'").toPandas().set_index(["utility_code", "date"])["surface"]
    np.testing.assert_allclose(plan.set_index(["utility_code", "date"])["surface_forecast"].sort_index(), fc.sort_index(), rtol=1e-9)
    spare = {}
    registry = tables.plants(spark, small_dir).toPandas().set_index("plant_id")
    borehole = plant_jobs.plant_panel(spark, small_dir).toPandas().groupby("plant_id")["borehole"].mean().fillna(0)
    for row in plant_jobs.regional_forecast(spark, small_dir).where("level = 'plant'").collect():
        plant = registry.loc[row["plant_id"]]
        left = plant["design_capacity"] - row["surface"] - borehole[row["plant_id"]]
        usable = plant["source_type"] in ("borehole", "mixed") and left > 0
        spare[row["utility_code"], row["date"]] = spare.get((row["utility_code"], row["date"]), 0) + (left if usable else 0)
    np.testing.assert_allclose(plan["spare"], [spare[u, d] for u, d in zip(plan["utility_code"], plan["date"])], atol=1e-3)
