"""The effect of permits on rent burden, and the risk of dead trees, against dense solutions with a column per level."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from meridian.operators.category_models import category_risk
from meridian.operators.effects import two_way_effect
from meridian.plans.panel import load_area_panel_job, supply_effect_job


def dense_effect(rows: pd.DataFrame):
    """Slope and clustered error from least squares on a column per unit and period."""
    levels = np.hstack([pd.get_dummies(rows.unit).to_numpy(float), pd.get_dummies(rows.period).to_numpy(float)])
    r = rows.x - levels @ np.linalg.lstsq(levels, rows.x, rcond=None)[0]
    full = np.column_stack([rows.x, levels])
    fit = np.linalg.lstsq(full, rows.y, rcond=None)[0]
    e = rows.y - full @ fit
    return fit[0], math.sqrt(((r * e).groupby(rows.unit).sum() ** 2).sum()) / (r ** 2).sum()


def test_uneven_panel(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame([(u, 2010 + t, rng.normal() + u) for u in range(30) for t in range(8) if rng.random() < 0.6], columns=["unit", "period", "x"])
    rows["y"] = -2 * rows.x + 5 * rows.unit + rows.period % 3 + rng.normal(size=len(rows))
    got = two_way_effect(spark.createDataFrame(rows), "unit", "period", "x", "y").first()
    slope, error = dense_effect(rows)
    assert (got["observations"], got["units"]) == (len(rows), rows.unit.nunique())
    assert got["estimate"] == pytest.approx(slope) and got["std_error"] == pytest.approx(error)
    assert got["p_value"] == pytest.approx(math.erfc(abs(slope / error) / math.sqrt(2)), rel=1e-6, abs=1e-30)


def test_effects_explain_the_measure(spark):
    rows = [(u, t, 3.3 * u + 0.7 * t, float(u * t)) for u in range(5) for t in range(4)]
    got = two_way_effect(spark.createDataFrame(rows, "u int, t int, x double, y double"), "u", "t", "x", "y").first()
    assert tuple(got) == (20, 5, None, None, None, None)


def test_few_units_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, 2, 2.0, 5.0), (2, 1, 0.0, 1.0), (2, 2, 3.0, 2.0)], "u int, t int, x double, y double")
    got = two_way_effect(rows, "u", "t", "x", "y").first()
    assert got["estimate"] == pytest.approx(-1.0) and tuple(got)[3:] == (None, None, None)
    assert tuple(two_way_effect(rows.limit(0), "u", "t", "x", "y").first()) == (0, 0, None, None, None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_supply_effect(spark, scale):
    folder = os.path.join(data_root(), scale)
    panel = load_area_panel_job(spark, folder).toPandas()
    permits = pd.read_parquet(f"{folder}/housing_permits.parquet").groupby(["cbsa", "year"]).new_housing_units_permitted.max()
    burden = panel.monthly_rent / panel.household_income.replace(0, np.nan)
    panel["y"] = 100 * burden / burden.median()
    supply = panel[["geoid", "year"]].assign(x=[permits.get(k, np.nan) for k in zip(panel.geoid, panel.year)] / panel.population * 1000, year=panel.year + 1)
    rows = panel[["geoid", "year", "y"]].merge(supply, on=["geoid", "year"]).dropna().rename(columns={"geoid": "unit", "year": "period"})
    got = supply_effect_job(spark, folder).first()
    slope, error = dense_effect(rows)
    assert (got["observations"], got["areas"]) == (len(rows), rows.unit.nunique())
    assert got["estimate"] == pytest.approx(slope, rel=1e-6) and got["std_error"] == pytest.approx(error, rel=1e-6)


def dense_risk(columns: np.ndarray, dead: np.ndarray) -> np.ndarray:
    """Penalised logit with a column per level; the first column is the intercept."""
    known = ~np.isnan(dead)
    a, y, held = columns[known], dead[known], np.r_[0.0, np.ones(columns.shape[1] - 1)]
    beta = np.zeros(columns.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-a @ beta))
        beta += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.diag(held), a.T @ (y - p) - held * beta)
    return 1 / (1 + np.exp(-columns @ beta))


def test_risk_of_small_tables(spark):
    schema = "id int, dead boolean, kind string, places array<int>, size double"
    rows = [(1, True, "a", [1, 2], 3.0), (2, False, "a", [], None), (3, None, "new", [9], 3.0), (4, False, "b", [1], 3.0)]
    got = {r["id"]: r["risk"] for r in category_risk(spark.createDataFrame(rows, schema), "dead", "kind", "places", ["size"]).collect()}
    assert got[1] + got[2] + got[4] == pytest.approx(1.0) and got[1] > got[4] and 0 < got[3] < 1
    same = category_risk(spark.createDataFrame(rows[1:], schema), "dead", "kind", "places", ["size"]).collect()
    assert len(same) == 3 and all(r["risk"] is None for r in same)
    assert category_risk(spark.createDataFrame([], schema), "dead", "kind", "places", ["size"]).isEmpty()
