"""The dip statistic and its Spark test: known values, invariances and the grouped job."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.operators.dip import dip_statistic, dip_test, uniform_dip


def test_even_grid_has_the_smallest_dip():
    for n in (2, 7, 50):
        assert dip_statistic(np.arange(n)) == pytest.approx(1 / (2 * n))


def test_two_equal_point_masses_give_a_quarter():
    assert dip_statistic([0.0, 1.0], [500, 500]) == pytest.approx(0.25)


def test_constant_sample():
    assert dip_statistic([3.0], [10]) == pytest.approx(1 / 20)


@pytest.mark.parametrize("seed", range(6))
def test_invariant_to_reflection_and_affine_maps(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(0, 1, 40 + seed * 7), rng.normal(3, 0.5, 25)])
    d = dip_statistic(x)
    assert dip_statistic(-x) == pytest.approx(d, abs=1e-12)
    assert dip_statistic(2.5 * x - 4) == pytest.approx(d, abs=1e-12)
    assert 1 / (2 * len(x)) - 1e-12 <= d <= 0.25 + 1e-12


@pytest.mark.parametrize("seed", range(6))
def test_tied_runs_compress_exactly(seed):
    rng = np.random.default_rng(100 + seed)
    v = rng.integers(0, 12, 300).astype(float)
    vals, counts = np.unique(v, return_counts=True)
    assert dip_statistic(vals, counts) == pytest.approx(dip_statistic(v), abs=1e-12)
    assert dip_statistic(-vals, counts) == pytest.approx(dip_statistic(v), abs=1e-12)


def test_bimodal_sample_dips_more_than_uniform_samples():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(0, 1, 200), rng.normal(6, 1, 200)])
    null = [uniform_dip(400, 1, r) for r in range(200)]
    assert dip_statistic(x) > max(null)


def test_uniform_replicates_are_reproducible():
    assert uniform_dip(150, 3, 9) == uniform_dip(150, 3, 9)
    assert uniform_dip(150, 3, 9) != uniform_dip(150, 3, 10)


def test_grouped_job_matches_direct_computation(spark):
    rng = np.random.default_rng(11)
    bimodal = np.round(np.concatenate([rng.normal(10, 2, 150), rng.normal(40, 2, 150)]))
    flat = np.round(rng.uniform(0, 50, 300))
    rows = [("two", float(v)) for v in bimodal] + [("one", float(v)) for v in flat]
    rows += [("one", None), ("two", None)]  # odd rows: missing scores are ignored
    df = spark.createDataFrame(rows, "g string, score double")
    got = {r["g"]: r for r in dip_test(df, ["g"], "score", reps=300).collect()}
    assert got["two"]["n"] == 300 and got["one"]["n"] == 300
    assert got["two"]["dip"] == pytest.approx(dip_statistic(bimodal))
    assert got["one"]["dip"] == pytest.approx(dip_statistic(flat))
    assert got["two"]["p_value"] < 0.01
    assert got["one"]["p_value"] > 0.05
    null = [uniform_dip(300, 20250101, r) for r in range(300)]
    assert got["one"]["p_value"] == pytest.approx(np.mean(np.array(null) >= dip_statistic(flat)))


def test_groups_in_pieces_have_the_same_dip(spark):
    rng = np.random.default_rng(21)
    samples = {
        "two": np.concatenate([rng.normal(0, 1, 400), rng.normal(5, 1, 300)]), "flat": rng.uniform(0, 1, 500),
        "tied": np.round(np.concatenate([rng.normal(10, 3, 900), rng.normal(30, 3, 900)]), 1),
        None: rng.exponential(size=350), "small": rng.integers(0, 9, 200).astype(float),
    }
    # "tied" has long runs at both ends and in the middle.
    samples["tied"] = np.concatenate([samples["tied"], np.full(60, -5.0), np.full(80, 20.05), np.full(70, 60.0)])
    df = spark.createDataFrame([(g, float(v)) for g, vs in samples.items() for v in vs], "g string, score double")
    got = {r["g"]: r for r in dip_test(df, ["g"], "score", reps=20, task_values=40).collect()}
    assert got.keys() == samples.keys()
    for g, vs in samples.items():
        assert got[g]["n"] == len(vs) and got[g]["dip"] == pytest.approx(dip_statistic(vs), abs=1e-12)
        assert got[g]["p_value"] is not None
