"""Inspections: cleaning, shares, score distributions and the model grid against pandas/NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import pandas_impl as ref
from meridian.plans import inspections as I
from oracle import assert_same

PREDICTORS = I.PREDICTOR_SETS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    from conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def expected_clean(folder):
    return ref.clean_inspections(folder)


def test_clean_inspections(spark, folder, expected_clean):
    got = I.clean_inspections_job(spark, folder)
    assert_same(got, expected_clean[got.columns], key=["camis", "inspection_date"])


def test_grade_shares(spark, folder, expected_clean):
    got = I.grade_shares_job(spark, folder)
    exp = ref.grade_shares(expected_clean)
    assert_same(got, exp[got.columns], key=["district_id"], rel=1e-9)


def _districts(expected_clean):
    d = ref.grade_shares(expected_clean)
    for c in I.INDICATORS:
        d[f"z_{c}"] = ref.zscore(d[c])
    return d


def _numpy_fits(expected_clean):
    d = _districts(expected_clean)
    out = {}
    for g in "ABC":
        for k, preds in enumerate(PREDICTORS, start=1):
            u = d.dropna(subset=list(preds))
            X = np.column_stack([np.ones(len(u))] + [u[p].to_numpy(float) for p in preds])
            s = u[f"count_{g.lower()}"].to_numpy(float)
            n = u["inspections"].to_numpy(float)
            beta, cov, p = ref.logit_fit(s, n, X)
            out[f"{g}_P{k}"] = (beta, cov, p, s, n, X)
    return out


def test_glm_grid_matches_newton(spark, folder, expected_clean):
    fits = _numpy_fits(expected_clean)
    got = I.glm_grid_job(spark, folder).toPandas()
    assert len(got) == sum(len(v[0]) for v in fits.values())
    for r in got.itertuples():
        beta, cov, *_ = fits[r.model_id]
        i = I._terms(r.model_id).index(r.term)
        assert r.converged
        assert r.estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert r.std_error == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)


def test_glm_compare_and_wald(spark, folder, expected_clean):
    fits = _numpy_fits(expected_clean)
    cmp = I.glm_compare_job(spark, folder).toPandas().set_index("model_id")
    for m, (beta, cov, p, s, n, X) in fits.items():
        loglik = np.sum(ref.log_choose(n, s) + ref.xlogy(s, p) + ref.xlogy(n - s, 1 - p))
        dev = 2 * np.sum(ref.xlogy(s, s / (n * p)) + ref.xlogy(n - s, (n - s) / (n * (1 - p))))
        p0 = s.sum() / n.sum()
        null = 2 * np.sum(ref.xlogy(s, s / (n * p0)) + ref.xlogy(n - s, (n - s) / (n * (1 - p0))))
        row = cmp.loc[m]
        assert row["aic"] == pytest.approx(-2 * loglik + 2 * X.shape[1], rel=1e-7)
        assert row["deviance"] == pytest.approx(dev, rel=1e-6, abs=1e-8)
        assert row["null_deviance"] == pytest.approx(null, rel=1e-7)
        assert row["n"] == len(s)
    for g in "ABC":
        part = cmp[cmp["grade"] == g].sort_values("aic")
        assert list(part["rank_in_grade"]) == sorted(part["rank_in_grade"])
    wald = I.glm_wald_job(spark, folder).toPandas()
    for r in wald.itertuples():
        beta, cov, p, s, n, X = fits[r.model_id]
        i = I._terms(r.model_id).index(r.term)
        bread = cov
        meat = X.T @ (X * ((s - n * p) ** 2)[:, None])
        hc1 = bread @ meat @ bread * len(s) / (len(s) - X.shape[1])
        assert r.se_hc1 == pytest.approx(math.sqrt(hc1[i, i]), rel=1e-5)
        assert r.se_classical == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)
        z = beta[i] / math.sqrt(hc1[i, i])
        assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-5, abs=1e-12)


def test_predict_band_and_supervised_index(spark, folder, expected_clean):
    fits = _numpy_fits(expected_clean)
    beta, cov, *_ = fits["A_P1"]
    d = _districts(expected_clean).dropna(subset=["z_poverty"])
    lo, hi = d["z_poverty"].min(), d["z_poverty"].max()
    band = I.glm_predict_job(spark, folder).toPandas().sort_values("point")
    assert list(band["point"]) == list(range(300))
    x = lo + (hi - lo) * np.arange(300) / 299
    eta = beta[0] + beta[1] * x
    se = np.sqrt(cov[0, 0] + 2 * cov[0, 1] * x + cov[1, 1] * x * x)
    np.testing.assert_allclose(band["x"], x, rtol=1e-9)
    np.testing.assert_allclose(band["fit"], 1 / (1 + np.exp(-eta)), rtol=1e-6)
    np.testing.assert_allclose(band["upper"], 1 / (1 + np.exp(-(eta + 1.96 * se))), rtol=1e-6)
    beta6, *_ = fits["A_P6"]
    d6 = _districts(expected_clean).dropna(subset=[f"z_{c}" for c in I.INDICATORS])
    raw = sum(beta6[i + 1] * d6[f"z_{c}"] for i, c in enumerate(I.INDICATORS))
    z = ref.zscore(raw)
    idx = 100 * (z - z.min()) / (z.max() - z.min())
    got = I.supervised_index_job(spark, folder).toPandas().set_index("district_id")
    for did, r, v in zip(d6["district_id"], raw, idx):
        assert got.loc[did, "raw"] == pytest.approx(r, rel=1e-6, abs=1e-9)
        assert got.loc[did, "index"] == pytest.approx(v, rel=1e-6, abs=1e-6)
    assert got["weights"].iloc[0] == pytest.approx(list(beta6[1:]), rel=1e-6)


def test_equal_weight_index(spark, folder):
    prof = ref.table(folder, "district_profiles")
    d = prof[prof["id"] >= 100].copy()
    zs = pd.concat([ref.zscore(d[c]) for c in I.INDICATORS], axis=1)
    d["raw"] = zs.mean(axis=1, skipna=True)
    z = ref.zscore(d["raw"])
    d["index"] = 100 * (z - z.min()) / (z.max() - z.min())
    assert_same(I.equal_weight_index_job(spark, folder), d[["id", "name", "raw", "index"]], key=["id"], rel=1e-9)


def test_score_distributions(spark, folder, expected_clean):
    scores = expected_clean["score"].dropna().to_numpy(float)
    hist = I.score_histogram_job(spark, folder).toPandas()
    bins = np.ceil(scores / 2 - 0.5)
    centers, counts = np.unique(bins * 2, return_counts=True)
    h = hist.sort_values("center")
    np.testing.assert_allclose(h["center"], centers)
    np.testing.assert_array_equal(h["count"], counts)
    assert (h["median"] == np.median(scores)).all()
    box = I.score_box_job(spark, folder).toPandas().set_index("grade")
    dens = I.score_density_job(spark, folder).toPandas()
    for g, grp in expected_clean.dropna(subset=["score"]).groupby("grade"):
        v = np.sort(grp["score"].to_numpy(float))
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = v[v >= q1 - 1.5 * iqr].min(), v[v <= q3 + 1.5 * iqr].max()
        r = box.loc[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["whisker_low"], r["whisker_high"]) == (lo, hi)
        assert r["outliers"] == int(((v < lo) | (v > hi)).sum())
        if len(v) >= 2:
            sd = v.std(ddof=1)
            m = min(sd, iqr / 1.34) or sd
            bw = 0.9 * m * len(v) ** -0.2
            x = v.min() + (v.max() - v.min()) * np.arange(512) / 511
            est = np.exp(-0.5 * ((x[:, None] - v[None, :]) / bw) ** 2).sum(axis=1) / (len(v) * bw * math.sqrt(2 * math.pi))
            got = dens[dens["grade"] == g].sort_values("point")
            np.testing.assert_allclose(got["density"], est, rtol=1e-9)
            assert got["bandwidth"].iloc[0] == pytest.approx(bw)


def test_box_summary_documented_case(spark):
    rows = spark.createDataFrame([("A", float(v)) for v in (1, 2, 4, 10)], "grade string, score double")
    r = I.score_box(rows).first()
    assert (r["q1"], r["median"], r["q3"], r["outliers"]) == (1.75, 3.0, 5.5, 0)


def test_correlations(spark, folder, expected_clean):
    shares = ref.grade_shares(expected_clean)
    got = I.correlations_job(spark, folder).toPandas()
    assert len(got) == 10
    for r in got.itertuples():
        both = shares[[r.left_measure, r.right_measure]].dropna()
        assert r.n == len(both)
        assert r.r == pytest.approx(np.corrcoef(both.iloc[:, 0], both.iloc[:, 1])[0, 1], rel=1e-9)


def test_audit_nulls(spark, folder):
    raw = ref.table(folder, "inspections")
    got = I.audit_nulls_job(spark, folder).toPandas().set_index("column_name")
    assert list(got.index) == list(raw.columns)
    for c in raw.columns:
        nulls = int(raw[c].isna().sum())
        tokens = 0
        if raw[c].dtype == object:
            tokens = int(raw[c].dropna().map(lambda s: s.strip() in ("N/A", "NA", "n/a", "")).sum())
        assert (got.loc[c, "rows"], got.loc[c, "nulls"], got.loc[c, "tokens"]) == (len(raw), nulls, tokens)
        assert got.loc[c, "after_cleaning"] == nulls + tokens


def _inspected(spark, poverty):
    """Made-up inspections of three districts with the given poverty rates."""
    rows = [(d, "ABC"[i % 3] if i < 4 + d % 3 else "A", float(i), p, 20.0 + d % 2, 5.0 + d % 3)
            for d, p in enumerate(poverty, start=101) for i in range(9)]
    return spark.createDataFrame([(d, f"d{d}", g, s, p, r, u) for d, g, s, p, r, u in rows],
                                 "district_id int, district string, grade string, score double, poverty double, "
                                 "rent_burden double, unemployment double")


@pytest.mark.parametrize("poverty", [[None, None, None], [9.0, 9.0, 9.0], [9.0]])
def test_every_model_is_reported_without_usable_indicators(spark, poverty):
    districts, fits = I.fit_grid(_inspected(spark, poverty))
    terms = I.grid_coefficients(spark, fits).toPandas()
    assert terms.model_id.nunique() == 18 and len(terms) == 3 * (2 * 3 + 3 * 2 + 4)
    assert terms[terms.model_id == "A_P1"].estimate.isna().all()
    assert I.grid_compare(spark, fits).count() == 18 and I.grid_wald(spark, fits).count() == len(terms)
    assert all(r.fit is None for r in I.predict_band(spark, districts, fits).collect())
    I.supervised_index(spark, districts, fits).collect()


def test_index_models_and_curves(spark, folder):
    profiles = I.read_table(spark, folder, "district_profiles")
    districts, fits = I.fit_indices(I._clean(spark, folder), profiles)
    models = I.index_models(spark, fits).toPandas().set_index(["index_name", "grade"])
    assert len(models) == 6
    d = districts.toPandas()
    for (index, grade), m in models.iterrows():
        used = d[d[index].notna()]
        assert m.n == len(used)
        if np.isnan(m.slope):
            continue
        x = np.column_stack([np.ones(len(used)), used[index].astype(float)])
        n, s = used.inspections.to_numpy(float), used[f"count_{grade.lower()}"].to_numpy(float)
        p = 1 / (1 + np.exp(-x @ [m.intercept, m.slope]))
        # At the maximum of the likelihood its gradient is zero.
        np.testing.assert_allclose(x.T @ (s - n * p), 0, atol=1e-4 * n.sum())
    curves = I.index_curves(spark, districts, fits).toPandas()
    assert len(curves) == 300 * 3 * curves.index_name.nunique()
    fitted = curves.dropna()
    assert ((fitted.lower <= fitted.fit) & (fitted.fit <= fitted.upper)).all()


def test_indicator_dip(spark):
    profiles = spark.createDataFrame([(1, 5.0, 1.0, None), (101, 0.0, 2.0, None), (102, 0.0, 2.0, None),
                                      (103, 1.0, 2.0, None), (104, 1.0, None, None)],
                                     "id int, poverty double, rent_burden double, unemployment double")
    got = {r.indicator: (r.n, r.dip) for r in I.indicator_dip(profiles, reps=200).collect()}
    assert got == {"poverty": (4, 0.25), "rent_burden": (3, pytest.approx(1 / 6)), "unemployment": (0, None)}


def test_constant_scores_and_indicators(spark):
    scores = spark.createDataFrame([("A", 7.0), ("A", 7.0), ("B", 1.0), ("B", 3.0)], "grade string, score double")
    density = {r.grade: r.density for r in I.score_density(scores, points=3).collect()}
    assert density["A"] is None and density["B"] > 0
    profiles = spark.createDataFrame(
        [(101, "a", 1.0, 2.0, 3.0), (102, "b", 2.0, 1.0, 3.0)], "id int, name string, poverty double, rent_burden double, unemployment double"
    )
    assert {r["index"] for r in I.equal_weight_index(profiles).collect()} == {50.0}


def test_score_dip_groups_by_district_id(spark):
    """Invented districts of one name stay apart, under their ids."""
    rows = [(d, "Same Heights", "A", float(s)) for d in (101, 102) for s in range(4 + d % 2)] + [(None, None, "B", 3.0)]
    clean = spark.createDataFrame(rows, "district_id int, district string, grade string, score double")
    found = {(r.grouping, r.group): r.n for r in I.score_dip(clean, reps=20).collect()}
    assert found == {("grade", "A"): 9, ("grade", "B"): 1, ("district", "101"): 5, ("district", "102"): 4}
