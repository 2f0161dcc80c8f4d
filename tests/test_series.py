"""Payroll series: parsing, revisions, summaries and tests against plain Python/NumPy."""

from __future__ import annotations

import datetime
import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest

import pandas_impl as ref
from pyspark.sql import functions as F

from meridian.functions.distributions import t_quantile, t_two_sided
from meridian.plans import series as S

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    from conftest import data_root

    return os.path.join(data_root(), request.param)


def levels_ref(folder):
    wide = ref.table(folder, "payroll_levels")
    wide = wide[wide["year"].astype(str).str.fullmatch(r"[0-9]{4}")].drop_duplicates()
    rows = []
    for r in wide.to_dict("records"):
        for i, m in enumerate(MONTHS):
            text = r[m]
            digits = re.sub(r"[^0-9]", "", text) if text is not None else ""
            rows.append((r["series_id"], pd.Timestamp(int(r["year"]), i + 1, 1).date(),
                         float(digits) if digits else None, text is not None and "(P)" in text))
    return pd.DataFrame(rows, columns=["series_id", "date", "level", "preliminary"])


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.cur, self.row, self.cell = [], None, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.cur = (dict(attrs).get("id"), [])
        elif tag == "tr" and self.cur:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = ""

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.row.append(self.cell.strip())
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.cur[1].append(self.row)
            self.row = None
        elif tag == "table" and self.cur:
            self.tables.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data


def revisions_ref(folder):
    pages = ref.table(folder, "revision_pages")
    rows = []

    def num(t):
        t = re.sub(r"\(\d+\)\s*$", "", t or "")
        t = re.sub(r"[^0-9-]", "", t)
        try:
            return float(t)
        except ValueError:
            return None

    for page in pages.to_dict("records"):
        p = _Tables()
        p.feed(page["html"])
        for tid, trs in p.tables:
            if not (tid and re.fullmatch(r"[0-9]{4}", tid) and 1979 <= int(tid) <= 2025):
                continue
            for tr in trs[3:15]:
                month = MONTHS.index(tr[0][:3].lower()) + 1
                o = num(tr[2]) if len(tr) > 2 else None
                f = num(tr[4]) if len(tr) > 4 else None
                rev = f - o if o is not None and f is not None else None
                rows.append((page["series_id"], pd.Timestamp(int(tid), month, 1).date(), o, f, rev))
    return pd.DataFrame(rows, columns=["series_id", "date", "original", "final", "revision"])


def series_ref(folder):
    lv, rv = levels_ref(folder), revisions_ref(folder)
    j = lv[["series_id", "date", "level"]].merge(rv, on=["series_id", "date"], how="outer")
    j = j.sort_values(["series_id", "date"]).reset_index(drop=True)
    j["monthly_change"] = j.groupby("series_id")["level"].diff()
    return j


def test_parse_levels(spark, folder):
    from oracle import assert_same

    assert_same(S.parse_levels_job(spark, folder), levels_ref(folder), key=["series_id", "date"])


def test_extract_revisions(spark, folder):
    from oracle import assert_same

    assert_same(S.extract_revisions_job(spark, folder), revisions_ref(folder), key=["series_id", "date"])


def test_series_and_summaries(spark, folder):
    exp = series_ref(folder)
    got = S.revision_series_job(spark, folder).toPandas().sort_values(["series_id", "date"]).reset_index(drop=True)
    assert len(got) == len(exp)
    np.testing.assert_allclose(got["monthly_change"].astype(float), exp["monthly_change"].astype(float), equal_nan=True)
    summ = S.summary_job(spark, folder).toPandas().set_index("series_id")
    for sid, g in exp.groupby("series_id"):
        ch = g.dropna(subset=["monthly_change"])
        r = summ.loc[sid]
        assert r["mean_change"] == pytest.approx(ch["monthly_change"].mean())
        assert r["median_change"] == pytest.approx(ch["monthly_change"].median())
        assert r["pct_positive"] == pytest.approx(100 * (ch["monthly_change"] > 0).mean())
        top = ch[ch["monthly_change"] == ch["monthly_change"].max()]["date"].min()
        assert r["max_month"] == top
        assert r["mean_abs_revision"] == pytest.approx(g["revision"].abs().mean())
    big = S.largest_revisions_job(spark, folder).toPandas()
    for sid, g in exp.dropna(subset=["revision"]).groupby("series_id"):
        cut = g["revision"].abs().sort_values(ascending=False).iloc[min(9, len(g) - 1)]
        assert len(big[big["series_id"] == sid]) == int((g["revision"].abs() >= cut).sum())


def test_t_distribution_values():
    assert t_two_sided(2.228138851986, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986, rel=1e-10)
    assert t_quantile(0.975, 1) == pytest.approx(12.70620473617, rel=1e-9)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)


def test_welch_and_linear_fit(spark, folder):
    exp = series_ref(folder).dropna(subset=["revision"])
    welch = S.welch_job(spark, folder).toPandas().set_index("series_id")
    fits = S.linear_fit_job(spark, folder).toPandas()
    for sid, g in exp.groupby("series_id"):
        years = pd.to_datetime(g["date"]).dt.year
        rec = years.isin(S.RECESSION_YEARS)
        x, y = g["revision"].abs()[~rec].to_numpy(), g["revision"].abs()[rec].to_numpy()
        vx, vy = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        t = (x.mean() - y.mean()) / math.sqrt(vx + vy)
        df = (vx + vy) ** 2 / (vx ** 2 / (len(x) - 1) + vy ** 2 / (len(y) - 1))
        r = welch.loc[sid]
        assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
        assert r["p_value"] == pytest.approx(t_two_sided(t, df))
        half = t_quantile(0.975, df) * math.sqrt(vx + vy)
        assert r["conf_low"] == pytest.approx(x.mean() - y.mean() - half)
        xs = (years + (pd.to_datetime(g["date"]).dt.month - 1) / 12).to_numpy(float)
        ys = g["revision"].to_numpy(float)
        b, a = np.polyfit(xs, ys, 1)
        f = fits[fits["series_id"] == sid].sort_values("point")
        grid = xs.min() + (xs.max() - xs.min()) * np.arange(80) / 79
        np.testing.assert_allclose(f["fit"], a + b * grid, rtol=1e-7)
        s = math.sqrt(np.sum((ys - a - b * xs) ** 2) / (len(xs) - 2))
        half = t_quantile(0.975, len(xs) - 2) * s * np.sqrt(1 / len(xs) + (grid - xs.mean()) ** 2 / np.sum((xs - xs.mean()) ** 2))
        np.testing.assert_allclose(f["upper"], a + b * grid + half, rtol=1e-7)


def test_loess_matches_direct_fit(spark, folder):
    exp = series_ref(folder).dropna(subset=["revision"])
    got = S.loess_job(spark, folder).toPandas()
    for sid, g in exp.groupby("series_id"):
        d = pd.to_datetime(g["date"])
        xs = (d.dt.year + (d.dt.month - 1) / 12).to_numpy(float)
        ys = g["revision"].to_numpy(float)
        q = max(int(math.floor(0.2 * len(xs))), 1)
        grid = xs.min() + (xs.max() - xs.min()) * np.arange(80) / 79
        f = got[got["series_id"] == sid].sort_values("point")["fit"].to_numpy()
        for i, x0 in enumerate(grid):
            dist = np.abs(xs - x0)
            rad = np.sort(dist)[q - 1]
            m = dist <= rad
            w = (1 - (dist[m] / rad) ** 3) ** 3
            u = xs[m] - x0
            A = np.column_stack([np.ones(m.sum()), u, u * u])
            coef = np.linalg.lstsq(A * np.sqrt(w)[:, None], ys[m] * np.sqrt(w), rcond=None)[0]
            assert f[i] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)


def test_bootstrap_close_to_exact_resampling(spark, folder):
    exp = series_ref(folder).dropna(subset=["revision"])
    got = S.bootstrap_job(spark, folder).toPandas().set_index("series_id")
    rng = np.random.default_rng(7)
    for sid, g in exp.groupby("series_id"):
        v = g["revision"].to_numpy(float)
        obs = v.mean()
        means = rng.choice(v - obs, size=(10_000, len(v)), replace=True).mean(axis=1)
        p = min(1.0, 2 * min((means >= obs).mean(), (means <= obs).mean()))
        r = got.loc[sid]
        assert r["n"] == len(v) and r["obs_mean"] == pytest.approx(obs)
        assert abs(r["p_value"] - p) <= 0.02


def test_revision_profile(spark, folder):
    exp = series_ref(folder).dropna(subset=["revision"])
    got = S.revision_profile_job(spark, folder).toPandas()
    d = pd.to_datetime(exp["date"])
    exp = exp.assign(year=d.dt.year, month=d.dt.month, decade=(d.dt.year // 10 * 10).astype(str) + "s")
    for (sid, m), g in exp.groupby(["series_id", "month"]):
        row = got[(got.series_id == sid) & (got.grouping == "month") & (got.month == m)]
        assert row["value"].iloc[0] == pytest.approx(g["revision"].abs().mean())
    n_dm = exp.groupby(["series_id", "decade", "month"]).ngroups
    assert (got.grouping == "decade_month").sum() == n_dm
    for (sid, y), g in exp.groupby(["series_id", "year"]):
        ok = g[g["level"].notna() & (g["level"] != 0)]
        row = got[(got.series_id == sid) & (got.grouping == "year") & (got.year == y)]
        want = (100 * ok["revision"] / ok["level"]).mean() if len(ok) else None
        if want is None or np.isnan(want):
            assert row["value"].isna().all()
        else:
            assert row["value"].iloc[0] == pytest.approx(want)


def test_bootstrap_draws_are_spread(spark):
    sizes = spark.createDataFrame([("a", 50)], "series_id string, n long")
    draws = S.bootstrap_draws(sizes, 400, 1)
    parts = draws.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 1 and sum(r["count"] for r in parts) == 400 * 50


def test_bootstrap_draws_stay_in_their_tasks(spark):
    rows = [(name, datetime.date(1980 + i // 12, i % 12 + 1, 1), float(i % 7 - 3)) for name in "ab" for i in range(60)]
    got = S.bootstrap_mean_test(spark.createDataFrame(rows, "series_id string, date date, revision double"), reps=500)
    assert {r["n"] for r in got.collect()} == {60}
    plan = got._jdf.queryExecution().executedPlan().toString()
    # A join would send the draws, of which there are reps x n for each series, to the driver or to other tasks.
    assert "Generate" in plan and "Join" not in plan
