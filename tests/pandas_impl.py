"""Independent pandas/NumPy versions of the analyses, used as brute-force checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def clean_inspections(folder: str) -> pd.DataFrame:
    raw = table(folder, "inspections")
    first = raw.drop_duplicates(["camis", "inspection_date"], keep="first").copy()
    first["date"] = pd.to_datetime(first["inspection_date"], format="%m/%d/%Y", errors="coerce")
    kept = first[first["grade"].isin(["A", "B", "C"]) & first["date"].dt.year.between(2021, 2025)].copy()
    prof = table(folder, "district_profiles")
    rules = prof[prof["zip_rule"].notna()].explode("zip_codes").dropna(subset=["zip_codes"])
    rules = rules.sort_values("zip_rule").drop_duplicates("zip_codes", keep="first")
    lookup = {int(z): r for z, r in zip(rules["zip_codes"], rules.to_dict("records"))}
    rows = []
    for rec in kept.to_dict("records"):
        z = rec["zipcode"]
        d = lookup.get(int(z)) if pd.notna(z) else None
        rows.append(dict(camis=rec["camis"], inspection_date=rec["date"].date(), grade=rec["grade"],
                         score=rec["score"], zipcode=None if pd.isna(z) else int(z),
                         district=d["name"] if d else None, district_id=d["id"] if d else None,
                         borough=d["borough"] if d else None, poverty=d["poverty"] if d else None,
                         unemployment=d["unemployment"] if d else None, rent_burden=d["rent_burden"] if d else None))
    return pd.DataFrame(rows)


def grade_shares(clean: pd.DataFrame) -> pd.DataFrame:
    c = clean[clean["district_id"].notna()]
    out = []
    for did, g in c.groupby("district_id"):
        n = len(g)
        counts = {x: int((g["grade"] == x).sum()) for x in "ABC"}
        out.append(dict(district_id=int(did), district=g["district"].iloc[0], inspections=n,
                        count_a=counts["A"], count_b=counts["B"], count_c=counts["C"],
                        share_a=counts["A"] / n, share_b=counts["B"] / n, share_c=counts["C"] / n,
                        mean_score=g["score"].mean(), poverty=g["poverty"].iloc[0],
                        rent_burden=g["rent_burden"].iloc[0], unemployment=g["unemployment"].iloc[0]))
    return pd.DataFrame(out)


def zscore(s: pd.Series) -> pd.Series:
    return (s - s.mean()) / s.std(ddof=1)


def logit_fit(s, n, X, iters=50):
    """Plain Newton-Raphson for a binomial logit; returns beta, covariance, fitted p."""
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        w = n * p * (1 - p)
        step = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (s - n * p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    w = n * p * (1 - p)
    cov = np.linalg.inv(X.T @ (X * w[:, None]))
    return beta, cov, p


def xlogy(x, y):
    return np.where(x == 0, 0.0, x * np.log(np.where(x == 0, 1.0, y)))


def log_choose(n, k):
    return np.array([math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1) for a, b in zip(n, k)])
