"""Grouped binomial logit models fitted by iteratively reweighted least squares.

Input is a stacked design table, one row per model and observation:
``model_id``, successes ``s``, trials ``n`` and the design row ``x`` (an
array whose first element is 1 for the intercept). Every Newton step is one
``groupBy(model_id)`` aggregate of X'WX and X'Wz over all models at once;
only these k-by-k sums reach the driver, where the small systems are solved.
The observation table therefore may grow without bound while the driver
work stays proportional to models x terms^2.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.special import log_choose, xlogy
from meridian.session import checkpointed


@dataclass
class Fit:
    model_id: str
    k: int
    beta: np.ndarray | None = None
    cov: np.ndarray | None = None
    cov_hc1: np.ndarray | None = None
    converged: bool = False
    n_obs: int = 0
    loglik: float | None = None
    deviance: float | None = None
    null_deviance: float | None = None
    extra: dict = field(default_factory=dict)


def _linear(x: F.Column, beta: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(x, beta, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _with_fitted(design: DataFrame, betas: dict[str, np.ndarray]) -> DataFrame:
    """Add eta, p, mu and w for the models in ``betas``; their coefficients enter as a literal map."""
    table = F.create_map(*[v for m, b in betas.items()
                           for v in (F.lit(m), F.array(*[F.lit(float(c)) for c in b]))])
    eta = _linear(F.col("x"), F.try_element_at(table, F.col("model_id")))
    return (design.where(F.col("model_id").isin(*betas.keys()))
            .withColumn("eta", eta)
            .withColumn("p", 1.0 / (1.0 + F.exp(-F.col("eta"))))
            .withColumn("mu", F.col("n") * F.col("p"))
            .withColumn("w", F.col("mu") * (1.0 - F.col("p"))))


def _dev_term(s, n, mu):
    return 2.0 * (xlogy(s, F.try_divide(s, mu)) + xlogy(n - s, F.try_divide(n - s, n - mu)))


def _pair_sums(weight: F.Column, kmax: int, prefix: str):
    x = F.col("x")
    out = []
    for i in range(kmax):
        for j in range(i, kmax):
            out.append(F.sum(weight * F.try_element_at(x, F.lit(i + 1)) * F.try_element_at(x, F.lit(j + 1)))
                       .alias(f"{prefix}{i}_{j}"))
    return out


def _matrix(row, prefix: str, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"{prefix}{i}_{j}"]
    return m


def fit_logit(design: DataFrame, max_iter: int = 25, tol: float = 1e-8) -> dict[str, Fit]:
    """Fit every model in ``design``; returns one :class:`Fit` per ``model_id``.

    Convergence follows the usual GLM rule: the relative change in deviance
    ``|d - d_old| / (|d| + 0.1)`` falls below ``tol``. Models that do not
    converge, or whose information matrix is singular, are reported with
    ``converged=False`` and no estimates.
    """
    design = checkpointed(design.select("model_id", F.col("s").cast("double").alias("s"),
                                        F.col("n").cast("double").alias("n"), "x"))
    sizes = design.groupBy("model_id").agg(F.max(F.size("x")).alias("k"), F.count(F.lit(1)).alias("rows"),
                                           F.sum("s").alias("S"), F.sum("n").alias("N")).collect()
    fits = {r["model_id"]: Fit(r["model_id"], int(r["k"]), n_obs=int(r["rows"])) for r in sizes}
    totals = {r["model_id"]: (r["S"], r["N"]) for r in sizes}
    kmax = max((f.k for f in fits.values()), default=1)
    # Start like the usual GLM fit: mu = (n y + 1/2) / (n + 1), solved as one weighted step.
    active = {m: None for m in fits}
    dev_old = {m: math.inf for m in fits}
    beta = {m: np.zeros(f.k) for m, f in fits.items()}
    first = True
    for _ in range(max_iter + 1):
        if not active:
            break
        if first:
            start = design.where(F.col("model_id").isin(*active.keys()))
            mu0 = (F.col("s") + 0.5) / (F.col("n") + 1.0)
            start = (start.withColumn("p", mu0).withColumn("eta", F.log(F.col("p") / (1.0 - F.col("p"))))
                     .withColumn("mu", F.col("n") * F.col("p")).withColumn("w", F.col("mu") * (1.0 - F.col("p"))))
            fitted = start
        else:
            fitted = _with_fitted(design, {m: beta[m] for m in active})
        # A zero weight means a fitted share of exactly 0 or 1: the estimates diverge.
        z = F.col("eta") + F.try_divide(F.col("s") - F.col("mu"), F.col("w"))
        x = F.col("x")
        sums = fitted.groupBy("model_id").agg(
            *_pair_sums(F.col("w"), kmax, "a"),
            *[F.sum(F.col("w") * z * F.try_element_at(x, F.lit(i + 1))).alias(f"b{i}") for i in range(kmax)],
            F.sum(_dev_term(F.col("s"), F.col("n"), F.col("mu"))).alias("dev"),
            F.count_if(~(F.col("w") > 0)).alias("degenerate"),
        ).collect()
        for r in sums:
            m = r["model_id"]
            k = fits[m].k
            dev = r["dev"]
            if r["degenerate"]:
                active.pop(m, None)
                continue
            if not first and dev is not None and abs(dev - dev_old[m]) / (abs(dev) + 0.1) < tol:
                fits[m].converged = True
                active.pop(m, None)
                continue
            dev_old[m] = dev if dev is not None else math.inf
            a = _matrix(r, "a", k)
            b = np.array([r[f"b{i}"] for i in range(k)])
            try:
                step = np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                active.pop(m, None)
                continue
            if not np.all(np.isfinite(step)):
                active.pop(m, None)
                continue
            beta[m] = step
        first = False
    good = {m: f for m, f in fits.items() if f.converged}
    for m, f in good.items():
        f.beta = beta[m]
    if good:
        fitted = _with_fitted(design, {m: beta[m] for m in good})
        resid2 = (F.col("s") - F.col("mu")) ** 2
        S, N = F.sum("s"), F.sum("n")
        final = fitted.groupBy("model_id").agg(
            *_pair_sums(F.col("w"), kmax, "a"),
            *_pair_sums(resid2, kmax, "m"),
            F.sum(log_choose("n", "s") + xlogy(F.col("s"), F.col("p"))
                  + xlogy(F.col("n") - F.col("s"), 1.0 - F.col("p"))).alias("loglik"),
            F.sum(_dev_term(F.col("s"), F.col("n"), F.col("mu"))).alias("dev"),
            F.sum(xlogy(F.col("s"), F.col("s")) + xlogy(F.col("n") - F.col("s"), F.col("n") - F.col("s"))
                  - xlogy(F.col("n"), F.col("n"))).alias("xlx"),
            S.alias("S"), N.alias("N"),
        ).collect()
        for r in final:
            f = fits[r["model_id"]]
            info = _matrix(r, "a", f.k)
            try:
                bread = np.linalg.inv(info)
            except np.linalg.LinAlgError:
                f.converged, f.beta = False, None
                continue
            meat = _matrix(r, "m", f.k)
            scale = f.n_obs / (f.n_obs - f.k) if f.n_obs > f.k else math.nan
            f.cov = bread
            f.cov_hc1 = bread @ meat @ bread * scale
            f.loglik = r["loglik"]
            f.deviance = r["dev"]
            s_tot, n_tot = r["S"], r["N"]
            p0 = s_tot / n_tot
            f.null_deviance = 2.0 * (r["xlx"] - _xlog(s_tot, p0) - _xlog(n_tot - s_tot, 1.0 - p0))
    return fits


def _xlog(a: float, b: float) -> float:
    return 0.0 if a == 0 else a * math.log(b)
