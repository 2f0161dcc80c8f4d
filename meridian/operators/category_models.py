"""Logit models over categories with many levels, fitted on all rows by Newton's method."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.numbers import inv_logit
from meridian.session import checkpointed


def category_risk(rows: DataFrame, outcome: str, group: str, tags: str, slopes: Sequence[str],
                  tolerance: float = 1e-9, max_steps: int = 100) -> DataFrame:
    """``rows`` with ``risk``, the fitted probability that the boolean ``outcome`` is true.

    The model has an intercept, an effect for the value of ``group``, one for each value in the array ``tags`` and
    a slope for each column of ``slopes``, standardised over the fitted rows; missing and constant values count as
    0. Rows without an outcome are not fitted but get a risk. Coefficients but the intercept are held back by half
    the sum of their squares, so the fit is unique and a level without fitted rows has no effect. ``risk`` is null
    if the fitted rows are all alike, or none. ``group`` and ``tags`` must not be null.

    Rows of one group and tags share all but their slopes. Each step is one aggregate with a row per such kind, and
    only these reach the driver: its work grows with the number of kinds and levels, not with that of rows.
    """
    rows = checkpointed(rows)
    spark = rows.sparkSession
    fitted = rows.where(F.col(outcome).isNotNull())
    size = fitted.agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("true"),
                      *[f(s).alias(f"{name}{i}") for i, s in enumerate(slopes) for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    if size["true"] in (0, size["n"]):
        return rows.withColumn("risk", F.lit(None).cast("double"))

    def standard(i: int, name: str):
        mean, sd = size[f"mean{i}"], size[f"sd{i}"]
        # Values that are all equal may leave a trace of rounding.
        if not sd or sd <= 1e-12 * abs(mean):
            return F.lit(0.0)
        return F.coalesce((F.col(name) - mean) / sd, F.lit(0.0))

    kinds = rows.select(group, tags).distinct().toArrow().to_pydict()
    levels = {("group", g): i for i, g in enumerate(dict.fromkeys(kinds[group]), 1)}
    for tag in sorted({t for listed in kinds[tags] for t in listed}):
        levels[("tag", tag)] = len(levels) + 1
    terms = 1 + len(levels) + len(slopes)
    # Coefficients that a kind adds up; shorter lists end in a place past the last term, which stays 0.
    adds = [[0, levels[("group", g)], *[levels[("tag", t)] for t in listed]] for g, listed in zip(kinds[group], kinds[tags])]
    width = max(map(len, adds))
    adds = np.array([a + [terms] * (width - len(a)) for a in adds])
    numbered = spark.createDataFrame(pa.table({"_kind": np.arange(len(adds)), group: kinds[group], tags: pa.array(kinds[tags], pa.list_(pa.int64()))}))
    z = [F.col(f"_z{i}") for i in range(len(slopes))]
    design = checkpointed(rows.withColumn(tags, F.col(tags).cast("array<bigint>")).join(numbered, [group, tags]).select(
        *[c for c in rows.columns if c not in (group, tags)], group, tags, "_kind",
        *[standard(i, s).alias(f"_z{i}") for i, s in enumerate(slopes)]))

    def scored(beta: np.ndarray) -> DataFrame:
        base = np.append(beta, 0.0)[adds].sum(axis=1)
        offsets = spark.createDataFrame(pa.table({"_kind": np.arange(len(adds)), "_base": base}))
        eta = F.col("_base")
        for c, b in zip(z, beta[terms - len(slopes):]):
            eta = eta + c * float(b)
        return design.join(offsets, "_kind").withColumn("_eta", eta).withColumn("risk", inv_logit("_eta"))

    pairs = [(i, j) for i in range(len(slopes)) for j in range(i, len(slopes))]

    def summed(beta: np.ndarray) -> dict[str, np.ndarray]:
        weight, miss = F.col("risk") * (1 - F.col("risk")), F.col(outcome).cast("double") - F.col("risk")
        loss = F.log1p(F.exp(-F.abs("_eta"))) + F.greatest("_eta", F.lit(0.0)) - F.when(F.col(outcome), F.col("_eta")).otherwise(0.0)
        table = scored(beta).where(F.col(outcome).isNotNull()).groupBy("_kind").agg(
            F.sum(loss).alias("loss"), F.sum(weight).alias("w"), F.sum(miss).alias("g"),
            *[F.sum(weight * c).alias(f"w{i}") for i, c in enumerate(z)], *[F.sum(miss * c).alias(f"g{i}") for i, c in enumerate(z)],
            *[F.sum(weight * z[i] * z[j]).alias(f"w{i}_{j}") for i, j in pairs]).toArrow()
        return {name: table[name].to_numpy() for name in table.column_names}

    def newton_step(s: dict[str, np.ndarray], beta: np.ndarray) -> np.ndarray:
        at, first = adds[s["_kind"]], terms - len(slopes)
        slope, bend = np.zeros(terms + 1), np.zeros((terms + 1, terms + 1))
        for a in range(width):
            np.add.at(slope, at[:, a], s["g"])
            for b in range(width):
                np.add.at(bend, (at[:, a], at[:, b]), s["w"])
            for i in range(len(slopes)):
                np.add.at(bend[:, first + i], at[:, a], s[f"w{i}"])
        bend[first:terms, :first] = bend[:first, first:terms].T
        for i in range(len(slopes)):
            slope[first + i] = s[f"g{i}"].sum()
        for i, j in pairs:
            bend[first + i, first + j] = bend[first + j, first + i] = s[f"w{i}_{j}"].sum()
        held = np.ones(terms)
        held[0] = 0.0
        return np.linalg.solve(bend[:terms, :terms] + np.diag(held), slope[:terms] - held * beta)

    beta = np.zeros(terms)
    beta[0] = math.log(size["true"] / (size["n"] - size["true"]))
    best, least = beta, math.inf
    for _ in range(max_steps):
        s = summed(beta)
        loss = s["loss"].sum() + 0.5 * (beta[1:] ** 2).sum()
        if loss > least * (1 + 1e-12):
            # The step went too far; try half of it.
            beta = (beta + best) / 2
            continue
        best, least = beta, loss
        step = newton_step(s, beta)
        beta = best + step
        if np.abs(step).max() < tolerance:
            break
    else:
        raise RuntimeError(f"no fit after {max_steps} steps")
    return scored(beta).select(*rows.columns, "risk")
