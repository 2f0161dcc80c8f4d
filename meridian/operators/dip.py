"""Hartigan's dip test of unimodality, per group, as a Spark job.

The dip of a sample is the largest vertical distance, in CDF units, between
its empirical distribution and the closest unimodal distribution
(Hartigan and Hartigan, 1985). It is computed from the greatest convex
minorant and least concave majorant of the empirical CDF, narrowing the
modal interval until the two meet.

Spark first reduces every group to its distinct values with counts. Groups with
many distinct values are cut into pieces, whose hulls are found in parallel and
merged, so no task holds all of them. The p-value compares the observed dip with dips of uniform samples of the same size;
those replicates are keyed by (size, replicate), spread over all tasks and
shared by every group of that size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.joins import null_safe_join
from meridian.session import checkpointed, run_dir
from meridian.sources.tables import write_table

# Binary places of the simulated uniform samples.
PLACES = 17


def _hull_points(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (x, rank) of the sorted sample, keeping only the bottom and top of each tied run.

    Ranks are 1-based positions in the sorted sample; the points between
    the bottom and the top of a run never touch either hull, so the
    compressed set gives the same dip as the full sample.
    """
    order = np.argsort(values, kind="stable")
    v = np.asarray(values, dtype=float)[order]
    c = np.asarray(counts, dtype=np.int64)[order]
    top = np.cumsum(c).astype(float)
    bottom = top - c + 1
    run = np.where(c > 1, 2, 1)
    start = np.cumsum(run) - run
    xs = np.repeat(v, run)
    ys = np.empty(len(xs))
    ys[start] = bottom
    ys[start[c > 1] + 1] = top[c > 1]
    return xs, ys


def _minorants(x: np.ndarray, y: np.ndarray) -> list[int]:
    """For each point j, the previous knot of the greatest convex minorant of points 0 to j."""
    # Plain lists: these loops touch every point, and list indexing is far cheaper than numpy's.
    xl, yl = x.tolist(), y.tolist()
    prev = [0] * len(xl)
    for j in range(1, len(xl)):
        xj, yj = xl[j], yl[j]
        k = j - 1
        while k > 0:
            kk = prev[k]
            if (xj - xl[k]) * (yl[k] - yl[kk]) < (xl[k] - xl[kk]) * (yj - yl[k]):
                break
            k = kk
        prev[j] = k
    return prev


def _majorants(x: np.ndarray, y: np.ndarray) -> list[int]:
    """For each point j, the next knot of the least concave majorant of the points from j on."""
    # Turned half round, the points from j on become those up to it, and their majorant a minorant.
    last = len(x) - 1
    return [last - k for k in reversed(_minorants(-x[::-1], -y[::-1]))]


def _knots(links: list[int], start: int, end: int) -> np.ndarray:
    """Places of the knots met on the way from ``start`` to ``end``."""
    found = [start]
    while found[-1] != end:
        found.append(links[found[-1]])
    return np.array(found)


def dip_statistic(values: Sequence[float], counts: Sequence[int] | None = None) -> float:
    """The dip of a sample given as distinct values and their counts (all counts 1 if omitted).

    The smallest possible dip of ``n`` points is ``1 / (2 n)``.
    """
    values = np.asarray(values, dtype=float)
    counts = np.ones(len(values), dtype=np.int64) if counts is None else np.asarray(counts, dtype=np.int64)
    n = int(counts.sum())
    if n == 0:
        return float("nan")
    x, y = _hull_points(values, counts)
    m = len(x)
    if m < 2 or x[-1] == x[0]:
        return 1.0 / (2 * n)

    prev, nxt = _minorants(x, y), _majorants(x, y)
    dip = 1.0
    low, high = 0, m - 1
    while True:
        gcm, lcm = _knots(prev, high, low)[::-1], _knots(nxt, low, high)
        width, new_low, new_high = _widest_gap(x, y, gcm, lcm)
        if width < dip:
            break
        left, right = gcm[gcm <= new_low], lcm[lcm >= new_high]
        dip = max(dip, _farthest(x, y, x[left], y[left]), _farthest(x, y, x[right], y[right]))
        if new_low == low and new_high == high:
            break
        low, high = new_low, new_high
    return dip / (2 * n)


def _widest_gap(x: np.ndarray, y: np.ndarray, gcm: np.ndarray, lcm: np.ndarray) -> tuple[float, int, int]:
    """Widest gap between the majorant and the minorant, at a knot of either, and the modal interval it leaves.

    ``gcm`` and ``lcm`` are the knots' places among the points, from the same first to the same last point.
    """
    if len(gcm) <= 2 and len(lcm) <= 2:
        return 1.0, int(gcm[0]), int(gcm[-1])
    b = np.searchsorted(lcm, gcm, "left")
    at_g = _segment(x, y, lcm[np.maximum(b - 1, 0)], lcm[b], gcm) - y[gcm] + 1.0
    a = np.searchsorted(gcm, lcm, "right") - 1
    at_l = y[lcm] - _segment(x, y, gcm[a], gcm[np.minimum(a + 1, len(gcm) - 1)], lcm) + 1.0
    i, j = int(np.argmax(at_g)), int(np.argmax(at_l))
    if at_g[i] > at_l[j]:
        return float(at_g[i]), int(gcm[i]), int(lcm[b[i]])
    return float(at_l[j]), int(gcm[a[j]]), int(lcm[j])


def _farthest(x: np.ndarray, y: np.ndarray, knots_x: np.ndarray, knots_y: np.ndarray) -> float:
    """Largest distance, plus one, of the points along a hull from its line; 1 if none lie there.

    A minorant has all points above it and a majorant below, so the distance has no sign. A knot belongs to the
    segments on both its sides, which matters where a tied run makes one vertical.
    """
    along = slice(*np.searchsorted(y, [knots_y[0], knots_y[-1] + 0.5])) if len(knots_y) > 1 else slice(0, 0)
    x, y = x[along], y[along]
    far = 1.0
    for side in ("left", "right") if len(x) else ():
        k = np.clip(np.searchsorted(knots_y, y, side) - 1, 0, len(knots_y) - 2)
        span = knots_x[k + 1] - knots_x[k]
        share = np.where(span == 0, 0.0, (x - knots_x[k]) / np.where(span == 0, 1.0, span))
        far = max(far, float(np.abs(y - knots_y[k] - (knots_y[k + 1] - knots_y[k]) * share).max()) + 1.0)
    return far


def _segment(x: np.ndarray, y: np.ndarray, k0: np.ndarray, k1: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Heights at points ``at`` of the segments between knots ``k0`` and ``k1``.

    A vertical segment (a tied run) reads as its top at or right of its x,
    and as its bottom to the left.
    """
    span = x[k1] - x[k0]
    flat = span == 0
    safe = np.where(flat, 1.0, span)
    sloped = y[k0] + (y[k1] - y[k0]) * (x[at] - x[k0]) / safe
    stepped = np.where(x[at] >= x[k1], y[k1], y[k0])
    return np.where(flat, stepped, sloped)


def uniform_dip(n: int, seed: int, rep: int) -> float:
    """Dip of one uniform sample of size ``n``, reproducible from (seed, n, rep).

    The sample is drawn to PLACES binary places: all points start in one
    interval, and each interval deals its points to its two halves until
    PLACES halvings are done. That takes bounded memory for every ``n``, and
    raises the dip by at most the width of one interval, so p-values of very
    large samples err on the high side.
    """
    rng = np.random.default_rng([seed, n, rep])
    at, counts = np.zeros(1, dtype=np.int64), np.array([n], dtype=np.int64)
    for _ in range(PLACES):
        left = rng.binomial(counts, 0.5)
        at = np.stack([2 * at, 2 * at + 1], axis=1).ravel()
        counts = np.stack([left, counts - left], axis=1).ravel()
        at, counts = at[counts > 0], counts[counts > 0]
    return dip_statistic(at, counts)


def _pieces(table: DataFrame, groups: Sequence[str], size: int) -> DataFrame:
    """Distinct values and counts of each group, cut in order into arrays of at most ``size`` values.

    ``_g`` numbers the group, ``_row`` the piece; ``_before`` counts the group's rows in earlier pieces, ``_n`` all of them.
    """
    ordered = table.repartitionByRange(*groups, "_v").sortWithinPartitions(*groups, "_v").withColumn("_row", F.monotonically_increasing_id())
    pieces = write_table(
        ordered.groupBy(*groups, F.floor(F.col("_row") / size).alias("_piece")).agg(
            F.min("_row").alias("_row"), F.sum("_c").alias("_count"), F.array_sort(F.collect_list(F.struct("_v", "_c"))).alias("_values")),
        run_dir(table.sparkSession, "dip_pieces"))
    # The window sees a piece's number and count, not its values.
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    places = pieces.select("_row", F.min("_row").over(group).alias("_g"), F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_count").over(group).alias("_n"))
    return pieces.join(places, "_row").select(*groups, "_row", "_g", "_before", "_n", F.col("_values._v").alias("_v"), F.col("_values._c").alias("_c"))


def _points_of(piece) -> tuple[np.ndarray, np.ndarray]:
    x, y = _hull_points(piece["_v"], piece["_c"])
    return x, y + piece["_before"]


def _piece_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Knots of both hulls of each piece's points inside its group's modal interval."""
    for pdf in batches:
        found = [pd.DataFrame({"_g": [], "x": [], "y": []}).astype({"_g": "int64"})]
        for piece in pdf.to_dict("records"):
            x, y = _points_of(piece)
            inside = (y >= piece["low"]) & (y <= piece["high"])
            x, y = x[inside], y[inside]
            if len(x):
                last = len(x) - 1
                knots = np.union1d(_knots(_minorants(x, y), last, 0), _knots(_majorants(x, y), 0, last))
                found.append(pd.DataFrame({"_g": piece["_g"], "x": x[knots], "y": y[knots]}))
        yield pd.concat(found)


def _narrowed(hulls: pd.DataFrame) -> pd.DataFrame:
    """A group's widest gap, the interval it leaves, and the hulls on both sides of that, from the knots of its pieces."""
    hulls = hulls.sort_values("y")
    x, y = hulls["x"].to_numpy(), hulls["y"].to_numpy()
    last = len(x) - 1
    gcm, lcm = _knots(_minorants(x, y), last, 0)[::-1], _knots(_majorants(x, y), 0, last)
    width, low, high = _widest_gap(x, y, gcm, lcm)
    left, right = gcm[gcm <= low], lcm[lcm >= high]
    return pd.DataFrame([{"_g": hulls["_g"].iloc[0], "width": width, "new_low": y[low], "new_high": y[high],
                          "left_x": x[left], "left_y": y[left], "right_x": x[right], "right_y": y[right]}])


def _piece_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How far each piece's points lie from the hulls outside the new modal interval."""
    for pdf in batches:
        far = []
        for piece in pdf.to_dict("records"):
            x, y = _points_of(piece)
            far.append(max(_farthest(x, y, piece["left_x"], piece["left_y"]), _farthest(x, y, piece["right_x"], piece["right_y"])))
        yield pd.DataFrame({"_g": pdf["_g"], "far": far})


def _dips_by_pieces(table: DataFrame, groups: Sequence[str], size: int) -> DataFrame:
    """Dips of groups whose values are spread over many tasks: group columns, ``n`` and ``dip``.

    A hull of all points has only knots that are also knots of their piece's hull, so each step merges those few, and
    then measures all pieces against the merged hulls. The modal interval narrows as in :func:`dip_statistic`.
    """
    spark = table.sparkSession
    # Stored, so that Spark knows how small the groups' state is and sends it to the pieces, not the pieces to it.
    stored = lambda df, name: write_table(df, run_dir(spark, name))
    pieces = stored(_pieces(table, groups, size), "dip_places")
    names = pieces.where(F.col("_row") == F.col("_g")).select(*groups, "_g", F.col("_n").alias("n"))
    state = stored(names.select("_g", F.lit(1.0).alias("low"), F.col("n").cast("double").alias("high"), F.lit(1.0).alias("dip")), "dip_state")
    finished = None
    while not state.isEmpty():
        hulls = pieces.join(state, "_g").select("_g", "_before", "_v", "_c", "low", "high").mapInPandas(_piece_hulls, "_g long, x double, y double")
        merged = hulls.groupBy("_g").applyInPandas(_narrowed, "_g long, width double, new_low double, new_high double, left_x array<double>, "
                                                              "left_y array<double>, right_x array<double>, right_y array<double>")
        step = stored(state.join(merged, "_g"), "dip_hulls")
        far = pieces.join(step.where("width >= dip"), "_g").select("_g", "_before", "_v", "_c", "left_x", "left_y", "right_x", "right_y") \
            .mapInPandas(_piece_distances, "_g long, far double").groupBy("_g").agg(F.max("far").alias("far"))
        moved = (F.col("width") >= F.col("dip")) & ((F.col("new_low") != F.col("low")) | (F.col("new_high") != F.col("high")))
        step = stored(step.join(far, "_g", "left").select("_g", F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                                                          F.greatest("dip", "far").alias("dip"), moved.alias("moved")), "dip_state")
        done = step.where(~F.col("moved")).select("_g", "dip")
        finished = done if finished is None else finished.union(done)
        state = step.where("moved").drop("moved")
    return names.join(finished, "_g").select(*groups, "n", (F.col("dip") / (2 * F.col("n"))).alias("dip"))


def dip_test(df: DataFrame, groups: Sequence[str], value: str, reps: int = 2000, seed: int = 20250101,
             task_values: int = 100_000) -> DataFrame:
    """Dip and simulated p-value of ``value`` per group of ``groups``; nulls are ignored.

    Returns the group columns, ``n``, ``dip`` and ``p_value`` (the share of
    ``reps`` uniform samples of size ``n`` whose dip is at least as large).
    A task holds at most ``task_values`` distinct values at a time: smaller groups are worked out whole, larger
    ones in pieces, with the same dip.
    """
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    table = checkpointed(rows.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    schema_groups = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*groups).schema.fields)
    out_schema = f"{schema_groups}, n long, dip double"

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        d = dip_statistic(pdf["_v"].to_numpy(), pdf["_c"].to_numpy())
        row = {g: pdf[g].iloc[0] for g in groups}
        row.update(n=int(pdf["_c"].sum()), dip=d)
        return pd.DataFrame([row])

    large = checkpointed(table.groupBy(*groups).count().where(F.col("count") > task_values).select(*groups))
    if large.isEmpty():
        dips = table.groupBy(*groups).applyInPandas(per_group, out_schema)
    else:
        whole = null_safe_join(table, large, groups, "left_anti").groupBy(*groups).applyInPandas(per_group, out_schema)
        dips = whole.union(_dips_by_pieces(null_safe_join(table, large, groups, "left_semi"), groups, task_values))
    # One row per group; stored once so the replicate plan and the final join reuse it.
    observed = checkpointed(dips)

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            dips = [uniform_dip(int(n), seed, int(r)) for n, r in zip(pdf["n"], pdf["rep"])]
            yield pd.DataFrame({"n": pdf["n"], "rep": pdf["rep"], "sim": dips})

    sizes = observed.select("n").distinct()
    replicates = sizes.select("n", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("rep"))
    # Replicate rows are few bytes but much CPU; an explicit task count keeps adaptive
    # execution from merging them into one task.
    slots = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(sizes.count() * reps // 50, 4 * slots))
    null = replicates.repartition(tasks, "n", "rep").mapInPandas(simulate, "n long, rep int, sim double")
    pvals = null.join(observed.select("n", "dip").distinct(), "n").groupBy("n", "dip").agg(
        F.avg((F.col("sim") >= F.col("dip")).cast("double")).alias("p_value"))
    return observed.join(pvals, ["n", "dip"], "left").select(*groups, "n", "dip", "p_value")
