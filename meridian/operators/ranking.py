"""Extremes, top-k and ordered categories.

Whole-table statistics are computed in one aggregate job (partial
aggregation in every task, one small row at the end) and enter the plan as
literals, so no window moves every row into one task and no statistic is
re-derived inside another. Per-group extremes aggregate first and join
back, which also stays partial-aggregation friendly on skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpointed


def overall(df: DataFrame, agg: Column) -> Column:
    """A whole-table aggregate of ``df``, computed now and returned as a typed literal."""
    return overall_many(df, agg)[0]


def overall_many(df: DataFrame, *aggs: Column) -> list[Column]:
    """Several whole-table aggregates of ``df`` from one job, as typed literals.

    Only the single result row reaches the driver. Callers that take
    several statistics of an expensive ``df`` should store it first
    (``meridian.session.checkpointed``) so each statistic reads the stored
    rows instead of recomputing them.
    """
    named = df.select(*[a.alias(f"_s{i}") for i, a in enumerate(aggs)])
    row = named.first()
    return [F.lit(row[f"_s{i}"]).cast(named.schema[f"_s{i}"].dataType) for i in range(len(aggs))]


def keep_extreme(df: DataFrame, value: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) in their group; ties kept.

    Without groups, ``df`` (typically an aggregate) is stored in the checkpoint
    folder first, and the extreme and the rows are read from it.
    """
    fn = F.max if largest else F.min
    if not by:
        # The input is stored first, so finding the extreme does not recompute it.
        df = checkpointed(df)
        return df.where(F.col(value) == overall(df, fn(value)))
    ext = df.groupBy(*by).agg(fn(value).alias("_extreme"))
    return (
        df.join(ext, list(by), "inner")
        .where(F.col(value) == F.col("_extreme"))
        .drop("_extreme")
    )


def flag_extreme(df: DataFrame, value: str, flag: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Add boolean ``flag``: the row holds its group's largest (smallest) ``value``.

    Without groups, ``df`` is stored first, as in :func:`keep_extreme`.
    """
    fn = F.max if largest else F.min
    if not by:
        df = checkpointed(df)
        return df.withColumn(flag, F.coalesce(F.col(value) == overall(df, fn(value)), F.lit(False)))
    ext = df.groupBy(*by).agg(fn(value).alias("_extreme"))
    return (
        df.join(ext, list(by), "left")
        .withColumn(flag, F.coalesce(F.col(value) == F.col("_extreme"), F.lit(False)))
        .drop("_extreme")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
          with_ties: bool = True, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ties at the cut kept.

    The ``rank() <= k`` filter is planned as a ``WindowGroupLimit`` that also
    runs before the shuffle, so each task forwards at most ``k`` rows (plus
    ties) per group.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    fn = F.rank() if with_ties else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def order_by_levels(c: Column | str, levels: Sequence[str]) -> Column:
    """Position of a value in ``levels`` (1-based); null when unknown."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), c), F.lit(0)).cast("int")
