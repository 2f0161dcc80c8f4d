"""Reshaping and relabelling: recodes, modes, split-name unpivots, grids, nesting, shares.

Each helper is a single DataFrame expression: unpivots and grids are
generators inside one stage, nesting is one grouped aggregate, and shares
divide by a total computed once, so none of them moves a group or the
whole table into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import col_of
from meridian.operators.ranking import overall


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Relabel values by ``mapping``; values without an entry pass through unchanged."""
    c = col_of(c)
    table = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return F.coalesce(F.try_element_at(table, c), c)


def mode_per_key(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Most frequent ``value`` per key; ties go to the smallest value.

    Counts are partial aggregates, so a key holding a large share of the
    rows is combined map-side before the shuffle.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v")))
                                     .alias(out or value))
    return best


def unpivot_split_names(df: DataFrame, ids: Sequence[str], stems: Sequence[str], suffixes: Sequence[str],
                        sep: str = "_", stem_col: str = "stem") -> DataFrame:
    """Columns named ``<stem><sep><suffix>`` to one row per stem with one column per suffix.

    ``A_hat, A_lwr, B_hat, B_lwr`` become rows ``(A, hat, lwr)`` and
    ``(B, hat, lwr)``; a missing column reads as null.
    """
    present = set(df.columns)

    def cell(stem: str, suffix: str) -> Column:
        name = f"{stem}{sep}{suffix}"
        return (F.col(f"`{name}`") if name in present else F.lit(None)).alias(suffix)

    rows = F.array(*[F.struct(F.lit(s).alias(stem_col), *[cell(s, x) for x in suffixes]) for s in stems])
    return df.select(*ids, F.inline(rows))


def value_grid(df: DataFrame, value: str, points: int, by: Sequence[str] = ()) -> DataFrame:
    """``points`` evenly spaced values from the smallest to the largest ``value`` (per group).

    Returns the group columns, ``point`` (0-based) and ``x``. A single point
    sits at the smallest value.
    """
    bounds = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).where(F.col("_lo").isNotNull())
    step = (F.col("_hi") - F.col("_lo")) / max(points - 1, 1)
    return bounds.select(*by, "_lo", step.alias("_step"),
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).select(
        *by, F.col("point").cast("int"), (F.col("_lo") + F.col("_step") * F.col("point")).alias("x"))


def nest(df: DataFrame, keys: Sequence[str], name: str = "data", order: Sequence[str] = ()) -> DataFrame:
    """Pack each group's other columns into an array of structs, sorted by ``order`` then the rest.

    A group becomes one row, so this is for groups of bounded size, such as
    the years of one area.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*ordered))).alias(name))


def unnest(df: DataFrame, name: str = "data") -> DataFrame:
    """Undo :func:`nest`: one row per packed element, its fields as columns."""
    keep = [c for c in df.columns if c != name]
    return df.select(*keep, F.inline(name))


def share_of_total(df: DataFrame, value: str, out: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """Each row's share of the total ``value`` (of its group); null when the total is 0."""
    if not by:
        total = overall(df, F.sum(value))
        return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    return df.join(totals, list(by), "left").withColumn(
        out, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double"))).drop("_total")
