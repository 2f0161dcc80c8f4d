"""Cleaning operators: trimming, null tokens, dedup by stored order, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meridian.functions.text import NULL_TOKENS, null_tokens, trim_unicode


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(df: DataFrame, trim: Sequence[str] = (), tokens: Sequence[str] = NULL_TOKENS,
                  token_cols: Sequence[str] | None = None) -> DataFrame:
    """Trim the ``trim`` columns, then null the tokens in ``token_cols`` (all text columns by default)."""
    token_cols = string_columns(df) if token_cols is None else list(token_cols)
    exprs = {}
    for name in df.columns:
        c = F.col(name)
        if name in trim:
            c = trim_unicode(c)
        if name in token_cols:
            c = null_tokens(c, tuple(tokens))
        if name in trim or name in token_cols:
            exprs[name] = c
    return df.withColumns(exprs) if exprs else df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest in ``order`` (for example stored position).

    An aggregate of ``min(struct(order..., row))`` instead of a window, so a
    key holding a third of all rows is reduced map-side before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*payload).alias("_row"))
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_m"))
        .select(*keys, "_m._row.*")
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "dupe_count") -> DataFrame:
    """All rows whose key occurs on more than one row, with the row count of the key.

    Null keys match each other (grouping treats nulls as one value). Counts
    are aggregated and joined back null-safely, so hot keys are combined
    map-side.
    """
    renamed = [f"_k{i}" for i in range(len(keys))]
    counts = (
        df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return df.join(counts, cond, "inner").drop(*renamed)
