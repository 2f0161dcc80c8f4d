"""Join helpers: null-safe keys and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def natural_join(left: DataFrame, right: DataFrame, how: str = "full") -> DataFrame:
    """Join on every shared column name."""
    keys = [c for c in left.columns if c in right.columns]
    return left.join(right, keys, how)


def range_lookup(df: DataFrame, value: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Label rows by the closed ranges ``lo <= value <= hi`` that hold them; no match is null, several give several rows.

    Ranges are filed under bins at least as wide as they are, in powers of two, so that each lies in one or two bins of its
    width. Each distinct value looks into its bin of every width that occurs. Both sides meet on equal bins, whatever the
    number of ranges. Ranges with a null or crossed end hold nothing.
    """
    low, high = F.col(lo).cast("double"), F.col(hi).cast("double")
    place = lambda x, width: F.floor(x / F.pow(F.lit(2.0), width))
    # Ranges of a single value go to bins of about a millionth.
    filed = ranges.where(low <= high).withColumn("_width", F.when(high > low, F.ceil(F.log2(high - low))).otherwise(-20).cast("int"))
    filed = filed.withColumn("_bin", F.explode(F.array_distinct(F.array(place(low, F.col("_width")), place(high, F.col("_width"))))))
    widths = filed.agg(F.collect_set("_width")).first()[0]
    values = df.select(F.col(value).alias("_value")).distinct()
    looked = values.withColumn("_width", F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")))
    looked = looked.withColumn("_bin", place(F.col("_value"), F.col("_width")))
    found = looked.join(filed, ["_width", "_bin"]).where(F.col("_value").between(F.col(lo), F.col(hi))).select("_value", *ranges.columns)
    return df.join(found, F.col(value) == F.col("_value"), "left").drop("_value")
