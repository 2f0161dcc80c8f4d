"""Data checks: column profiles, null audits, missing keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meridian.functions.text import is_token


def profile_columns(df: DataFrame, samples: int = 4) -> DataFrame:
    """Per column in schema order: type, its smallest distinct values as text, counts.

    One scan: every value is counted under its column's position, so repeats combine in each task. Both the
    counts and the smallest values come from that one shuffled result, and of the latter a task forwards at most
    ``samples`` for each column.
    """
    fields = df.schema.fields
    names = [f"_v{i}" for i in range(len(fields))]

    def own(i: int) -> Column:
        values = [(F.col(f"`{f.name}`") if i == k else F.lit(None).cast(f.dataType)).alias(names[k]) for k, f in enumerate(fields)]
        return F.struct(F.lit(i + 1).alias("position"), *values)

    values = df.select(F.inline(F.array(*[own(i) for i in range(len(fields))]))).groupBy("position", *names).agg(F.count(F.lit(1)).alias("_times"))
    text = F.coalesce(*[F.col(n).cast("string") for n in names])
    counts = values.groupBy("position").agg(F.sum("_times").alias("rows"), F.count(text).alias("distinct_values"))
    # Only the position's own column isn't null, so ordering by all of them orders by its type. The condition needs the
    # counts, so that Spark applies it after them and shuffles the values once for both results.
    smallest = values.where(F.when(F.col("_times") > 0, text).isNotNull()).withColumn("_rank", F.row_number().over(Window.partitionBy("position").orderBy(*names)))
    picked = smallest.where(F.col("_rank") <= samples).groupBy("position").agg(F.sort_array(F.collect_list(F.struct("_rank", text.alias("text")))).alias("_s"))
    columns = df.sparkSession.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)], "position int, column_name string, type string")
    whole = columns.join(counts, "position", "left").join(picked, "position", "left")
    return whole.select("position", "column_name", "type", F.coalesce(F.col("_s.text"), F.array().cast("array<string>")).alias("samples"),
                        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def audit_nulls(df: DataFrame) -> DataFrame:
    """Null and null-token counts per column, and the nulls left after cleaning.

    One pass: a single aggregate of conditional counts, unpivoted to one row
    per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & is_token(c)).alias(f"_t{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_t{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_t{i}").alias("tokens"))
        for i, f in enumerate(df.schema.fields)
    ])
    return wide.select(F.col("_rows").alias("rows"), F.inline(rows)).select(
        "column_name", "rows", "nulls", "tokens", (F.col("nulls") + F.col("tokens")).alias("after_cleaning"))


def missing_values(df: DataFrame, keys: Sequence[str], value: str, expected: Sequence[int]) -> DataFrame:
    """Per key, the expected values of ``value`` that never occur.

    Each key's seen values are bounded by ``expected``, so a set per key plus
    ``array_except`` replaces a cross join of keys and expected values.
    """
    exp = F.array(*[F.lit(v) for v in expected])
    seen = df.groupBy(*keys).agg(F.collect_set(F.when(F.col(value).isin(*expected), F.col(value))).alias("_seen"))
    return seen.select(*keys, F.explode(F.array_except(exp, F.col("_seen"))).alias(value))
