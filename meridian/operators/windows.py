"""Ordered window operators: lags, runs, rolling means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_change(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str | Column],
               n: int = 1, diff_col: str | None = None, growth_col: str | None = None) -> DataFrame:
    """Difference and relative growth against ``n`` rows earlier."""
    w = Window.partitionBy(*by).orderBy(*order)
    prev = F.lag(value, n).over(w)
    if diff_col:
        df = df.withColumn(diff_col, F.col(value) - prev)
    if growth_col:
        df = df.withColumn(growth_col, F.try_divide(F.col(value) - prev, prev))
    return df


def rolling_mean(value: Column | str, by: Sequence[str], order: Sequence[str | Column], n: int) -> Column:
    """Trailing mean over the row and ``n - 1`` before; null unless all ``n`` exist and are non-null."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(1 - n, 0)
    return F.when(F.count(v).over(w) == n, F.avg(v).over(w))


def running_sum(value: Column | str, by: Sequence[str], order: Sequence[str | Column]) -> Column:
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def step_runs(df: DataFrame, by: Sequence[str], time_col: str, step_days: int = 7,
              run_col: str = "_run") -> DataFrame:
    """Number consecutive runs: a run continues while the next row is exactly ``step_days`` later.

    Rows sharing a time value are ordered by their predecessor's time, so the
    numbering is the same however ties were sorted before.
    """
    w = Window.partitionBy(*by).orderBy(time_col)
    with_prev = df.withColumn("_prev", F.lag(time_col).over(w))
    gap = F.datediff(F.col(time_col), F.col("_prev"))
    start = F.when(gap.isNull() | (gap != step_days), 1).otherwise(0)
    w2 = (Window.partitionBy(*by).orderBy(F.col(time_col), F.col("_prev").asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, 0))
    return with_prev.withColumn(run_col, F.sum(start).over(w2)).drop("_prev")


def longest_true_run(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                     flag: Column, out: str) -> DataFrame:
    """Per group, the longest stretch of adjacent rows (in ``order``) where ``flag`` holds.

    A stretch is the flagged rows that follow the same number of unflagged
    ones. Null keys form a group like any other, and groups with no flagged
    row give 0.
    """
    before = (Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    marked = df.withColumn("_f", F.coalesce(flag, F.lit(False))).withColumn(
        "_stretch", F.count_if(~F.col("_f")).over(before))
    lengths = marked.groupBy(*by, "_stretch").agg(F.count_if("_f").alias("_n"))
    return lengths.groupBy(*by).agg(F.max("_n").cast("long").alias(out))
