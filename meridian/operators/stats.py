"""Whole-table statistics applied per row, and grouped summaries.

Global statistics (min, max, mean, standard deviation, median) are computed
once per call with partial aggregation and enter the plan as literals; the
rows never meet in a single unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.ranking import overall, overall_many


def rescale_min_max(df: DataFrame, value: str, out: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Map ``value`` linearly so its smallest is ``lo`` and largest ``hi``.

    Nulls stay null; a constant column maps to the midpoint.
    """
    vmin, vmax = overall_many(df, F.min(value), F.max(value))
    v = F.col(value)
    scaled = F.when(vmax == vmin, F.lit((lo + hi) / 2)).otherwise(
        lo + (v - vmin) * (hi - lo) / (vmax - vmin))
    return df.withColumn(out, F.when(v.isNotNull(), scaled))


def standardize(df: DataFrame, value: str, out: str) -> DataFrame:
    """z-score with the sample standard deviation; null where undefined."""
    mean, sd = overall_many(df, F.avg(value), F.stddev_samp(value))
    return df.withColumn(out, F.try_divide(F.col(value) - mean, sd))


def index_to_median(df: DataFrame, value: str, out: str, scale: float = 100.0) -> DataFrame:
    median = overall(df, F.median(value))
    return df.withColumn(out, F.try_divide(F.col(value) * scale, median))


def quantiles(value: str, probs: Sequence[float]) -> Column:
    """Exact type-7 quantiles (linear interpolation between order statistics)."""
    return F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]))
