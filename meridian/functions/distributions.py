"""Student t tail probabilities and quantiles for already aggregated rows.

Spark has no t distribution, so these run as Arrow-batched pandas UDFs over
rows that hold one test or one fit each, never over raw data rows. Tails are
the density's area beyond t, added up numerically, as a share of its area
beyond 0; they are right to about nine digits or more.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDFs, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Places from 0 to infinity and their weights, dense near 0: x = exp(pi/2 sinh u) for evenly spaced u.
_U = np.arange(-384, 385) / 64
_X = np.exp(np.pi / 2 * np.sinh(_U))
_WEIGHT = _X * np.cosh(_U)


def _area_beyond(t: float, df: float) -> float:
    """Area under (1 + x^2 / df)^(-(df + 1) / 2) from ``t`` on, up to a constant factor."""
    return float(np.sum(_WEIGHT * np.exp(-(df + 1) / 2 * np.log1p((t + _X) ** 2 / df))))


def t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student T with ``df`` degrees of freedom."""
    if t is None or df is None or not np.isfinite(t) or not df > 0:
        return math.nan
    return _area_beyond(abs(t), df) / _area_beyond(0.0, df)


def t_quantile(p: float, df: float) -> float:
    """The ``p`` quantile of Student T (``p`` above 0.5), by bisection on the tail."""
    if df is None or not df > 0 or not 0.0 < p < 1.0:
        return math.nan
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


@F.pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, df)],
                     dtype="float64")


@F.pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(p, df)],
                     dtype="float64")
