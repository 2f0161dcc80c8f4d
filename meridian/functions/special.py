"""Special functions as Column expressions (Spark has no lgamma)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import col_of


def lgamma(c: Column | str) -> Column:
    """log Gamma(x) for x > 0: Stirling series after shifting the argument by 6.

    lgamma(x) = lgamma(x + 6) - log(x (x+1) ... (x+5)); the series at x + 6
    is accurate to about 1e-13 relative.
    """
    x = col_of(c).cast("double")
    y = x + 6.0
    inv = 1.0 / y
    inv2 = inv * inv
    series = ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
              + inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680))))
    shift = F.log(x) + F.log(x + 1) + F.log(x + 2) + F.log(x + 3) + F.log(x + 4) + F.log(x + 5)
    return series - shift


def log_choose(n: Column | str, k: Column | str) -> Column:
    """log of the binomial coefficient C(n, k)."""
    n, k = col_of(n).cast("double"), col_of(k).cast("double")
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def xlogy(x: Column, y: Column) -> Column:
    """x log y, 0 when x is 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(y))
