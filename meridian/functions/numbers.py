"""Numeric expressions: guarded division, rounding, lenient casts, tails."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import col_of


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double; null for a zero or null denominator."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even, as statistical software does."""
    return F.bround(col_of(c), digits)


def signif(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` significant digits."""
    return F.format_string(f"%.{digits - 1}e", col_of(c)).try_cast("double")


def lenient_double(c: Column | str) -> Column:
    """Parse text as a number after removing grouping commas; failure is null."""
    return F.regexp_replace(col_of(c), ",", "").try_cast("double")


def lenient_int(c: Column | str) -> Column:
    """Whole-number part of a lenient parse, truncated toward zero: ``2.7`` gives 2, ``-2.7`` gives -2."""
    return lenient_double(c).try_cast("int")


def whole_number(c: Column | str) -> Column:
    """Integer when the text is a whole number (digits only), else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


def row_mean(*cols: Column | str) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    arr = F.array_compact(F.array(*[col_of(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def erfc(c: Column | str) -> Column:
    """Complementary error function, relative error below 1.2e-7.

    Chebyshev fit of ``t exp(-z^2 + P(t))`` with ``t = 1 / (1 + z / 2)``,
    reflected for negative arguments.
    """
    x = col_of(c)
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    # Polynomial coefficients of the fit, lowest order first.
    coefs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
             0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coefs[-1])
    for a in reversed(coefs[:-1]):
        poly = a + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(2.0 - ans)


def normal_upper_tail(c: Column | str) -> Column:
    """P(Z > z) for a standard normal Z, accurate in the far tail."""
    return 0.5 * erfc(col_of(c) / math.sqrt(2.0))


def normal_pdf(c: Column | str) -> Column:
    x = col_of(c)
    return F.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def inv_logit(c: Column | str) -> Column:
    return 1.0 / (1.0 + F.exp(-col_of(c)))
