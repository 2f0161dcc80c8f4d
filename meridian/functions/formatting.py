"""Number formatting for reports; null stays null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import col_of


def comma(c: Column | str, digits: int = 0) -> Column:
    """Grouped digits: ``1234567`` gives ``1,234,567``."""
    return F.format_number(col_of(c).cast("double"), digits)


def dollar(c: Column | str, digits: int = 0) -> Column:
    c = col_of(c)
    body = F.format_number(F.abs(c).cast("double"), digits)
    return F.when(c.isNotNull(), F.concat(F.when(c < 0, F.lit("-$")).otherwise(F.lit("$")), body))


def percent(c: Column | str, digits: int = 1, scale: float = 100.0) -> Column:
    c = col_of(c)
    return F.when(c.isNotNull(), F.concat(F.format_number(c * scale, digits), F.lit("%")))


def short_scale(c: Column | str, digits: int = 1) -> Column:
    """``1.2K``, ``3.4M``, ``5.6B``."""
    c = col_of(c).cast("double")
    a = F.abs(c)
    return (
        F.when(a >= 1e9, F.concat(F.format_number(c / 1e9, digits), F.lit("B")))
        .when(a >= 1e6, F.concat(F.format_number(c / 1e6, digits), F.lit("M")))
        .when(a >= 1e3, F.concat(F.format_number(c / 1e3, digits), F.lit("K")))
        .when(c.isNotNull(), F.format_number(c, digits))
    )
