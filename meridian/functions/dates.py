"""Date parsing and labels; failures give null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import col_of, trim_unicode


def parse_mdy(c: Column | str) -> Column:
    """``MM/DD/YYYY`` text to a date."""
    return F.try_to_date(col_of(c), "MM/dd/yyyy")


# A time after an ISO date, with or without seconds, fractions and offset.
_TIME = r"T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"


def parse_iso_or_mdy(c: Column | str) -> Column:
    """ISO (``2003-01-04``, alone or with a time) or ``MM/DD/YYYY`` text to a date; white space around it is ignored."""
    text = trim_unicode(c)
    iso = F.when(text.rlike(rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({_TIME})?$"), F.substring(text, 1, 10))
    return F.coalesce(F.try_to_date(iso, "yyyy-MM-dd"), parse_mdy(F.when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), text)))


def decade_label(year: Column | str) -> Column:
    """``1987`` gives ``1980s``."""
    y = col_of(year)
    return F.concat((F.floor(y / 10) * 10).cast("int").cast("string"), F.lit("s"))


def long_date_label(c: Column | str) -> Column:
    """``February 07, 2022``."""
    return F.date_format(col_of(c), "MMMM dd, yyyy")


def month_label(c: Column | str) -> Column:
    """``Feb 2022``."""
    return F.date_format(col_of(c), "MMM yyyy")


# Three-letter month names, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def month_number(abbrev: Column | str) -> Column:
    """``Jan``/``jan.`` to 1 and so on; null for anything else."""
    key = F.lower(F.substring(col_of(abbrev), 1, 3))
    return F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTHS]), key), F.lit(0)).cast("int")
