"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the landed files.
NULL_TOKENS = ("N/A", "NA", "n/a")

# White space at either end, Unicode classes included.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode white space at both ends, keeping inner text and case."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null out text that equals one of ``tokens``; other text passes."""
    c = col_of(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def clean_text(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Trim, then null the tokens."""
    return null_tokens(trim_unicode(c), tokens)


def is_token(c: Column | str, tokens=NULL_TOKENS + ("",)) -> Column:
    """True when the trimmed text is a null token (never null)."""
    return F.coalesce(trim_unicode(c).isin(*tokens), F.lit(False))


# Characters after which a letter starts a word in title case: white space, hyphens, brackets.
TITLE_BREAKS = (" ", "\t", "\n", "\r", "-", "(", ")", "[", "]", "{", "}")


def title_case(c: Column | str) -> Column:
    """Title case: a capital at the start and after white space, hyphens and brackets; lower case elsewhere.

    Works on the string's characters with built-in array functions, so no
    Python runs per row.
    """
    chars = F.split(col_of(c), "(?!$)")
    cased = F.transform(chars, lambda ch, i: F.when(
        (i == 0) | F.element_at(chars, i).isin(*TITLE_BREAKS), F.upper(ch)).otherwise(F.lower(ch)))
    return F.when(col_of(c).isNotNull(), F.array_join(cased, ""))


def digits_only(c: Column | str) -> Column:
    """Keep only 0-9; null when nothing is left."""
    d = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def after_last(c: Column | str, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when absent)."""
    return F.substring_index(col_of(c), sep, -1)


def regex_first(c: Column | str, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` or a capture group; null when it does not match."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def replace_first(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern``."""
    return F.regexp_replace(col_of(c), f"^(.*?){pattern}", f"$1{replacement}")
