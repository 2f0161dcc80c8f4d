"""Tables inside HTML pages, extracted with Spark's regular expressions.

Pages stay rows of a DataFrame: each page is split into its tables, rows and
cells with ``regexp_extract_all`` and ``posexplode``, so many pages are
processed in parallel and no page leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLE = r'(?is)<table\b[^>]*\bid\s*=\s*"([^"]*)"[^>]*>(.*?)</table>'
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"


def strip_tags(c: Column) -> Column:
    """Cell text: tags removed, common entities decoded, white space trimmed."""
    text = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    for ent, ch in (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        text = F.replace(text, F.lit(ent), F.lit(ch))
    return F.trim(text)


def html_tables(pages: DataFrame, html: str = "html") -> DataFrame:
    """One row per table with an ``id``: ``table_id`` and its inner ``table_html``."""
    ids = F.regexp_extract_all(F.col(html), F.lit(_TABLE), 1)
    bodies = F.regexp_extract_all(F.col(html), F.lit(_TABLE), 2)
    keep = [c for c in pages.columns if c != html]
    return pages.select(*keep, F.explode(F.arrays_zip(ids.alias("table_id"), bodies.alias("table_html"))).alias("_t")) \
        .select(*keep, "_t.table_id", "_t.table_html")


def table_rows(tables: DataFrame, body: str = "table_html") -> DataFrame:
    """One row per ``<tr>`` (1-based ``row_no``, header rows counted) with its ``cells`` as text."""
    keep = [c for c in tables.columns if c != body]
    rows = tables.select(*keep, F.posexplode(F.regexp_extract_all(F.col(body), F.lit(_ROW), 1)).alias("_pos", "_tr"))
    cells = F.transform(F.regexp_extract_all(F.col("_tr"), F.lit(_CELL), 1), strip_tags)
    return rows.select(*keep, (F.col("_pos") + 1).alias("row_no"), cells.alias("cells"))
