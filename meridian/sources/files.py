"""Landed files: delimited text, zipped CSV, fixed-width text, workbooks, GeoJSON.

Every reader returns a DataFrame whose rows are spread over the cluster.
Text formats are read as strings first, then trimmed, stripped of null
tokens and cast leniently, so a malformed value becomes null instead of
failing the whole load. Archive and workbook formats are unpacked inside
``mapInPandas`` tasks: each task holds one file at a time and yields its
rows in batches, so the number of files, not their total size, sets the
parallelism.
"""

from __future__ import annotations

import bz2
import gzip
import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from meridian.functions.text import NULL_TOKENS, clean_text

# Rows handed from a Python worker back to Spark per Arrow batch.
BATCH_ROWS = 50_000


def snake_case(name: str) -> str:
    """``Weekly Hours (Viewed)`` to ``weekly_hours_viewed``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "column"


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; repeated names get a numeric suffix."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c)
        k = seen.get(base, 0)
        seen[base] = k + 1
        names.append(base if k == 0 else f"{base}_{k + 1}")
    return df.toDF(*names)


def _typed(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Cast string columns named in ``schema`` leniently; a failed cast is null."""
    if schema is None:
        return df
    casts = {}
    for f in schema.fields:
        if f.name in df.columns and not isinstance(f.dataType, StringType):
            casts[f.name] = _lenient_cast(F.col(f.name), f.dataType)
    return df.withColumns(casts) if casts else df


def _lenient_cast(c: Column, to: DataType) -> Column:
    name = to.simpleString()
    if name in ("int", "bigint", "smallint", "tinyint"):
        # Whole-number part of a numeric text, as a lenient reader would give it.
        return c.try_cast("double").try_cast(name)
    if name == "date":
        return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "M/d/yyyy"))
    return c.try_cast(name)


def clean_and_type(raw: DataFrame, schema: StructType | None = None,
                   tokens: Sequence[str] = NULL_TOKENS, trim: bool = True) -> DataFrame:
    """Trim text, null the ``tokens`` (and empty text), then cast to ``schema``."""
    exprs = {}
    for f in raw.schema.fields:
        if isinstance(f.dataType, StringType):
            c = clean_text(f.name, tuple(tokens)) if trim else F.when(~F.col(f.name).isin(*tokens), F.col(f.name))
            exprs[f.name] = F.when(F.length(c) > 0, c)
    cleaned = raw.withColumns(exprs) if exprs else raw
    return _typed(cleaned, schema)


def rejects(text: DataFrame, schema: StructType) -> DataFrame:
    """Rows whose non-empty text does not cast to its column's type in ``schema``.

    ``text`` is a cleaned, still untyped read (``clean_and_type`` without a
    schema). Each returned row is that text row plus ``failed_columns``, the
    names of the columns that would have become null when typed.
    """
    checks = [f.name for f in schema.fields if f.name in text.columns and not isinstance(f.dataType, StringType)]
    if not checks:
        return text.withColumn("failed_columns", F.array().cast("array<string>")).limit(0)
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & _lenient_cast(F.col(c), schema[c].dataType).isNull(), F.lit(c))
        for c in checks]))
    return text.withColumn("failed_columns", failed).where(F.size("failed_columns") > 0)


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = ",", header: bool = True,
                   schema: StructType | None = None, tokens: Sequence[str] = NULL_TOKENS, trim: bool = True,
                   snake_names: bool = True, tolerant: bool = False) -> DataFrame:
    """Scan CSV or TSV files (plain or compressed, by extension) into typed columns.

    All fields are read as text, names become snake_case, white space is
    trimmed and ``tokens`` become null before the lenient cast to
    ``schema``. An unreadable file fails the load; with ``tolerant`` it is
    read as far as possible, and :func:`damaged_files` names it. Malformed lines arrive
    either way, with nulls where fields could not be read.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("inferSchema", False).option("mode", "PERMISSIVE"))
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", True)
    raw = reader.csv(path if isinstance(path, str) else list(path))
    if snake_names:
        raw = normalize_names(raw)
    return clean_and_type(raw, schema, tokens, trim)


def _ends_early(path: str, content: bytes) -> bool:
    """Whether a gzip or bzip2 file breaks off or is damaged; unpacked text is thrown away piece by piece."""
    opener = gzip.open if path.endswith(".gz") else bz2.open
    try:
        with opener(io.BytesIO(content)) as text:
            while text.read(1 << 20):
                pass
    except (OSError, EOFError, zlib.error):
        return True
    return False


def damaged_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The ``path`` and ``length`` of files that a tolerant read gets only in part, or no line from.

    Packed files (gzip, bzip2) are unpacked to their end, one file to a task; their first rows are in the tolerant
    read even if the rest is lost. Of other files, those without any line are named. Empty files have nothing to lose and aren't.
    """
    paths = path if isinstance(path, str) else list(path)
    files = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("path"), "length", "content")

    def broken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.loc[[_ends_early(p, c) for p, c in zip(pdf["path"], pdf["content"])], ["path", "length"]]

    packed = F.col("path").rlike(r"\.(gz|bz2)$")
    cut = files.where(packed).mapInPandas(broken, "path string, length long")
    read = spark.read.option("ignoreCorruptFiles", True).text(paths).select(F.col("_metadata.file_path").alias("path"))
    return cut.union(files.select("path", "length").join(read.distinct(), "path", "left_anti")).distinct()


def read_tsv(spark: SparkSession, path: str | Sequence[str], **kwargs) -> DataFrame:
    """Tab-separated scan; see :func:`read_delimited`."""
    return read_delimited(spark, path, sep="\t", **kwargs)


def read_yearly(spark: SparkSession, root: str, years: Sequence[int] | None = None, value: str | None = None,
                value_name: str | None = None, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Stack yearly extracts stored under ``root/year=YYYY/``, reading only ``years`` (all by default).

    The year filter is on the partition column, so Spark lists and reads the
    wanted folders only. ``value`` may be renamed to ``value_name`` (for
    example after the survey variable it holds). CSV extracts have a header row and need a ``schema``, the year included.
    """
    df = spark.read.format(fmt).option("basePath", root).option("header", True).load(root, schema=schema)
    if years is not None:
        df = df.where(F.col("year").isin(*[int(y) for y in years]))
    if value and value_name:
        df = df.withColumnRenamed(value, value_name)
    return df


# --- zipped CSV ---------------------------------------------------------------

_LINES_SCHEMA = "path string, member string, line_no long, line string"


def _zip_lines(member_pattern: str, encoding: str):
    rx = re.compile(member_pattern)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if not rx.search(member):
                            continue
                        buf: list[tuple] = []
                        with archive.open(member) as fh:
                            text = io.TextIOWrapper(fh, encoding=encoding, errors="replace", newline=None)
                            for i, line in enumerate(text, start=1):
                                buf.append((path, member, i, line.rstrip("\n")))
                                if len(buf) >= BATCH_ROWS:
                                    yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])
                                    buf = []
                        if buf:
                            yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])

    return run


def zip_member_lines(spark: SparkSession, path: str, member_pattern: str = r"\.csv$",
                     encoding: str = "utf-8") -> DataFrame:
    """Every line of the archive members whose name matches ``member_pattern``.

    One task unpacks one archive and streams its lines out in batches; a
    damaged archive fails the load. Records must not span lines.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInPandas(_zip_lines(member_pattern, encoding), _LINES_SCHEMA)


def read_zipped_csv(spark: SparkSession, path: str, member_pattern: str = r"\.csv$",
                    schema: StructType | None = None, sep: str = ",",
                    tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """CSV members of zip archives as one typed table, with the source archive.

    The header is the first line of the members (all members share it);
    each other line is parsed by ``from_csv`` on the executors.
    """
    lines = zip_member_lines(spark, path, member_pattern)
    first = lines.where(F.col("line_no") == 1).select("line").first()
    if first is None:
        fields = schema.fields if schema else []
        return spark.createDataFrame([], StructType([StructField("path", StringType()), *fields]))
    names = next(iter(_split_header(first["line"], sep)))
    text_schema = ", ".join(f"`_c{i}` string" for i in range(len(names)))
    parsed = lines.where(F.col("line_no") > 1).where(F.length("line") > 0).select(
        "path", F.from_csv("line", text_schema, {"sep": sep, "quote": '"', "escape": '"'}).alias("r"))
    raw = parsed.select("path", *[F.col(f"r._c{i}").alias(snake_case(n)) for i, n in enumerate(names)])
    return clean_and_type(raw, schema, tokens)


def _split_header(line: str, sep: str):
    import csv
    return csv.reader([line], delimiter=sep)


# --- fixed-width text ---------------------------------------------------------


def read_fixed_width(spark: SparkSession, path: str, fields: dict[str, tuple[int, int]], skip: int = 0,
                     keep: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Fixed-width text: one row per kept line, fields cut by 1-based inclusive columns.

    The first ``skip`` lines of every file are dropped; ``keep`` is a regular
    expression a line must match (for example ``^[0-9]`` for data lines).
    Each file is read whole by one task, so line numbers are exact.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    lines = files.select("path", F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line")) \
        .where(F.col("line_no") >= skip)
    if keep:
        lines = lines.where(F.col("line").rlike(keep))
    cut = [F.trim(F.substring("line", lo, hi - lo + 1)).alias(name) for name, (lo, hi) in fields.items()]
    raw = lines.select("path", (F.col("line_no") + 1).alias("line_no"), *cut)
    return clean_and_type(raw, schema)


def multiline_records(text: Column, skip: int = 0, start: str = "[0-9]") -> Column:
    """Records of a text in lines, each as the array of its lines.

    After ``skip`` heading lines, a record starts on a line that matches ``start`` at its beginning. It runs to the next
    such line or to an empty one; lines outside records are left out.
    """
    body = F.concat(F.lit("\n"), F.regexp_replace(F.regexp_replace(text, r"\r\n", "\n"), rf"\A(?:[^\n]*(?:\n|\z)){{{skip}}}", ""))
    blocks = F.split(body, rf"\n(?={start})")
    records = F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), lambda b: F.element_at(F.split(b, r"\n(?:\n|\z)"), 1))
    return F.transform(records, lambda r: F.split(r, "\n"))


def field_at(line: Column, first: int, last: int) -> Column:
    """The trimmed text in columns ``first`` to ``last`` of a fixed-width line, counted from 1."""
    return F.regexp_replace(F.substring(line, first, last - first + 1), r"^\s+|\s+$", "")


# --- workbooks ----------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_SHEET_ROWS = "path string, sheet string, row_no int, cells array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _workbook_rows(content: bytes, want: str | None):
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    for sheet in wb.findall("m:sheets/m:sheet", _NS):
        name = sheet.get("name")
        if want is not None and name != want:
            continue
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(book.read(target))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r = int(row.get("r"))
            values: dict[int, str] = {}
            for cell in row.findall("m:c", _NS):
                kind = cell.get("t")
                v = cell.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                elif v is None:
                    continue
                elif kind == "s":
                    text = shared[int(v.text)]
                else:
                    text = v.text
                values[_column_index(cell.get("r"))] = text
            width = max(values) + 1 if values else 0
            yield name, r, [values.get(i) for i in range(width)]


def _sheet_rows(sheet: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                buf = []
                for name, r, cells in _workbook_rows(content, sheet):
                    buf.append((path, name, r, cells))
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=["path", "sheet", "row_no", "cells"])
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=["path", "sheet", "row_no", "cells"])

    return run


def workbook_rows(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Every row of the ``.xlsx`` workbooks under ``path``: path, sheet, 1-based row number, cell texts."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInPandas(_sheet_rows(sheet), _SHEET_ROWS)


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None, skip: int = 0,
                   schema: StructType | None = None, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """A sheet of every workbook as one table: banner rows skipped, the next row is the header.

    All workbooks must share the header. Rows are typed in Spark like any
    text source; the sheet's own row number is kept as ``row_no``.
    """
    rows = workbook_rows(spark, path, sheet)
    header_row = rows.where(F.col("row_no") == skip + 1).select("cells").first()
    if header_row is None:
        return spark.createDataFrame([], "path string, row_no int")
    names = [snake_case(n or f"column_{i + 1}") for i, n in enumerate(header_row["cells"])]
    body = rows.where(F.col("row_no") > skip + 1)
    raw = body.select("path", "row_no", *[F.try_element_at("cells", F.lit(i + 1)).alias(n)
                                          for i, n in enumerate(names)])
    return clean_and_type(raw, schema, tokens)


# --- GeoJSON ------------------------------------------------------------------

_POINT = "struct<x double, y double>"


def _to_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def _shapes(geometry: Column) -> Column:
    """Parts, rings and points of a polygon or multipolygon whose coordinates are JSON text."""
    multi = F.from_json(geometry["coordinates"], "array<array<array<array<double>>>>")
    single = F.from_json(geometry["coordinates"], "array<array<array<double>>>")
    parts = F.when(geometry["type"] == "MultiPolygon", multi).when(geometry["type"] == "Polygon", F.array(single))
    return F.transform(parts, lambda rings: F.transform(rings, _to_points))


def geojson_features(pages: DataFrame, text: str, properties: StructType) -> DataFrame:
    """Features of pages that arrive as GeoJSON text in column ``text``, beside the pages' other columns.

    Adds ``readable`` (false for text that isn't complete JSON), ``crs`` (the name of the declared reference system, null
    if none is), and per feature ``place`` (from 0), the ``properties`` and ``geometry`` as parts, rings and points.
    Pages without features give one row without them, so that unreadable ones can be reported.
    """
    named = StructType([StructField("properties", StructType([StructField("name", StringType())]))])
    geometry = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])
    feature = StructType([StructField("properties", properties), StructField("geometry", geometry)])
    page = StructType([StructField("crs", named), StructField("features", ArrayType(feature)), StructField("_broken", StringType())])
    others = [c for c in pages.columns if c != text]
    parsed = pages.select(*others, F.from_json(text, page, {"columnNameOfCorruptRecord": "_broken"}).alias("_page"))
    rows = parsed.select(*others, (F.col("_page").isNotNull() & F.col("_page._broken").isNull()).alias("readable"), F.col("_page.crs.properties.name").alias("crs"), "_page.features")
    found = rows.select(*others, "readable", "crs", F.posexplode_outer(F.when(F.col("readable"), F.col("features"))).alias("place", "_feature"))
    return found.select(*others, "readable", "crs", "place", "_feature.properties.*", _shapes(F.col("_feature.geometry")).alias("geometry"))


def read_geojson(spark: SparkSession, path: str | Sequence[str], properties: StructType,
                 crs: int = 4326) -> DataFrame:
    """Features of GeoJSON files as rows: the ``properties`` columns plus geometry.

    Polygons and multipolygons both become ``parts -> rings -> points``;
    points keep ``x`` and ``y``. Coordinates are read as raw JSON text and
    parsed by geometry type, so files whose geometry type drifts between
    pages still load into one table. ``crs`` is recorded as a column.
    """
    geometry = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])
    feature = StructType([StructField("properties", properties), StructField("geometry", geometry)])
    collection = StructType([StructField("features", ArrayType(feature))])
    files = spark.read.option("multiLine", True).schema(collection).json(path if isinstance(path, str) else list(path))
    feats = files.select(F.explode("features").alias("f")).select("f.properties.*", "f.geometry")
    kind = F.col("geometry.type")
    point = F.from_json(F.col("geometry.coordinates"), "array<double>")
    names = [f.name for f in properties.fields]
    return feats.select(
        *names, kind.alias("geometry_type"), _shapes(F.col("geometry")).alias("geometry"),
        F.when(kind == "Point", F.struct(point[0].alias("x"), point[1].alias("y"))).cast(_POINT).alias("point"),
        F.lit(crs).alias("crs"))
