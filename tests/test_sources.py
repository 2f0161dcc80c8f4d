"""Round trips for the file sources: rows written in each format come back unchanged.

All inputs here are small invented rows built by the tests, including odd
ones (null tokens, padded text, malformed numbers, damaged archives).
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from meridian.sources.files import (
    damaged_files, normalize_names, read_delimited, read_fixed_width, read_geojson, read_tsv, read_workbooks, read_yearly,
    read_zipped_csv, rejects, snake_case,
)
from meridian.sources.tables import materialize_once, sink_csv


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


SCHEMA = StructType([StructField("title", StringType()), StructField("weeks", IntegerType()),
                     StructField("hours", DoubleType())])
TEXT_ROWS = [
    ("Alpha", "3", "10.5"),
    ("  Beta  ", "N/A", "2,5"),
    ("N/A", "2.7", ""),
    ("Gamma", "-4", "NA"),
    ("Delta", "x7", "1e3"),
]


def _write_text(path, rows, sep, header=("Title", "Weeks", "Hours")):
    lines = [sep.join(header)] + [sep.join(r) for r in rows]
    data = "\n".join(lines) + "\n"
    if path.endswith(".gz"):
        with gzip.open(path, "wt") as fh:
            fh.write(data)
    else:
        with open(path, "w") as fh:
            fh.write(data)


EXPECTED = [
    ("Alpha", 3, 10.5),
    ("Beta", None, None),
    (None, 2, None),
    ("Gamma", -4, None),
    ("Delta", None, 1000.0),
]


def _rows(df, cols=("title", "weeks", "hours")):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_snake_case_names():
    assert snake_case("Weekly Hours (Viewed)") == "weekly_hours_viewed"
    assert snake_case("areaFips") == "area_fips"
    assert snake_case("  ") == "column"


def test_normalize_names_dedupes(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int")
    assert normalize_names(df).columns == ["a_b", "a_b_2"]


def test_tsv_tokens_trim_and_lenient_types(spark, scratch):
    path = os.path.join(scratch, "chart.tsv")
    _write_text(path, TEXT_ROWS, "\t")
    df = read_tsv(spark, path, schema=SCHEMA)
    assert dict(df.dtypes) == {"title": "string", "weeks": "int", "hours": "double"}
    assert _rows(df) == sorted(EXPECTED, key=repr)


def test_gzip_csv_and_rejects(spark, scratch):
    path = os.path.join(scratch, "chart.csv.gz")
    _write_text(path, TEXT_ROWS, ";")
    text = read_delimited(spark, path, sep=";")
    assert _rows(read_delimited(spark, path, sep=";", schema=SCHEMA)) == sorted(EXPECTED, key=repr)
    bad = {r["title"]: list(r["failed_columns"]) for r in rejects(text, SCHEMA).collect()}
    assert bad == {"Beta": ["hours"], "Delta": ["weeks"]}


def test_tolerant_read_skips_damaged_file(spark, scratch):
    good = os.path.join(scratch, "a.csv.gz")
    _write_text(good, TEXT_ROWS[:2], ";")
    with open(os.path.join(scratch, "b.csv.gz"), "wb") as fh:
        fh.write(b"not gzip at all")  # made up for the test: a damaged archive
    df = read_delimited(spark, scratch, sep=";", schema=SCHEMA, tolerant=True)
    assert _rows(df) == sorted(EXPECTED[:2], key=repr)
    assert [os.path.basename(r["path"]) for r in damaged_files(spark, scratch).collect()] == ["b.csv.gz"]
    with pytest.raises(Exception, match="b.csv.gz"):
        read_delimited(spark, scratch, sep=";", schema=SCHEMA).collect()


def test_file_damaged_midway_is_named(spark, scratch):
    """Made up for the test: an archive cut in half gives its first rows, and is reported."""
    path = os.path.join(scratch, "long.csv.gz")
    _write_text(path, [(f"row {i * 7919 % 100_003}", str(i), "1") for i in range(60_000)], ";")
    with open(path, "rb") as fh:
        data = fh.read()
    with open(path, "wb") as fh:
        fh.write(data[: len(data) // 2])
    _write_text(os.path.join(scratch, "whole.csv.gz"), TEXT_ROWS, ";")
    _write_text(os.path.join(scratch, "plain.csv"), TEXT_ROWS, ";")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    assert 0 < read_delimited(spark, path, sep=";", tolerant=True).count() < 60_000
    found = {os.path.basename(r["path"]): r["length"] for r in damaged_files(spark, scratch).collect()}
    assert found == {"long.csv.gz": len(data) // 2}


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_zipped_csv_members(spark, scratch):
    header = "area_fips,year,annual_avg_emplvl\n"
    _zip(os.path.join(scratch, "2019.zip"), {
        "2019.annual.singlefile.csv": header + 'C1000,2019,"1,5"\nC2000,2019,7\n',
        "readme.txt": "not data\n",
    })
    _zip(os.path.join(scratch, "2021.zip"), {"2021.annual.singlefile.csv": header + "C1000,2021,9\n\n"})
    schema = StructType([StructField("area_fips", StringType()), StructField("year", IntegerType()),
                         StructField("annual_avg_emplvl", LongType())])
    df = read_zipped_csv(spark, scratch, r"singlefile\.csv$", schema=schema)
    got = sorted((r["area_fips"], r["year"], r["annual_avg_emplvl"], os.path.basename(r["path"])) for r in df.collect())
    assert got == [("C1000", 2019, None, "2019.zip"), ("C1000", 2021, 9, "2021.zip"), ("C2000", 2019, 7, "2019.zip")]
    with open(os.path.join(scratch, "broken.zip"), "wb") as fh:
        fh.write(b"PK garbage")  # made up for the test: a damaged archive
    with pytest.raises(Exception, match="not a zip file"):
        read_zipped_csv(spark, scratch, r"singlefile\.csv$", schema=schema).collect()


def test_fixed_width_lines(spark, scratch):
    banner = ["Title line", "Another banner", "1 also banner but skipped"]
    body = [
        f"{'1':<4}{'10180':<6}{'Abilene, TX':<37}{'123':>6}",
        "   continuation text without a key",
        f"{'2':<4}{'10420':<6}{'Akron, OH':<37}{'4567':>6}",
    ]
    path = os.path.join(scratch, "permits.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(banner + body) + "\n")
    schema = StructType([StructField("cbsa", LongType()), StructField("permits", IntegerType())])
    df = read_fixed_width(spark, path, {"cbsa": (5, 10), "name": (11, 47), "permits": (48, 53)}, skip=3,
                          keep=r"^[0-9]", schema=schema)
    got = sorted((r["cbsa"], r["name"], r["permits"], r["line_no"]) for r in df.collect())
    assert got == [(10180, "Abilene, TX", 123, 4), (10420, "Akron, OH", 4567, 6)]


def _xlsx(path, sheet_name, rows):
    """A minimal workbook: shared strings for text, numbers inline."""
    strings: list[str] = []

    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    xml_rows = []
    for r, cells in enumerate(rows, start=1):
        out = []
        for c, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{col(c)}{r}"
            if isinstance(v, str):
                strings.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="Notes" sheetId="1" r:id="rId2"/>'
                                       f'<sheet name="{sheet_name}" sheetId="2" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                                f'<is><t>ignore me</t></is></c></row></sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>{sst}</sst>')


def test_workbook_sheet_below_banner(spark, scratch):
    rows = [
        ["Community profiles, all districts"],
        ["ID", "Name", "Poverty (%)", "Unemployment"],
        [101, "District A", 18.5, 7],
        [102, "District B", "n/a", None],
        [103, " District C ", 9.25, 4.5],
    ]
    _xlsx(os.path.join(scratch, "profiles.xlsx"), "CHP_all_data", rows)
    schema = StructType([StructField("id", IntegerType()), StructField("poverty", DoubleType()),
                         StructField("unemployment", DoubleType())])
    df = read_workbooks(spark, scratch, sheet="CHP_all_data", skip=1, schema=schema)
    assert df.columns == ["path", "row_no", "id", "name", "poverty", "unemployment"]
    got = sorted((r["row_no"], r["id"], r["name"], r["poverty"], r["unemployment"]) for r in df.collect())
    assert got == [(3, 101, "District A", 18.5, 7.0), (4, 102, "District B", None, None),
                   (5, 103, "District C", 9.25, 4.5)]


def test_geojson_pages_with_drifting_geometry(spark, scratch):
    square = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    hole = [[0.2, 0.2], [0.4, 0.2], [0.4, 0.4], [0.2, 0.2]]
    page1 = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"coun_dist": 7, "shape_area": "12.5"},
         "geometry": {"type": "Polygon", "coordinates": [square[0], hole]}}]}
    page2 = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"coun_dist": 51, "shape_area": 3},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        {"type": "Feature", "properties": {"coun_dist": 99, "shape_area": None},
         "geometry": {"type": "Point", "coordinates": [-73.9, 40.7]}}]}
    for i, page in enumerate((page1, page2)):
        with open(os.path.join(scratch, f"page{i}.geojson"), "w") as fh:
            json.dump(page, fh, indent=1)
    props = StructType([StructField("coun_dist", IntegerType()), StructField("shape_area", StringType())])
    df = read_geojson(spark, os.path.join(scratch, "*.geojson"), props)
    got = {r["coun_dist"]: r for r in df.collect()}
    assert got[7]["geometry_type"] == "Polygon"
    assert [[(p["x"], p["y"]) for p in ring] for ring in got[7]["geometry"][0]] == [
        [tuple(map(float, v)) for v in square[0]], [tuple(map(float, v)) for v in hole]]
    assert len(got[51]["geometry"]) == 2 and got[51]["shape_area"] == "3"
    assert got[99]["geometry"] is None and (got[99]["point"]["x"], got[99]["point"]["y"]) == (-73.9, 40.7)
    assert {r["crs"] for r in got.values()} == {4326}


def test_yearly_folders_prune_partitions(spark, scratch):
    root = os.path.join(scratch, "estimates")
    rows = [(y, g, float(y - 2000 + g)) for y in (2018, 2019, 2020, 2021) for g in (1, 2)]
    spark.createDataFrame(rows, "year int, geoid int, value double").write.partitionBy("year").parquet(root)
    df = read_yearly(spark, root, [2019, 2021], value="value", value_name="population")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2020" not in plan.split("PartitionFilters")[1].split("]")[0]
    got = sorted((r["year"], r["geoid"], r["population"]) for r in df.collect())
    assert got == sorted((y, g, v) for y, g, v in rows if y in (2019, 2021))


def test_sink_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1, 2.5), ("b, c", None, None)], "title string, weeks int, hours double")
    path = sink_csv(df, os.path.join(scratch, "out"))
    assert any(n.endswith(".csv.gz") for n in os.listdir(path))
    back = read_delimited(spark, path, schema=SCHEMA)
    assert _rows(back) == sorted([("a", 1, 2.5), ("b, c", None, None)], key=repr)


def test_materialize_once_builds_then_reuses(spark, scratch):
    path = os.path.join(scratch, "panel")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "build int")

    assert materialize_once(build, path, spark).first()["build"] == 1
    assert materialize_once(build, path, spark).first()["build"] == 1
    assert materialize_once(build, path, spark, refresh=True).first()["build"] == 2
    assert len(calls) == 2
