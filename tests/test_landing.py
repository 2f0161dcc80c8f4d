"""Boundaries and permit reports from small deliveries made up for the tests."""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest
from meridian.plans import landing
from meridian.session import shared_dir

FEET = {"type": "name", "properties": {"name": "EPSG:2263"}}


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def page(features, crs=None):
    rows = [{"type": "Feature", "properties": {"area_id": i, "name": name}, "geometry": {"type": kind, "coordinates": c}} for i, name, kind, c in features]
    return json.dumps({"type": "FeatureCollection", **({"crs": crs} if crs else {}), "features": rows})


def line(code, name, total):
    return f"{'439':4}{code:<6} {name:<36}{total:>6} {1:>8}"


def test_permits_of_reports(spark, tmp_path):
    heading = "\n".join(f"{k} heading" for k in range(11))
    first = [
        line(1000, "Alpha", "109298"), line(1000, "Alpha", "12"), "100 1001   A very long name that runs", " " * 11 + "on over two lines, ZZ".ljust(36) + "   257        1",
        line(1002, "Gamma", "(NA)"), line(1003, "Delta", "(NA)"), line(1003, "Delta", "0"), "", "(NA) Not available.", "  12 more notes",
    ]
    reports = [(1, 1995, "\n".join([heading, *first])), (2, 1996, "\r\n".join([*heading.split("\n"), line(1000, "Alpha", "5"), "", "note"])), (3, 1997, heading), (4, 1998, "")]
    spark.createDataFrame(reports, "report_id long, year int, report string").write.parquet(f"{tmp_path}/permit_reports.parquet")
    expected = [(10000, 1995, 109298), (10000, 1996, 5), (10010, 1995, 257), (10020, 1995, None), (10030, 1995, 0)]
    rows = lambda df: sorted((r.cbsa, r.year, r.new_housing_units_permitted) for r in df.collect())
    made = landing.load_permits_job(spark, str(tmp_path))
    assert rows(made) == expected and made.columns == ["cbsa", "new_housing_units_permitted", "year"]
    again = landing.load_permits_job(spark, str(tmp_path))
    assert again.inputFiles() == made.inputFiles() and rows(again) == expected
    assert landing.load_permits_job(spark, str(tmp_path), refresh=True).inputFiles() != made.inputFiles()
    header = next(h for f in made.inputFiles() if (h := open(f.removeprefix("file://")).readline()))
    assert header == "cbsa,new_housing_units_permitted,year\n"


def test_market_lists_from_files(spark, tmp_path):
    """Made-up lists: a country whose code is NA, fields that can't be read, and a file that breaks off."""
    heading = "Country Name\tCountry ISO2\tWeek\tCategory\tWeekly Rank\tShow Title\tSeason Title\tCumulative Weeks In Top 10"
    rows = [
        "Namibia\tNA\t2023-01-01\tFilms\t1\t Alpha \tN/A\t1",
        "Namibia\tNA\t2023-01-01\tFilms\t1\t Alpha \tN/A\t1",
        'Peru\tPE\t2023-01-01\tTV\t2\t"A ""quoted""\ttitle"\tSeason 2\tmany',
        "Peru\tPE\tsoon\tTV\t3\tBeta\tSeason 1\t2",
    ]
    (tmp_path / "lists.tsv").write_text("\n".join([heading, *rows, ""]))
    packed = gzip.compress("\n".join([heading, *(f"Chile\tCL\t2023-01-01\tTV\t{k}\t{k * 7919}\t{k}\t1" for k in range(50_000))]).encode())
    (tmp_path / "cut.tsv.gz").write_bytes(packed[: len(packed) // 2])
    got = landing.import_market_lists(spark, str(tmp_path))
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in got.where("country_name != 'Chile'").collect()) == [
        ("Namibia", "NA", "Films", 1, "Alpha", None, 1), ("Peru", "PE", "TV", 2, 'A "quoted"\ttitle', "Season 2", None)]
    assert 0 < got.where("country_name = 'Chile'").count() < 50_000
    base = max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/meridian/market_lists/*"), key=os.path.getmtime)
    rejected = spark.read.parquet(f"{base}/rejected_rows").where("country_name = 'Peru'").collect()
    assert sorted((r.show_title, r.failed_columns) for r in rejected) == [
        ('A "quoted"\ttitle', ["cumulative_weeks_in_top_10"]), ("Beta", ["week"])]
    assert [os.path.basename(r.path) for r in spark.read.parquet(f"{base}/damaged_files").collect()] == ["cut.tsv.gz"]


def test_panel_of_extracts(spark, tmp_path):
    """Made-up extracts: an area that one lacks, a repeated row, and a choice of years that reads no other folder."""
    for measure in landing.MEASURES:
        for year in (2010, 2011):
            folder = tmp_path / measure / f"year={year}"
            folder.mkdir(parents=True)
            lines = ["geoid,name,value", f'1,"Alpha, AA",{year}.5', f'1,"Alpha, AA",{year}.5']
            (folder / "part.csv").write_text("\n".join(lines + ['2,"Beta, BB",7'] * (measure == "monthly_rent")))
    panel = landing.panel_of_extracts(spark, str(tmp_path))
    assert panel.columns == ["geoid", "year", "name", *landing.MEASURES]
    assert sorted(map(tuple, panel.collect()))[:2] == [(1, 2010, "Alpha, AA", *[2010.5] * 4), (1, 2011, "Alpha, AA", *[2011.5] * 4)]
    assert sorted(map(tuple, panel.where("geoid = 2").collect())) == [(2, y, "Beta, BB", None, None, None, 7.0) for y in (2010, 2011)]
    one = landing.panel_of_extracts(spark, str(tmp_path), [2011])
    assert {r.year for r in one.collect()} == {2011}
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
