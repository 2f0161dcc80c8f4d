"""Loading jobs on small hand-made tables: their rows, and the reports that they store beside the result."""

from __future__ import annotations

import datetime
import glob
import os

from meridian.plans import charts, wages
from meridian.session import shared_dir


def _stored(spark, job, report):
    """The newest report of that name that a job has stored."""
    base = shared_dir(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{base}/meridian/{job}/*/{report}"), key=os.path.getmtime))


def test_global_chart_counts_nulls_before_and_after(spark, tmp_path):
    week = datetime.date(2023, 1, 1)
    rows = [
        (week, "Films", 1, " Alpha ", "N/A", 10, 1.5, 7, 1),
        (week, "Films", 1, " Alpha ", "N/A", 10, 1.5, 7, 1),  # repeated as a whole
        (week, "Films", 2, "N/A", None, 20, None, None, 2),
        (week, "TV", 1, "Beta", "", 30, 0.975, 8, 3),
        (week, "TV", 1, "Aleph", "Season 2", 30, 0.975, 8, 3),  # same place: the smaller title stays
    ]
    schema = ("week date, category string, weekly_rank int, show_title string, season_title string,"
              " weekly_hours_viewed bigint, runtime double, weekly_views bigint, cumulative_weeks_in_top_10 int")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/global_weekly.parquet")
    got = charts.load_global_job(spark, str(tmp_path)).select(
        "category", "weekly_rank", "show_title", "season_title", "runtime_minutes").collect()
    assert sorted(map(tuple, got)) == [
        ("Films", 1, "Alpha", None, 90), ("Films", 2, None, None, None), ("TV", 1, "Aleph", "Season 2", 58)]
    before, after = ({r["column_name"]: (r["rows"], r["nulls"], r["tokens"]) for r in _stored(spark, "global_chart", f"null_audit_{x}").collect()}
                     for x in ("before", "after"))
    assert before["show_title"][0] == 5 and before["runtime"] == (5, 1, 0)
    assert after["show_title"] == (3, 1, 0) and after["season_title"] == (3, 2, 0) and after["runtime_minutes"] == (3, 1, 0)


def test_wage_records_report_years_without_cleaned_rows(spark, tmp_path):
    years = [y for y in wages.EXPECTED_YEARS if y not in (2012, 2023)]
    rows = [("C1000", str(52), 5, y, 4, 10.0) for y in years]
    rows += [
        ("C1000", "10", 5, 2012, 4, 10.0),  # all industries together: not a cleaned record
        ("36061", "52", 5, 2023, 4, 10.0),  # not a metropolitan area
        ("C1000", "52", 5, 2009, 0, 3.0),  # nobody employed: no average
        ("C1000", "31-33", 5, 2010, 1, 1.0),
        (None, None, None, None, None, None),
    ]
    schema = "area_fips string, industry_code string, own_code int, year int, annual_avg_emplvl bigint, total_annual_wages double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/wage_records.parquet")
    got = [tuple(r) for r in wages.clean_wage_records_job(spark, str(tmp_path)).collect()]
    full = [(y, "C1000", 52, 5, 4, 10.0, 2.5, 10000) for y in years]
    assert sorted(got, key=repr) == sorted([*full, (2009, "C1000", 52, 5, 0, 3.0, None, 10000)], key=repr)
    assert sorted(r["year"] for r in _stored(spark, "clean_wage_records", "missing_years").collect()) == [2012, 2023]
