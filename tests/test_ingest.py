"""Incremental page ingestion (restart, repeats, reruns) and tree validation against pandas."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from meridian.plans.inspections import site_grades
from meridian.streaming.ingest import ingest_files
from meridian.streaming.latest import keep_latest


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _odd_trees():
    from conftest import data_root

    return pd.read_parquet(os.path.join(data_root(), "odd", "tree_points.parquet"))


def _stored(spark, table):
    return sorted(tuple(r) for r in spark.read.parquet(table).select("tree_id", "page", "x", "y").collect())


def _expected(df):
    d = df.drop_duplicates("tree_id")
    return sorted(zip(d.tree_id, d.page, d.x.astype(object).where(d.x.notna(), None),
                      d.y.astype(object).where(d.y.notna(), None)))


def test_ingest_resumes_and_never_repeats(spark, scratch):
    trees = _odd_trees()
    source = os.path.join(scratch, "pages")
    os.makedirs(source)
    pages = sorted(trees.page.unique())
    first, later = pages[: max(1, len(pages) // 2)], pages[max(1, len(pages) // 2):]
    for p in first:
        trees[trees.page == p].to_parquet(os.path.join(source, f"page-{p}.parquet"), index=False)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    ingest_files(spark, source, table, ckpt, ["tree_id"])
    assert _stored(spark, table) == _expected(trees[trees.page.isin(first)])

    # A later delivery repeats some trees already stored and brings new pages.
    again = trees[trees.page.isin(first)].head(5)
    again.to_parquet(os.path.join(source, "repeat.parquet"), index=False)
    for p in later:
        trees[trees.page == p].to_parquet(os.path.join(source, f"page-{p}.parquet"), index=False)
    ingest_files(spark, source, table, ckpt, ["tree_id"])
    assert _stored(spark, table) == _expected(trees)

    # A rerun with no new files adds nothing.
    n = spark.read.parquet(table).count()
    ingest_files(spark, source, table, ckpt, ["tree_id"])
    assert spark.read.parquet(table).count() == n == trees.tree_id.nunique()


def test_area_panel_is_built_once_per_input(spark):
    import glob as _glob

    from conftest import data_root
    from meridian.plans import panel
    from meridian.session import stable_dir

    folder = os.path.join(data_root(), "odd")
    first = sorted(tuple(r) for r in panel.load_area_panel_job(spark, folder).collect())
    inputs = [os.path.join(folder, t + ".parquet") for t in ("area_estimates", "housing_permits")]
    table = os.path.join(stable_dir(spark, "area_panel", inputs, "meridian.plans.panel").replace("file:", ""), "table")
    versions = sorted(_glob.glob(os.path.join(table, "version=*")))
    again = sorted(tuple(r) for r in panel.load_area_panel_job(spark, folder).collect())
    assert again == first
    assert sorted(_glob.glob(os.path.join(table, "version=*"))) == versions
    refreshed = sorted(tuple(r) for r in panel.load_area_panel_job(spark, folder, refresh=True).collect())
    assert refreshed == first
    assert len(_glob.glob(os.path.join(table, "version=*"))) == len(versions) + 1


def test_current_grades_follow_new_files(spark, scratch):
    """Invented rows: a later file changes one site, repeats another, and brings a third; a rerun changes nothing."""
    source, table, checkpoint = (os.path.join(scratch, name) for name in ("rows", "table", "checkpoint"))
    schema = "camis long, inspection_date string, grade string"
    run = lambda: keep_latest(spark, source, site_grades, table, checkpoint)
    rows = lambda df: sorted((r.camis, r.grade, str(r.graded_on), str(r.last_inspection)) for r in df.collect())
    first = [(1, "02/01/2023", "A"), (1, "03/01/2022", "C"), (2, "01/01/1900", "A"), (2, "bad", "B")]
    spark.createDataFrame(first, schema).write.parquet(source)
    assert rows(run()) == [(1, "A", "2023-02-01", "2023-02-01"), (2, None, "None", "None")]
    later = [(1, "05/01/2023", "Z"), (1, "02/01/2023", "B"), (1, "02/01/2023", "A"), (3, "12/31/2014", "C")]
    spark.createDataFrame(later, schema).write.mode("append").parquet(source)
    expected = [(1, "B", "2023-02-01", "2023-05-01"), (2, None, "None", "None"), (3, "C", "2014-12-31", "2014-12-31")]
    assert rows(run()) == expected
    versions = sorted(os.listdir(table))
    assert rows(run()) == expected and sorted(os.listdir(table)) == versions
