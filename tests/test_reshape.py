"""Reshaping helpers on small built tables, with odd rows (nulls, ties, missing columns)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.operators.reshape import mode_per_key, nest, recode, share_of_total, unnest, unpivot_split_names, value_grid
from meridian.operators.ranking import order_by_levels, top_k


def test_recode_passes_unmatched_values(spark):
    df = spark.createDataFrame([("A",), ("Z",), (None,), ("P",)], "g string")
    got = [r[0] for r in df.select(recode("g", {"A": "Grade A", "P": "Pending"})).collect()]
    assert got == ["Grade A", "Z", None, "Pending"]


def test_mode_per_key_breaks_ties_to_smallest(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, "z"), (2, None), (2, None), (3, "c")]
    df = spark.createDataFrame(rows, "k int, name string")
    got = {r["k"]: r["name"] for r in mode_per_key(df, ["k"], "name").collect()}
    assert got == {1: "a", 2: None, 3: "c"}


def test_unpivot_split_names(spark):
    df = spark.createDataFrame([(0.1, 0.5, 0.0, 1.0, 0.2, 7)], "A_hat double, A_lwr double, B_hat double, "
                                                              "B_lwr double, C_hat double, x int")
    got = sorted(tuple(r) for r in unpivot_split_names(df, ["x"], ["A", "B", "C"], ["hat", "lwr"]).collect())
    assert got == [(7, "A", 0.1, 0.5), (7, "B", 0.0, 1.0), (7, "C", 0.2, None)]


def test_value_grid(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", None)], "g string, v double")
    got = {(r["g"], r["point"]): r["x"] for r in value_grid(df, "v", 3, ["g"]).collect()}
    assert got == {("a", 0): 1.0, ("a", 1): 2.0, ("a", 2): 3.0, ("b", 0): 5.0, ("b", 1): 5.0, ("b", 2): 5.0}


def test_nest_then_unnest_round_trip(spark):
    rows = [(1, 2010, 5.0), (1, 2009, None), (2, 2011, 1.0), (2, 2011, 1.0)]
    df = spark.createDataFrame(rows, "geoid int, year int, v double")
    nested = nest(df, ["geoid"], order=["year"])
    first = {r["geoid"]: [e["year"] for e in r["data"]] for r in nested.collect()}
    assert first == {1: [2009, 2010], 2: [2011, 2011]}
    back = sorted(tuple(r) for r in unnest(nested).select("geoid", "year", "v").collect())
    assert back == sorted(rows, key=lambda t: (t[0], t[1]))


def test_share_of_total(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 0), ("y", 0)], "g string, n int")
    assert sorted(r["share"] for r in share_of_total(df, "n").collect()) == [0.0, 0.0, 0.25, 0.75]
    grouped = {(r["g"], r["n"]): r["share"] for r in share_of_total(df, "n", by=["g"]).collect()}
    assert grouped[("x", 3)] == 0.75 and grouped[("y", 0)] is None


def test_top_k_keeps_ties_and_levels_order(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3)], "t string, v int")
    assert sorted(r["t"] for r in top_k(df, 1, [F.col("v").desc()]).collect()) == ["a", "b"]
    assert sorted(r["t"] for r in top_k(df, 1, [F.col("v").desc()], with_ties=False).collect()) in (["a"], ["b"])
    lv = df.select(order_by_levels("t", ["c", "a"]).alias("o")).collect()
    assert [r["o"] for r in lv] == [2, None, 1, None]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rows = [(i % 4, f"n{i % 3}") for i in range(40)]
    df = spark.createDataFrame(rows, "k int, name string").repartition(parts)
    got = sorted(tuple(r) for r in mode_per_key(df, ["k"], "name").collect())
    base = sorted(tuple(r) for r in mode_per_key(df.coalesce(1), ["k"], "name").collect())
    assert got == base


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_columns_against_pandas(spark, scale):
    import os

    import pandas as pd

    from conftest import data_root
    from meridian.operators.summaries import profile_columns

    path = os.path.join(data_root(), scale, "wage_records.parquet")
    raw = spark.read.parquet(path)
    got = {r["column_name"]: r for r in profile_columns(raw).collect()}
    pdf = pd.read_parquet(path)
    for pos, name in enumerate(pdf.columns, start=1):
        r = got[name]
        vals = pdf[name].dropna().unique()
        assert r["position"] == pos and r["rows"] == len(pdf)
        assert r["distinct_values"] == len(vals)
        smallest = sorted(vals)[:4]
        text = [str(v) if not isinstance(v, float) else repr(float(v)) for v in smallest]
        assert len(r["samples"]) == len(smallest)
        if pdf[name].dtype == object:
            assert list(r["samples"]) == text
        else:
            assert [float(v) for v in r["samples"]] == [float(v) for v in smallest]
