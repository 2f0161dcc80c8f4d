"""The column profile on a small table with odd rows, and its plan."""

from __future__ import annotations

import datetime

from meridian.operators.summaries import profile_columns

SCHEMA = "n int, `a b` string, x double, d date, rows boolean"


def test_profile(spark):
    day = datetime.date(2020, 1, 5)
    rows = [(10, "b", 2.5, day, None), (9, "", None, day, None), (None, "10", -1.0, None, None), (9, "9", 2.5, day, None), (100, "a", 0.0, day, None), (2, None, 7.0, day, None), (-3, "c", 1e20, day, None)]
    found = [tuple(r) for r in profile_columns(spark.createDataFrame(rows, SCHEMA).repartition(3)).orderBy("position").collect()]
    assert found == [
        (1, "n", "int", ["-3", "2", "9", "10"], 5, 7),
        (2, "a b", "string", ["", "10", "9", "a"], 6, 7),
        (3, "x", "double", ["-1.0", "0.0", "2.5", "7.0"], 5, 7),
        (4, "d", "date", ["2020-01-05"], 1, 7),
        (5, "rows", "boolean", [], 0, 7),
    ]
    empty = profile_columns(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r.samples, r.distinct_values, r.rows) for r in empty] == [([], 0, 0)] * 5


def test_profile_scans_once(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 7 AS k").write.parquet(f"{tmp_path}/t")
    found = profile_columns(spark.read.parquet(f"{tmp_path}/t"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
