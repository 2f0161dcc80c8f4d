"""Properties that must hold for any input: partitioning never changes a result, runs add up,
reshapes round-trip, and the dip respects its bounds. Inputs are small generated tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meridian.operators.cleaning import first_per_key
from meridian.operators.dip import dip_statistic
from meridian.operators.windows import longest_true_run, step_runs

SPARK_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.date(2021, 7, 4)

weekly_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)), min_size=1, max_size=40)


@SPARK_SETTINGS
@given(rows=weekly_rows, parts=st.integers(1, 6))
def test_weekly_runs_cover_every_row(spark, rows, parts):
    data = [(k, BASE + dt.timedelta(days=7 * w)) for k, w in rows]
    df = spark.createDataFrame(data, "k string, week date").repartition(parts)
    runs = step_runs(df, ["k"], "week").groupBy("k", "_run").agg(
        F.count(F.lit(1)).alias("n"), F.min("week").alias("lo"), F.max("week").alias("hi")).collect()
    assert sum(r["n"] for r in runs) == len(data)
    for r in runs:
        # A run spans whole steps; repeated weeks open runs of their own.
        assert (r["hi"] - r["lo"]).days <= 7 * (r["n"] - 1)
    distinct = {(k, w) for k, w in rows}
    assert len(runs) >= len({k for k, _ in distinct})


@SPARK_SETTINGS
@given(flags=st.lists(st.booleans(), min_size=1, max_size=30), parts=st.integers(1, 5))
def test_longest_true_run_matches_a_scan(spark, flags, parts):
    df = spark.createDataFrame([("g", i, f) for i, f in enumerate(flags)], "g string, i int, f boolean").repartition(parts)
    got = longest_true_run(df, ["g"], ["i"], F.col("f"), "best").first()["best"]
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    assert got == best


rows_with_position = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 2), st.integers(0, 50), st.integers(-5, 5)), min_size=1, max_size=40)


@SPARK_SETTINGS
@given(rows=rows_with_position, parts=st.integers(1, 6))
def test_first_stored_row_does_not_depend_on_partitioning(spark, rows, parts):
    # Positions are made unique per file, as stored row indexes are.
    seen, data = set(), []
    for k, f, r, v in rows:
        if (f, r) not in seen:
            seen.add((f, r))
            data.append((k, f"file{f}", r, v))
    df = spark.createDataFrame(data, "k int, _file string, _row int, v int").repartition(parts)
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["_file", "_row"]).collect()}
    pdf = pd.DataFrame(data, columns=["k", "_file", "_row", "v"]).sort_values(["_file", "_row"])
    assert got == pdf.groupby("k")["v"].first().to_dict()


@SPARK_SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 9), st.one_of(st.none(), st.floats(-1e6, 1e6))),
                       min_size=1, max_size=20, unique_by=lambda t: t[0]))
def test_unpivot_then_pivot_round_trips(spark, values):
    wide = {f"m{i}": None for i in range(3)}
    rows = []
    for key, v in values:
        row = dict(wide)
        row[f"m{key % 3}"] = v
        rows.append((key, row["m0"], row["m1"], row["m2"]))
    df = spark.createDataFrame(rows, "key int, m0 double, m1 double, m2 double")
    long = df.unpivot("key", ["m0", "m1", "m2"], "measure", "value")
    back = long.groupBy("key").pivot("measure", ["m0", "m1", "m2"]).agg(F.max("value"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda t: t[0])


@settings(max_examples=60, deadline=None)
@given(x=st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=60))
def test_dip_bounds_and_reflection(x):
    d = dip_statistic(x)
    n = len(x)
    # The floor 1/(2n) exceeds 1/4 only for a single point.
    assert 1 / (2 * n) - 1e-12 <= d <= max(0.25, 1 / (2 * n)) + 1e-12
    assert abs(dip_statistic([-v for v in x]) - d) < 1e-12
