"""Join helpers on small built tables, with null keys and repeated keys."""

from __future__ import annotations

import random

from meridian.operators.cleaning import find_duplicates
from meridian.operators.joins import natural_join, null_safe_join, range_lookup


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(1, "a", 10), (None, "b", 20), (None, None, 30)], "k int, s string, v int")
    right = spark.createDataFrame([(1, "a", "x"), (None, "b", "y"), (None, None, "z"), (2, "c", "w")],
                                  "k int, s string, label string")
    got = sorted((r["v"], r["label"]) for r in null_safe_join(left, right, ["k", "s"]).collect())
    assert got == [(10, "x"), (20, "y"), (30, "z")]
    assert null_safe_join(left, right, ["k", "s"]).columns == ["k", "s", "v", "label"]


def test_natural_join_uses_shared_names(spark):
    a = spark.createDataFrame([(1, 2009, 5.0), (2, 2010, 6.0)], "geoid int, year int, rent double")
    b = spark.createDataFrame([(1, 2009, 7), (3, 2011, 8)], "geoid int, year int, permits int")
    got = sorted(tuple(r) for r in natural_join(a, b).collect())
    assert got == [(1, 2009, 5.0, 7), (2, 2010, 6.0, None), (3, 2011, None, 8)]


def test_range_lookup_closed_ranges(spark):
    ranges = spark.createDataFrame([("g1", 1, 10), ("g2", 11, 20)], "name string, lo int, hi int")
    df = spark.createDataFrame([(1,), (10,), (11,), (21,), (None,)], "z int")
    got = sorted(((r["z"], r["name"]) for r in range_lookup(df, "z", ranges).collect()),
                 key=lambda t: (t[0] is None, t[0]))
    assert got == [(1, "g1"), (10, "g1"), (11, "g2"), (21, None), (None, None)]


def test_range_lookup_many_overlapping_ranges(spark):
    """Ranges of all widths, points and crossed ones, against a plain loop; none is broadcast by force."""
    pick = random.Random(8)
    ranges = [(f"r{i}", x := pick.randint(-500, 500) / 4, x + pick.choice([0, 0.25, 3, 40, 700, -1])) for i in range(400)] + [("none", None, 5.0)]
    values = [(pick.randint(-600, 900) / 4,) for _ in range(200)] + [(None,), (2.0,), (2.0,)]
    found = range_lookup(spark.createDataFrame(values, "z double"), "z", spark.createDataFrame(ranges, "name string, lo double, hi double"))
    expected = [(v, n) for (v,) in values for n in ([r for r, lo, hi in ranges if None not in (v, lo) and lo <= v <= hi] or [None])]
    order = lambda t: (t[0] is None, t[0] or 0, t[1] or "")
    assert sorted(((r["z"], r["name"]) for r in found.collect()), key=order) == sorted(expected, key=order)
    none = range_lookup(spark.createDataFrame(values, "z double"), "z", spark.createDataFrame([], "name string, lo double, hi double"))
    assert none.count() == len(values)


def test_duplicates_keep_every_row_and_match_null_keys(spark):
    rows = [(1, "01/01/2022", "a"), (1, "01/01/2022", "b"), (1, "01/01/2022", "b"), (2, None, "c"), (2, None, "d"),
            (3, "02/02/2022", "e")]
    df = spark.createDataFrame(rows, "camis long, d string, v string")
    got = sorted((r["camis"], r["v"], r["dupe_count"]) for r in find_duplicates(df, ["camis", "d"]).collect())
    assert got == [(1, "a", 3), (1, "b", 3), (1, "b", 3), (2, "c", 2), (2, "d", 2)]
