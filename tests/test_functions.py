"""Column helpers on small built rows, odd values included (nulls, negatives, ties, bad text)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.functions.dates import decade_label, long_date_label, month_label, month_number, parse_iso_or_mdy, parse_mdy
from meridian.functions.formatting import comma, dollar, percent, short_scale
from meridian.functions.numbers import (
    inv_logit, lenient_double, lenient_int, normal_upper_tail, round_half_even, row_mean, safe_div, signif, whole_number,
)
from meridian.functions.special import lgamma, log_choose
from meridian.functions.text import after_last, clean_text, digits_only, is_token, regex_first, replace_first, title_case


def _one(spark, exprs, schema="v string", rows=(("x",),)):
    df = spark.createDataFrame(list(rows), schema)
    return df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


def test_numbers(spark):
    rows = [(2.5, "88,808", "2.7", "-2.7", "x7", 3.0, 0.0), (0.125, None, "", "12", "12", None, 4.0)]
    got = spark.createDataFrame(rows, "a double, t string, i string, j string, w string, n double, d double").select(
        round_half_even("a", 0).alias("r0"), round_half_even("a", 2).alias("r2"), lenient_double("t").alias("ld"),
        lenient_int("i").alias("li"), lenient_int("j").alias("lj"), whole_number("w").alias("wn"),
        safe_div("n", "d").alias("sd"), signif(F.lit(123456.0), 2).alias("sg"),
        row_mean("a", "n", "d").alias("rm")).collect()
    a, b = got
    assert (a.r0, a.r2, a.ld, a.li, a.lj, a.wn, a.sd, a.sg) == (2.0, 2.5, 88808.0, 2, -2, None, None, 120000.0)
    assert (b.r0, b.r2, b.ld, b.li, b.lj, b.wn, b.sd) == (0.0, 0.12, None, None, 12, 12, None)
    assert a.rm == pytest.approx((2.5 + 3.0 + 0.0) / 3) and b.rm == pytest.approx((0.125 + 4.0) / 2)


def test_special_functions(spark):
    (r,) = _one(spark, [lgamma(F.lit(10.0)), log_choose(F.lit(10), F.lit(3)), inv_logit(F.lit(0.0)),
                        normal_upper_tail(F.lit(1.959963984540054)), normal_upper_tail(F.lit(8.0))])
    assert r.c0 == pytest.approx(12.801827480081469, rel=1e-12)
    assert r.c1 == pytest.approx(4.787491742782046, rel=1e-12)
    assert r.c2 == 0.5
    assert r.c3 == pytest.approx(0.025, rel=1e-7)
    # Deep in the tail the relative error must stay small, not just the absolute one.
    assert r.c4 == pytest.approx(6.22096057427178e-16, rel=1e-5)


def test_text(spark):
    rows = [("  N/A  ", "Genus sp - red maple ", "C3562", "a-b-c"), (" Café  ", None, "US000", "abc")]
    got = spark.createDataFrame(rows, "a string, g string, k string, h string").select(
        clean_text("a").alias("ct"), is_token("a").alias("tok"), after_last("h", "-").alias("al"),
        digits_only("k").alias("dg"), regex_first("k", r"^C([0-9]+)$", 1).alias("rx"),
        replace_first("h", "-", "+").alias("rf"), title_case(F.trim(after_last("g", "-"))).alias("tc")).collect()
    a, b = got
    assert (a.ct, a.tok, a.al, a.dg, a.rx, a.rf, a.tc) == (None, True, "c", "3562", "3562", "a+b-c", "Red Maple")
    assert (b.ct, b.tok, b.al, b.dg, b.rx, b.rf, b.tc) == ("Café", False, "abc", "000", None, "abc", None)


def test_dates(spark):
    rows = [("02/07/2022", "2003-01-04T00:00:00", dt.date(2022, 2, 7), 1987, "Sep."),
            ("13/45/2022", "07/31/2019", None, 2020, "Sept"), (None, "bad", dt.date(1999, 12, 31), None, "xyz")]
    got = spark.createDataFrame(rows, "m string, iso string, d date, y int, mon string").select(
        parse_mdy("m").alias("pm"), parse_iso_or_mdy("iso").alias("pi"), long_date_label("d").alias("ll"),
        month_label("d").alias("ml"), decade_label("y").alias("dl"), month_number("mon").alias("mn")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2022, 2, 7), dt.date(2003, 1, 4), "February 07, 2022", "Feb 2022", "1980s", 9),
        (None, dt.date(2019, 7, 31), None, None, "2020s", 9),
        (None, None, "December 31, 1999", "Dec 1999", None, None),
    ]


def test_formats(spark):
    rows = [(1234567.0, -1234.5, 0.1234, 2_500_000.0), (None, 12.0, None, 950.0), (0.0, 0.0, 1.0, -3_400_000_000.0)]
    got = spark.createDataFrame(rows, "a double, b double, c double, d double").select(
        comma("a").alias("cm"), dollar("b").alias("dl"), percent("c").alias("pc"), short_scale("d").alias("ss")).collect()
    # Halves round to even, so -1234.5 shows as -$1,234.
    assert [tuple(r) for r in got] == [("1,234,567", "-$1,234", "12.3%", "2.5M"), (None, "$12", None, "950.0"),
                                       ("0", "$0", "100.0%", "-3.4B")]
