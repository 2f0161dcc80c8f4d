"""Monthly payroll levels and their revisions.

Levels come from wide yearly tables (one row per series and year, months as
columns); first and third estimates of the monthly change come from HTML
pages with one table per year. Per-series windows partition by series id;
the resampling test and the smoothers work on (series, replicate) or
(series, grid point) keys, so their cost is rows x replicates or rows x grid
points, spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.dates import MONTHS, decade_label, month_number
from meridian.functions.distributions import t_quantile_udf, t_two_sided_udf
from meridian.functions.numbers import safe_div
from meridian.functions.text import digits_only
from meridian.operators.ranking import top_k
from meridian.sources.html import html_tables, table_rows
from meridian.sources.tables import read_table

# Years of the revision tables on each page.
FIRST_YEAR, LAST_YEAR = 1979, 2025
# Recession years (the rest are expansion years).
RECESSION_YEARS = (1980, 1981, 1982, 1990, 1991, 2008, 2009, 2020)
# Bootstrap replicates that one copy of a series' values serves.
BLOCK_REPLICATES = 100


def parse_levels(wide: DataFrame) -> DataFrame:
    """Wide yearly rows to one row per series and month with the level and a preliminary flag."""
    rows = wide.where(F.col("year").rlike(r"^[0-9]{4}$")).distinct()
    cells = F.array(*[F.struct(F.lit(i + 1).alias("m"), F.col(m).alias("text")) for i, m in enumerate(MONTHS)])
    long = rows.select("series_id", F.col("year").cast("int").alias("y"), F.inline(cells))
    return long.select(
        "series_id", F.make_date("y", "m", F.lit(1)).alias("date"),
        digits_only("text").cast("double").alias("level"),
        F.coalesce(F.col("text").contains("(P)"), F.lit(False)).alias("preliminary"))


def _estimate(c):
    no_note = F.regexp_replace(c, r"\(\d+\)\s*$", "")
    kept = F.regexp_replace(no_note, r"[^0-9-]", "")
    return kept.try_cast("double")


def extract_revisions(pages: DataFrame, first_row: int = 4, last_row: int = 15) -> DataFrame:
    """Per page and yearly table: month, first (column 3) and final (column 5) estimate, revision."""
    tables = html_tables(pages.select("series_id", "html")).where(
        F.col("table_id").rlike(r"^[0-9]{4}$")
        & F.col("table_id").cast("int").between(FIRST_YEAR, LAST_YEAR))
    rows = table_rows(tables).where(F.col("row_no").between(first_row, last_row))

    def cell(i):
        return F.try_element_at(F.col("cells"), F.lit(i))

    out = rows.select(
        "series_id",
        F.make_date(F.col("table_id").cast("int"), month_number(F.substring(cell(1), 1, 3)), F.lit(1)).alias("date"),
        _estimate(cell(3)).alias("original"), _estimate(cell(5)).alias("final"))
    return out.where(F.col("date").isNotNull()).withColumn("revision", F.col("final") - F.col("original"))


def revision_series(levels: DataFrame, revisions: DataFrame) -> DataFrame:
    """Levels full-joined with revisions; changes, direction and decade per series."""
    joined = levels.select("series_id", "date", "level").join(
        revisions.select("series_id", "date", "original", "final", "revision"), ["series_id", "date"], "full")
    w = Window.partitionBy("series_id").orderBy("date")
    rev = F.col("revision")
    direction = F.when(rev > 0, "Upward").when(rev < 0, "Downward").otherwise("No change")
    return joined.select(
        "series_id", "date", "level", "original", "final", "revision",
        (F.col("level") - F.lag("level").over(w)).alias("monthly_change"),
        (safe_div(F.col("level"), F.lag("level", 12).over(w)) - 1).alias("yoy"),
        F.abs(rev).alias("rev_abs"), direction.alias("rev_dir"),
        decade_label(F.year("date")).alias("decade"))


def summary(series: DataFrame) -> DataFrame:
    """Typical change, share of rises, extreme months, mean absolute and relative revision."""
    ch = F.col("monthly_change")
    changes = series.where(ch.isNotNull()).groupBy("series_id").agg(
        F.avg(ch).alias("mean_change"), F.median(ch).alias("median_change"),
        (100.0 * F.avg((ch > 0).cast("double"))).alias("pct_positive"),
        F.min_by("date", F.struct((-ch).alias("c"), F.col("date").alias("d"))).alias("max_month"),
        F.min_by("date", F.struct(ch.alias("c"), F.col("date").alias("d"))).alias("min_month"))
    rel = F.when(F.col("level") != 0, F.abs(F.col("revision") / F.col("level")) * 100.0)
    revs = series.groupBy("series_id").agg(F.avg(F.abs("revision")).alias("mean_abs_revision"),
                                           F.avg(rel).alias("mean_pct_revision"))
    return revs.join(changes, "series_id", "left").select(
        "series_id", "mean_change", "median_change", "pct_positive", "max_month", "min_month",
        "mean_abs_revision", "mean_pct_revision")


def revision_profile(series: DataFrame) -> DataFrame:
    """Mean relative revision by year; mean absolute revision by month and by decade and month."""
    rows = series.where(F.col("revision").isNotNull()).select(
        "series_id", F.year("date").alias("year"), F.month("date").alias("month"), "decade", "revision", "level")
    rel = F.when(F.col("level") != 0, 100.0 * F.col("revision") / F.col("level"))
    by_year = rows.groupBy("series_id", "year").agg(F.avg(rel).alias("value")).select(
        "series_id", F.lit("year").alias("grouping"), "year", F.lit(None).cast("string").alias("decade"),
        F.lit(None).cast("int").alias("month"), "value")
    by_month = rows.groupingSets([["series_id", "month"], ["series_id", "decade", "month"]],
                                 "series_id", "decade", "month").agg(
        F.avg(F.abs("revision")).alias("value"), F.grouping("decade").alias("_g"))
    by_month = by_month.select(
        "series_id", F.when(F.col("_g") == 1, "month").otherwise("decade_month").alias("grouping"),
        F.lit(None).cast("int").alias("year"), "decade", "month", "value")
    return by_year.unionByName(by_month)


def largest_revisions(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest revisions by size per series (ties at the cut kept), with sign."""
    rows = series.where(F.col("revision").isNotNull())
    return top_k(rows, k, [F.abs("revision").desc()], by=["series_id"]).select(
        "series_id", "date", "original", "final", "revision")


def bootstrap_draws(sizes: DataFrame, reps: int, seed: int) -> DataFrame:
    """``n`` drawn positions (``idx``, from 0) for each of ``reps`` replicates of every series in ``sizes``.

    Replicates are dealt over all tasks in blocks (``block``) before their draws are made; other columns are kept.
    """
    tasks = sizes.sparkSession.sparkContext.defaultParallelism
    blocks = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit((reps - 1) // BLOCK_REPLICATES))).alias("block")) \
        .repartition(tasks, "series_id", "block")
    first = F.col("block") * BLOCK_REPLICATES
    replicates = blocks.select("*", F.explode(F.sequence(first, F.least(first + BLOCK_REPLICATES, F.lit(reps)) - 1)).alias("rep"))
    draws = replicates.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"))
    h = F.xxhash64(F.lit(seed), F.col("series_id"), F.col("rep"), F.col("j"))
    return draws.withColumn("idx", F.pmod(h, F.col("n"))).drop("j")


def bootstrap_mean_test(series: DataFrame, reps: int = 10_000, seed: int = 20240101) -> DataFrame:
    """Two-sided bootstrap test that the mean revision is zero.

    Values are recentred on zero; each replicate draws n indices with
    replacement from a seeded hash of (series, replicate, draw). A series'
    values travel with its replicates as one array, in order of date, so the
    reps x n draws are looked up where they are made and never stored, moved
    or joined. A series without an id is not tested.
    """
    rows = series.where(F.col("revision").isNotNull())
    stats = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("revision").alias("obs_mean"), F.array_sort(F.collect_list(F.struct("date", "revision"))).alias("dated"))
    values = stats.select("series_id", "n", "obs_mean", F.transform("dated", lambda x: x["revision"] - F.col("obs_mean")).alias("values"))
    means = bootstrap_draws(values, reps, seed).groupBy("series_id", "n", "obs_mean", "block", "rep").agg(
        F.avg(F.get("values", F.col("idx").cast("int"))).alias("m"))
    tails = means.groupBy("series_id", "n", "obs_mean").agg(
        F.avg((F.col("m") >= F.col("obs_mean")).cast("double")).alias("_hi"),
        F.avg((F.col("m") <= F.col("obs_mean")).cast("double")).alias("_lo"))
    p_value = F.least(F.lit(1.0), 2.0 * F.least("_hi", "_lo"))
    return tails.select("series_id", "n", "obs_mean", F.when(F.col("series_id").isNotNull(), p_value).alias("p_value"))


def welch_test(series: DataFrame, recession_years=RECESSION_YEARS) -> DataFrame:
    """Welch two-sample t test of absolute revisions, expansion against recession years."""
    rows = series.where(F.col("revision").isNotNull())
    rec = F.year("date").isin(*recession_years)
    a = F.abs("revision")
    agg = rows.groupBy("series_id").agg(
        F.count_if(~rec).alias("nx"), F.avg(F.when(~rec, a)).alias("mx"), F.var_samp(F.when(~rec, a)).alias("vx"),
        F.count_if(rec).alias("ny"), F.avg(F.when(rec, a)).alias("my"), F.var_samp(F.when(rec, a)).alias("vy"))
    ok = (F.col("nx") >= 2) & (F.col("ny") >= 2)
    sx, sy = F.col("vx") / F.col("nx"), F.col("vy") / F.col("ny")
    se = F.sqrt(sx + sy)
    df = F.try_divide((sx + sy) ** 2, sx ** 2 / (F.col("nx") - 1) + sy ** 2 / (F.col("ny") - 1))
    tested = agg.select(
        "series_id", F.when(ok, F.col("mx")).alias("mean_expansion"), F.when(ok, F.col("my")).alias("mean_recession"),
        F.when(ok, F.try_divide(F.col("mx") - F.col("my"), se)).alias("t"), F.when(ok, df).alias("df"),
        F.when(ok, se).alias("_se"))
    crit = t_quantile_udf(F.lit(0.975), F.col("df"))
    diff = F.col("mean_expansion") - F.col("mean_recession")
    return tested.select(
        "series_id", "mean_expansion", "mean_recession", "t", "df",
        t_two_sided_udf(F.col("t"), F.col("df")).alias("p_value"),
        (diff - crit * F.col("_se")).alias("conf_low"), (diff + crit * F.col("_se")).alias("conf_high"))


def _time_x() -> F.Column:
    return F.year("date") + (F.month("date") - 1) / 12.0


def linear_fit(series: DataFrame, points: int = 80) -> DataFrame:
    """Least-squares line of revision on time, with a 95% band on an even grid."""
    rows = series.where(F.col("revision").isNotNull()).select("series_id", _time_x().alias("x"), F.col("revision").alias("y"))
    fit = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    b = F.try_divide(F.col("sxy"), F.col("sxx"))
    fit = fit.withColumn("b", b).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    sse = F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    fit = fit.withColumn("s", F.when(F.col("n") >= 3, F.sqrt(sse / (F.col("n") - 2)))) \
        .withColumn("crit", F.when(F.col("n") >= 3, t_quantile_udf(F.lit(0.975), (F.col("n") - 2).cast("double"))))
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / (points - 1)).otherwise(0.0)
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")) \
        .withColumn("gx", F.col("lo") + step * F.col("point"))
    yhat = F.col("a") + F.col("b") * F.col("gx")
    half = F.col("crit") * F.col("s") * F.sqrt(1.0 / F.col("n") + (F.col("gx") - F.col("mx")) ** 2 / F.col("sxx"))
    return grid.select("series_id", F.col("point").cast("int"), F.col("gx").alias("x"), yhat.alias("fit"),
                       (yhat - half).alias("lower"), (yhat + half).alias("upper"))


def loess(series: DataFrame, points: int = 80, span: float = 0.2) -> DataFrame:
    """Local quadratic fit with tricube weights on the nearest ``span`` of rows, at each grid point.

    Rows meet the grid of their own series only (an equi-join on series id),
    the radius is the q-th smallest distance found by a window per grid point,
    and the 3x3 weighted normal equations are solved in closed form.
    """
    rows = series.where(F.col("revision").isNotNull()).select("series_id", _time_x().alias("x"), F.col("revision").alias("y"))
    bounds = rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    grid = bounds.select("series_id", "n", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")) \
        .select("series_id", "n", F.col("point").cast("int"),
                (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (points - 1)).alias("x0"))
    pairs = grid.join(rows, "series_id").withColumn("dist", F.abs(F.col("x") - F.col("x0")))
    w = Window.partitionBy("series_id", "point").orderBy("dist")
    q = F.greatest(F.floor(F.col("n") * span), F.lit(1))
    ranked = pairs.withColumn("_r", F.row_number().over(w))
    radius = ranked.where(F.col("_r") == q).select("series_id", "point", F.col("dist").alias("d"))
    near = pairs.join(radius, ["series_id", "point"]).where(F.col("dist") <= F.col("d"))
    ratio = F.when(F.col("d") > 0, F.col("dist") / F.col("d")).otherwise(F.lit(0.0))
    wt = F.pow(1.0 - F.pow(ratio, 3), 3)
    u = F.col("x") - F.col("x0")
    y = F.col("y")
    sums = near.groupBy("series_id", "point", "x0").agg(
        *[F.sum(wt * F.pow(u, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(wt * F.pow(u, k) * y).alias(f"t{k}") for k in range(3)])
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return sums.select("series_id", "point", F.col("x0").alias("x"), F.try_divide(num, det).alias("fit"))


# --- SQL statements -----------------------------------------------------------


def revision_series_sql() -> str:
    """The monthly revision series as one SQL statement over the raw tables."""
    from meridian.plans import load_sql

    return load_sql("series_revisions").format(levels=load_sql("payroll_levels"),
                                               revisions=load_sql("revision_tables"))


def summary_sql() -> str:
    """The per-series summary as one SQL statement over the raw tables."""
    from meridian.plans import load_sql

    return load_sql("series_summary").format(series=revision_series_sql())


def largest_revisions_sql() -> str:
    """The largest revisions per series as one SQL statement over the raw tables."""
    from meridian.plans import load_sql

    return load_sql("largest_revisions").format(series=revision_series_sql())


def revision_profile_sql() -> str:
    """The revision profile per series as one SQL statement over the raw tables."""
    from meridian.plans import load_sql

    return load_sql("revision_profile").format(series=revision_series_sql())


def loess_sql() -> str:
    """The LOESS smooth per series as one SQL statement over the raw tables."""
    from meridian.plans import load_sql

    return load_sql("revision_loess").format(series=revision_series_sql())


# --- jobs -----------------------------------------------------------------------


def _levels(spark, folder):
    return parse_levels(read_table(spark, folder, "payroll_levels"))


def _revisions(spark, folder):
    return extract_revisions(read_table(spark, folder, "revision_pages"))


def _series(spark, folder):
    return revision_series(_levels(spark, folder), _revisions(spark, folder))


def parse_levels_job(spark, folder):
    return _levels(spark, folder)


def extract_revisions_job(spark, folder):
    return _revisions(spark, folder)


def revision_series_job(spark, folder):
    return _series(spark, folder)


def summary_job(spark, folder):
    return summary(_series(spark, folder))


def revision_profile_job(spark, folder):
    return revision_profile(_series(spark, folder))


def largest_revisions_job(spark, folder):
    return largest_revisions(_series(spark, folder))


def bootstrap_job(spark, folder):
    return bootstrap_mean_test(_series(spark, folder))


def welch_job(spark, folder):
    return welch_test(_series(spark, folder))


def linear_fit_job(spark, folder):
    return linear_fit(_series(spark, folder))


def loess_job(spark, folder):
    return loess(_series(spark, folder))
