"""Weekly top-10 charts: streaks, debuts, late risers, leaders and audiences.

Two inputs: the global list (one row per week, category and rank) and the
per-market lists (one row per market, week, category and rank). Both are
cleaned the same way first: titles trimmed, null tokens nulled, exact repeats
dropped. Per-market work partitions by (market, title), whose size is bounded
by the number of weeks, so it scales with the number of markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import round_half_even, safe_div
from meridian.operators.cleaning import clean_strings
from meridian.operators.ranking import flag_extreme, keep_extreme, overall, top_k
from meridian.operators.summaries import audit_nulls
from meridian.operators.joins import null_safe_join
from meridian.operators.windows import longest_true_run, step_runs
from meridian.session import checkpointed, run_dir
from meridian.sources.tables import read_table, write_table

TITLE_COLS = ("show_title", "season_title")


def chart_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows after trimming titles and nulling the null tokens in them."""
    return clean_strings(raw, trim=TITLE_COLS, token_cols=TITLE_COLS).distinct()


def _global(spark: SparkSession, folder: str) -> DataFrame:
    return chart_rows(read_table(spark, folder, "global_weekly"))


def _country(spark: SparkSession, folder: str) -> DataFrame:
    return chart_rows(read_table(spark, folder, "country_weekly"))


def _one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest show title wins (non-null first), then the other columns."""
    rest = [c for c in rows.columns if c not in keys and c != "show_title"]
    order = F.struct(F.col("show_title").isNull().alias("_null"), F.col("show_title").alias("_t"),
                     *[F.col(c).alias(f"_o_{c}") for c in rest], F.struct(*rows.columns).alias("_row"))
    return rows.groupBy(*keys).agg(F.min(order).alias("_m")).select("_m._row.*")


def clean_global(raw: DataFrame) -> DataFrame:
    """The global list, one row per week, category and rank, with whole-minute runtimes."""
    cleaned = clean_strings(raw, trim=TITLE_COLS).distinct()
    one = _one_per_key(cleaned, ["week", "category", "weekly_rank"])
    return one.select("week", "category", "weekly_rank", "show_title", "season_title", "weekly_hours_viewed",
                      "runtime", round_half_even(F.col("runtime") * 60).cast("long").alias("runtime_minutes"),
                      "weekly_views", "cumulative_weeks_in_top_10")


COUNTRY_TRIM = ("show_title", "season_title", "country_name")


def clean_country(raw: DataFrame) -> DataFrame:
    """The per-market lists, one row per market, week, category and rank."""
    cleaned = clean_strings(raw, trim=COUNTRY_TRIM, token_cols=COUNTRY_TRIM).distinct()
    one = _one_per_key(cleaned, ["country_name", "week", "category", "weekly_rank"])
    return one.select("country_name", "country_iso2", "week", "category", "weekly_rank", "show_title",
                      "season_title", "cumulative_weeks_in_top_10")


# --- per-market lists ------------------------------------------------------


def longest_run(chart: DataFrame, step_days: int = 7) -> DataFrame:
    """Longest unbroken weekly run of a title in a market; every tied leader.

    A run continues while the next row is exactly ``step_days`` later; any
    other gap, 0 included (two seasons in one week), starts a new run.
    """
    keys = ["country_name", "show_title"]
    runs = (
        step_runs(chart.select(*keys, "week"), keys, "week", step_days)
        .groupBy(*keys, "_run")
        .agg(F.min("week").alias("run_start"), F.max("week").alias("run_end"),
             F.count(F.lit(1)).alias("run_weeks"))
        .drop("_run")
    )
    return keep_extreme(runs, "run_weeks").select(*keys, "run_start", "run_end", "run_weeks")


def market_coverage(chart: DataFrame, min_weeks: int = 200) -> DataFrame:
    """Distinct weeks and last week per market, and whether it falls short."""
    per = checkpointed(chart.groupBy("country_name").agg(
        F.count_distinct("week").alias("weeks"), F.max("week").alias("last_week")))
    # One row per market: counting them reads the stored table, not the chart.
    markets = overall(per, F.count("country_name"))
    return per.select("country_name", "weeks", "last_week",
                      (F.col("weeks") < min_weeks).alias("short"),
                      markets.cast("long").alias("markets"))


def late_risers(chart: DataFrame) -> DataFrame:
    """Titles that debuted below first place in a market and later reached it."""
    keys = ["country_name", "category", "show_title"]
    per = chart.groupBy(*keys).agg(
        F.min(F.struct("week", "weekly_rank")).alias("_debut"),
        F.min(F.when(F.col("weekly_rank") == 1, F.col("week"))).alias("first_top_week"),
    ).select(*keys, F.col("_debut.week").alias("debut_week"),
             F.col("_debut.weekly_rank").alias("debut_rank"), "first_top_week")
    risers = per.where((F.col("debut_rank") > 1) & F.col("first_top_week").isNotNull())
    market = ["country_name", "category"]
    stats = risers.groupBy(*market).agg(F.count(F.lit(1)).alias("risers"),
                                        F.max("debut_week").alias("_latest"))
    return risers.join(stats, market).select(
        *keys, "debut_week", "debut_rank", "first_top_week", "risers",
        (F.col("debut_week") == F.col("_latest")).alias("latest"))


def debut_breadth(chart: DataFrame) -> DataFrame:
    """Markets listing a season in its first week anywhere; the widest seasons.

    A market lists the season in its debut week exactly when the market's own
    first week equals the overall first week, so three aggregations replace a
    join back to the rows.
    """
    season = ["show_title", "season_title"]
    per_market = chart.groupBy(*season, "country_name").agg(F.min("week").alias("_first"))
    per_week = per_market.groupBy(*season, "_first").agg(F.count(F.lit(1)).alias("_n"))
    per_season = per_week.groupBy(*season).agg(
        F.min("_first").alias("debut_week"), F.min_by("_n", "_first").alias("markets"))
    return flag_extreme(per_season, "markets", "widest").select(
        *season, "debut_week", F.col("markets").cast("long"), "widest")


def top_streak(chart: DataFrame, max_rank: int = 2) -> DataFrame:
    """Longest run of adjacent appearances at rank ``max_rank`` or better; weeks at 1."""
    keys = ["country_name", "show_title"]
    rows = chart.select(*keys, "week", "weekly_rank")
    streak = longest_true_run(rows, keys, ["week", "weekly_rank"],
                              F.col("weekly_rank") <= max_rank, "top_streak")
    tops = rows.groupBy(*keys).agg(F.count_if(F.col("weekly_rank") == 1).alias("weeks_at_top"))
    return null_safe_join(streak, tops, keys).select(*keys, "top_streak", F.col("weeks_at_top").cast("long"))


def fast_starts(chart: DataFrame, first_n: int = 2) -> DataFrame:
    """Per title, markets where it reached first place within its first ``first_n`` rows."""
    keys = ["country_name", "show_title"]
    w = Window.partitionBy(*keys).orderBy("week", "weekly_rank")
    start = chart.select(*keys, "week", "weekly_rank").withColumn("_pos", F.row_number().over(w)) \
        .where(F.col("_pos") <= first_n)
    hit = start.where(F.col("weekly_rank") == 1).select(*keys).distinct()
    return hit.groupBy("show_title").agg(F.count(F.lit(1)).alias("markets"))


def market_neighbours(chart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` markets whose weekly lists are most like a market's own, ties kept: where its titles may work next.

    A market gives a title as much weight as weeks in which it lists it. Two markets are as similar as the smaller of
    their weights, summed over all titles, are to the larger. Markets are countries, so a title has few of them, and
    pairs are summed map-side.
    """
    title = ["category", "show_title"]
    weights = checkpointed(chart.where(F.col("show_title").isNotNull()).select("country_name", *title, "week").distinct()
                           .groupBy("country_name", *title).agg(F.count(F.lit(1)).alias("weeks")))
    totals = weights.groupBy("country_name").agg(F.sum("weeks").alias("total"))
    other = weights.withColumnsRenamed({"country_name": "neighbour", "weeks": "other_weeks"})
    common = weights.join(other, title).where(F.col("country_name") < F.col("neighbour")).groupBy("country_name", "neighbour").agg(
        F.sum(F.least("weeks", "other_weeks")).alias("common"), F.count(F.lit(1)).alias("shared_titles"))
    pairs = common.join(totals, "country_name").join(totals.withColumnsRenamed({"country_name": "neighbour", "total": "other_total"}), "neighbour")
    similarity = safe_div("common", F.col("total") + F.col("other_total") - F.col("common"))
    sides = F.array(F.struct("country_name", "neighbour"), F.struct(F.col("neighbour").alias("country_name"), F.col("country_name").alias("neighbour")))
    both = pairs.select(F.explode(sides).alias("side"), similarity.alias("similarity"), "shared_titles").select("side.*", "similarity", "shared_titles")
    return top_k(both, k, [F.col("similarity").desc()], by=["country_name"], rank_col="rank").withColumn("rank", F.col("rank").cast("int"))


# --- global list -----------------------------------------------------------


def record_holders(chart: DataFrame) -> DataFrame:
    """Most cumulative weeks per category, and the longest film in minutes."""
    weeks = chart.groupBy("category", "show_title").agg(
        F.max("cumulative_weeks_in_top_10").cast("long").alias("value"))
    most = keep_extreme(weeks, "value", ["category"]).select(
        F.lit("most_weeks").alias("record"), "category", "show_title", "value")
    films = chart.where(F.col("category").startswith("Films") & F.col("runtime").isNotNull())
    minutes = films.groupBy("show_title").agg(
        F.max(round_half_even(F.col("runtime") * 60).cast("long")).alias("value"))
    longest = keep_extreme(minutes, "value").select(
        F.lit("longest_film").alias("record"), F.lit(None).cast("string").alias("category"),
        "show_title", "value")
    return most.unionByName(longest)


def category_leaders(chart: DataFrame) -> DataFrame:
    """Title(s) with the most total hours per category; seasons add up."""
    totals = chart.groupBy("category", "show_title").agg(
        F.sum("weekly_hours_viewed").alias("total_hours"))
    return keep_extreme(totals, "total_hours", ["category"])


def audience(chart: DataFrame) -> DataFrame:
    """Yearly hours and views per title; views estimated as hours / runtime when unpublished."""
    estimated = safe_div("weekly_hours_viewed", "runtime")
    views = F.coalesce(F.col("weekly_views").cast("double"), estimated)
    return chart.groupBy("show_title", F.year("week").alias("year")).agg(
        F.sum("weekly_hours_viewed").alias("total_hours"),
        F.coalesce(F.sum(views), F.lit(0.0)).alias("total_views"),
        F.count_if(F.col("weekly_views").isNull() & estimated.isNotNull()).alias("estimated_rows"),
    )


def title_scorecard(chart: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Hours, weeks, mean and best rank, weeks at the top; count of chart-toppers."""
    card = chart.groupBy("show_title").agg(
        F.sum("weekly_hours_viewed").alias("total_hours"),
        F.count_distinct("week").alias("weeks"),
        F.avg("weekly_rank").alias("mean_rank"),
        F.min("weekly_rank").alias("best_rank"),
        F.count_distinct(F.when(F.col("weekly_rank") == 1, F.col("week"))).alias("weeks_at_top"),
        F.sum("cumulative_weeks_in_top_10").alias("cumulative_sum"),
    ).where(F.col("weeks") >= min_weeks)
    card = checkpointed(card)
    toppers = overall(card, F.count_if(F.col("weeks_at_top") > 0))
    return card.withColumn("toppers", toppers.cast("long"))


# --- jobs over stored tables ------------------------------------------------


def longest_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_run(_country(spark, folder))


def market_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_coverage(_country(spark, folder))


def late_risers_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_risers(_country(spark, folder))


def debut_breadth_job(spark: SparkSession, folder: str) -> DataFrame:
    return debut_breadth(_country(spark, folder))


def top_streak_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_streak(_country(spark, folder))


def breakout(world: DataFrame, markets: DataFrame) -> DataFrame:
    """How titles of the global list spread: first market week against global debut, and how many markets were early.

    Markets are reduced to one row per title and market before they meet the global list.
    """
    kind = F.substring_index("category", " ", 1).alias("kind")
    debut = world.where(F.col("show_title").isNotNull()).groupBy(kind, "show_title").agg(F.min("week").alias("global_debut"))
    first = markets.where(F.col("show_title").isNotNull()).groupBy(kind, "show_title", "country_name").agg(F.min("week").alias("first"))
    spread = debut.join(first, ["kind", "show_title"], "left").groupBy("kind", "show_title", "global_debut").agg(
        F.min("first").alias("market_debut"), F.count("first").alias("markets"), F.count_if(F.col("first") < F.col("global_debut")).alias("early_markets"))
    return spread.select("kind", "show_title", "global_debut", "market_debut", F.date_diff("global_debut", "market_debut").alias("lead_days"), "markets", "early_markets")


def breakout_job(spark: SparkSession, folder: str) -> DataFrame:
    return breakout(_global(spark, folder), _country(spark, folder))


def market_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    columns = read_table(spark, folder, "country_weekly").select("country_name", "category", "show_title", "week")
    return market_neighbours(clean_strings(columns, trim=("country_name", "show_title"), token_cols=("show_title",)))


def fast_starts_job(spark: SparkSession, folder: str) -> DataFrame:
    return fast_starts(_country(spark, folder))


def record_holders_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_holders(_global(spark, folder))


def category_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_leaders(_global(spark, folder))


def audience_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience(_global(spark, folder))


def title_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_scorecard(_global(spark, folder))


def load_global_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store the global list; store null audits of the raw and of the stored list beside it."""
    raw = read_table(spark, folder, "global_weekly")
    base = run_dir(spark, "global_chart")
    clean = clean_global(raw)
    write_table(audit_nulls(raw), f"{base}/null_audit_before")
    stored = write_table(clean, f"{base}/table").select(*clean.columns)
    write_table(audit_nulls(stored), f"{base}/null_audit_after")
    return stored


def load_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store the per-market lists, partitioned by the year of the week."""
    clean = clean_country(read_table(spark, folder, "country_weekly"))
    base = run_dir(spark, "country_chart")
    stored = write_table(clean.withColumn("week_year", F.year("week")), f"{base}/table", ["week_year"])
    return stored.select(*clean.columns)
