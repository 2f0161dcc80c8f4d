"""Area-by-year housing panel: survey measures, permits, burden and growth.

The survey estimates arrive long (one row per area, year and measure); the
panel puts the measures side by side with one aggregation. Per-area windows
all partition by ``geoid`` so one exchange serves the lags, rolling means and
slopes. The panel holds one row per area and year, bounded by the number of
statistical areas times years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import row_mean, safe_div
from meridian.operators.effects import two_way_effect
from meridian.operators.ranking import flag_extreme, keep_extreme, overall, overall_many, top_k
from meridian.operators.stats import rescale_min_max
from meridian.operators.windows import rolling_mean
from meridian.session import checkpointed, run_dir, stable_dir
from meridian.sources.tables import materialize_once, read_table, sink_csv

# Survey measures carried by the panel, in column order.
MEASURES = ("population", "households", "household_income", "monthly_rent")


def area_panel(estimates: DataFrame) -> DataFrame:
    """One row per area and year: smallest name and each measure (largest if rows differ)."""
    return estimates.groupBy("geoid", "year").agg(
        F.min("name").alias("name"),
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES],
    )


def permits_by_year(permits: DataFrame) -> DataFrame:
    """Permit count per area and year (largest if rows differ)."""
    return permits.groupBy(F.col("cbsa").alias("geoid"), "year").agg(
        F.max("new_housing_units_permitted").alias("permits"))


def panel_with_permits(estimates: DataFrame, permits: DataFrame) -> DataFrame:
    return area_panel(estimates).join(permits_by_year(permits), ["geoid", "year"], "left").select(
        "geoid", "year", "name", *MEASURES, "permits")


def name_changes(panel: DataFrame) -> DataFrame:
    """Areas whose name in their first year differs from the one in their last year."""
    per = panel.groupBy("geoid").agg(
        F.min("year").alias("first_year"), F.min_by("name", "year").alias("first_name"),
        F.max("year").alias("last_year"), F.max_by("name", "year").alias("last_name"))
    return per.where(~F.col("first_name").eqNullSafe(F.col("last_name")))


def period_leader(permits: DataFrame, estimates: DataFrame, start: int = 2010, end: int = 2019) -> DataFrame:
    """Area(s) with the most permits in ``start..end``, under their most common name."""
    totals = permits.distinct().where(F.col("year").between(start, end)).groupBy("cbsa").agg(
        F.coalesce(F.sum("new_housing_units_permitted"), F.lit(0)).cast("long").alias("total_permits"))
    leaders = keep_extreme(totals, "total_permits")
    names = estimates.groupBy("geoid", "name").count().groupBy(F.col("geoid").alias("cbsa")).agg(
        F.min(F.struct((-F.col("count")).alias("_n"), F.col("name").alias("name"))).alias("_m"))
    return leaders.join(names, "cbsa", "left").select("cbsa", F.col("_m.name").alias("name"), "total_permits")


def peak_year(permits: DataFrame, exclude=(2020,)) -> DataFrame:
    """Each area's peak permit year(s), ignoring ``exclude``."""
    rows = permits.distinct().where(
        F.col("new_housing_units_permitted").isNotNull() & ~F.col("year").isin(*exclude))
    return keep_extreme(rows, "new_housing_units_permitted", ["cbsa"]).select(
        "cbsa", "year", F.col("new_housing_units_permitted").alias("permits"))


def state_of(name) -> F.Column:
    """First state in an area name: after the last comma and space, up to a hyphen or space."""
    tail = F.substring_index(name, ", ", -1)
    return F.regexp_extract(tail, r"^([^- ]*)", 1)


def income_per_person(panel: DataFrame) -> DataFrame:
    """Income per person by state and year, pooled over areas first listed in the state."""
    rows = panel.where(F.col("household_income").isNotNull() & F.col("households").isNotNull()
                       & F.col("population").isNotNull())
    per = rows.groupBy(state_of(F.col("name")).alias("state"), "year").agg(
        safe_div(F.sum(F.col("household_income") * F.col("households")), F.sum("population")).alias("income_per_person"))
    return flag_extreme(per, "income_per_person", "top", ["year"]).select("state", "year", "income_per_person", "top")


def household_size(panel: DataFrame) -> DataFrame:
    """People per household, areas labelled metro or micro by name."""
    rows = panel.where(F.col("population").isNotNull() & F.col("households").isNotNull())
    kind = (F.when(F.col("name").contains("Metro Area"), "metro")
            .when(F.col("name").contains("Micro Area"), "micro").otherwise("other"))
    return rows.select("geoid", "year", "name", safe_div("population", "households").alias("household_size"),
                       kind.alias("kind"))


def burden_rows(panel: DataFrame) -> DataFrame:
    """Rent over income, indexed so the pooled (interpolated) median is 100."""
    rows = panel.where(F.col("household_income").isNotNull() & F.col("monthly_rent").isNotNull()
                       & (F.col("household_income") != 0))
    # Stored once: the median, the extremes and the final rows all read it.
    rows = checkpointed(rows.withColumn("burden", F.col("monthly_rent") / F.col("household_income")))
    median = overall(rows, F.median("burden"))
    return rows.withColumn("burden_index", safe_div(F.col("burden") * 100.0, median))


def burden_index(panel: DataFrame, swing: float = 70) -> DataFrame:
    """Burden index with the extreme rows and areas whose index range exceeds ``swing``."""
    rows = burden_rows(panel)
    hi, lo = overall_many(rows, F.max("burden_index"), F.min("burden_index"))
    spread = rows.groupBy("geoid").agg((F.max("burden_index") - F.min("burden_index")).alias("_range"))
    extreme = F.when(F.col("burden_index") == hi, "max").when(F.col("burden_index") == lo, "min")
    return rows.join(spread, "geoid").select(
        "geoid", "year", "burden", "burden_index", extreme.alias("extreme"),
        (F.col("_range") > swing).alias("volatile"))


def _slopes(rows: DataFrame, y: str, out: str) -> DataFrame:
    return rows.groupBy("geoid").agg(F.regr_slope(F.col(y), F.col("year").cast("double")).alias(out))


def burden_trend(panel: DataFrame, until: int = 2014, level: float = 130) -> DataFrame:
    """Slope class of the burden index for areas heavily burdened by ``until``."""
    rows = burden_rows(panel).select("geoid", "year", "burden_index")
    early = rows.where((F.col("year") <= until) & (F.col("burden_index") > level)).select("geoid").distinct()
    slopes = _slopes(rows, "burden_index", "slope")
    top = top_k(rows.where(F.col("year") <= until), 20, [F.col("burden_index").desc()]) \
        .select("geoid").distinct().withColumn("early_top", F.lit(True))
    trend = (F.when(F.col("slope") < -1, "falling_fast").when(F.col("slope") < 0, "falling")
             .when(F.col("slope").isNotNull(), "other"))
    return early.join(slopes, "geoid").join(top, "geoid", "left").select(
        "geoid", "slope", trend.alias("trend"), F.coalesce("early_top", F.lit(False)).alias("early_top"))


def growth_rows(estimates: DataFrame, permits: DataFrame, lag: int = 5, roll: int = 3,
                min_rows: int = 5) -> DataFrame:
    """Population growth over ``lag`` rows, permits per 1,000 and permits relative to growth.

    Areas need ``min_rows`` joined rows. The lag counts rows, not years, so
    across a missing year it spans one year more.
    """
    rows = area_panel(estimates).select("geoid", "year", "population").join(
        permits_by_year(permits), ["geoid", "year"], "inner")
    by = Window.partitionBy("geoid")
    w = by.orderBy("year")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(by)).where(F.col("_n") >= min_rows).drop("_n")
    prev = F.lag("population", lag).over(w)
    rows = rows.withColumn("growth", safe_div(F.col("population") - prev, prev))
    rows = rows.withColumn("per_1000", safe_div(F.col("permits"), F.col("population")) * 1000.0)
    rows = rows.withColumn("housing_growth",
                           safe_div(safe_div(F.col("permits"), F.col("population")) * 100.0, F.col("growth")))
    return rows.withColumn("roll", rolling_mean("housing_growth", ["geoid"], ["year"], roll)).select(
        "geoid", "year", "population", "permits", "growth", "per_1000", "housing_growth", "roll")


def composite_score(growth: DataFrame, weights=(0.35, 0.65)) -> DataFrame:
    """Both supply metrics rescaled to 0-100, weighted, and averaged over the non-null terms.

    The weighted terms are averaged rather than summed, so the score tops out
    at half the scale; that is the published definition.
    """
    scored = rescale_min_max(checkpointed(growth), "per_1000", "a")
    scored = rescale_min_max(scored, "roll", "b")
    scored = scored.withColumn("composite", row_mean(F.col("a") * weights[0], F.col("b") * weights[1]))
    return flag_extreme(scored, "composite", "top").select("geoid", "year", "a", "b", "composite", "top")


def growth_trends(growth: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per area: slope h of permits relative to growth, and 100 x the slope of 100 x growth."""
    rows = growth.where(F.col("growth").isNotNull() & F.col("housing_growth").isNotNull())
    x = F.col("year").cast("double")
    return rows.groupBy("geoid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("housing_growth", x).alias("h"),
        (F.regr_slope(F.col("growth") * 100.0, x) * 100.0).alias("p"),
    ).where(F.col("_n") >= min_rows).drop("_n")


def growth_classes(growth: DataFrame, k: int = 10) -> DataFrame:
    """Strong, moderate or low supply growth; the top ``k`` areas by h in the upper classes."""
    trends = growth_trends(growth)
    h, p = F.col("h"), F.col("p")
    cls = (F.when((h >= 10) & (p > 25), "strong").when((h >= 3) & (h < 10) & (p > 0), "moderate")
           .otherwise("low"))
    classed = trends.withColumn("class", cls)
    upper = top_k(classed.where(F.col("class") != "low"), k, [F.col("h").desc()], by=["class"]) \
        .select("geoid", F.lit(True).alias("top"))
    return classed.join(upper, "geoid", "left").select(
        "geoid", "h", "p", "class", F.coalesce("top", F.lit(False)).alias("top"))


def trend_screen(panel: DataFrame, growth: DataFrame) -> DataFrame:
    """Areas with a falling burden index, rising population and above-average housing slope."""
    burden = _slopes(burden_rows(panel), "burden_index", "burden_slope").where(F.col("burden_slope").isNotNull())
    trends = checkpointed(growth_trends(growth))
    mean_h = overall(trends, F.avg("h"))
    return burden.join(trends, "geoid").where(
        (F.col("burden_slope") < 0) & (F.col("p") > 0) & (F.col("h") > mean_h)).select(
        "geoid", "burden_slope", "h", "p")


def supply_effect(panel: DataFrame, permits: DataFrame) -> DataFrame:
    """Whether areas that permit more housing have a lower rent burden the year after.

    The burden index is set against permits per 1,000 people in the calendar year before, with an effect for each
    area and each year; errors are clustered by area.
    """
    before = panel.join(permits_by_year(permits), ["geoid", "year"]).select(
        "geoid", (F.col("year") + 1).alias("year"), (safe_div("permits", "population") * 1000).alias("supply"))
    rows = burden_rows(panel).select("geoid", "year", "burden_index").join(before, ["geoid", "year"]).dropna()
    return two_way_effect(rows, "geoid", "year", "supply", "burden_index").withColumnRenamed("units", "areas")


# --- jobs ----------------------------------------------------------------------


def _est(spark, folder):
    return read_table(spark, folder, "area_estimates")


def _permits(spark, folder):
    return read_table(spark, folder, "housing_permits")


def load_area_panel_job(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Build the panel once (partitioned by year), export it as gzip CSV, return it.

    The stored table lives at a place keyed by the input files and this
    module's source, so a later run reads it instead of rebuilding while both
    stay the same (unless ``refresh``); each run writes its export to a new folder.
    """
    inputs = [f"{folder.rstrip('/')}/{t}.parquet" for t in ("area_estimates", "housing_permits")]
    table = f"{stable_dir(spark, 'area_panel', inputs, __name__)}/table"
    panel = materialize_once(lambda: panel_with_permits(_est(spark, folder), _permits(spark, folder)),
                             table, spark, refresh=refresh, partition_by=["year"])
    cols = ["geoid", "year", "name", *MEASURES, "permits"]
    out = panel.select(*cols)
    sink_csv(out, f"{run_dir(spark, 'area_panel_export')}/csv")
    return out


def name_changes_job(spark, folder):
    return name_changes(area_panel(_est(spark, folder)))


def period_leader_job(spark, folder):
    return period_leader(_permits(spark, folder), _est(spark, folder))


def peak_year_job(spark, folder):
    return peak_year(_permits(spark, folder))


def income_per_person_job(spark, folder):
    return income_per_person(area_panel(_est(spark, folder)))


def household_size_job(spark, folder):
    return household_size(area_panel(_est(spark, folder)))


def burden_index_job(spark, folder):
    return burden_index(area_panel(_est(spark, folder)))


def burden_trend_job(spark, folder):
    return burden_trend(area_panel(_est(spark, folder)))


def supply_growth_job(spark, folder):
    return growth_rows(_est(spark, folder), _permits(spark, folder))


def composite_score_job(spark, folder):
    return composite_score(growth_rows(_est(spark, folder), _permits(spark, folder)))


def growth_classes_job(spark, folder):
    return growth_classes(growth_rows(_est(spark, folder), _permits(spark, folder)))


def trend_screen_job(spark, folder):
    return trend_screen(area_panel(_est(spark, folder)), growth_rows(_est(spark, folder), _permits(spark, folder)))


def supply_effect_job(spark, folder):
    return supply_effect(area_panel(_est(spark, folder)), _permits(spark, folder))
