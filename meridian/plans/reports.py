"""Tables for readers: figures with the text that a report prints beside them.

Every figure stays in the table as a number, so that a reader can sort by it; its text stands in a column named
``<figure>_text``. Rows are counted and summed first and worded last, so texts are made for the report's rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dates import long_date_label, month_label
from meridian.functions.formatting import comma, dollar, percent, short_scale
from meridian.functions.numbers import safe_div
from meridian.operators.ranking import order_by_levels
from meridian.operators.reshape import recode, share_of_total, unpivot_split_names
from meridian.operators.windows import lag_change, running_sum
from meridian.plans.charts import clean_global
from meridian.plans.panel import MEASURES, area_panel
from meridian.sources.tables import read_table

#: Categories of the global list in the order of the report, with their headings.
HEADINGS = {
    "Films (English)": "Films in English", "Films (Non-English)": "Films in other languages",
    "TV (English)": "Series in English", "TV (Non-English)": "Series in other languages",
}
#: Measures that are amounts of money.
MONEY = ("household_income", "monthly_rent")


def monthly_digest(chart: DataFrame, headings: dict[str, str] = HEADINGS) -> DataFrame:
    """Viewing hours per month and category: their share of the month, growth and sum since January.

    A week counts for the month it starts in. Growth is against the category's previous month in the list, and null for
    its first. ``place`` orders the categories as in ``headings``; others have none and keep their name.
    """
    totals = chart.groupBy(F.trunc("week", "month").alias("month"), "category").agg(
        F.count_distinct("show_title").alias("titles"), F.max("week").alias("last_week"), F.sum("weekly_hours_viewed").alias("hours"))
    rows = share_of_total(totals.withColumn("year", F.year("month")), "hours", by=["month"])
    rows = lag_change(rows, "hours", ["category"], ["month"], growth_col="growth").withColumn(
        "year_to_date", running_sum("hours", ["category", "year"], ["month"]))
    return rows.select(
        "month", order_by_levels("category", list(headings)).alias("place"), recode("category", headings).alias("heading"),
        "titles", "hours", "share", "growth", "year_to_date",
        month_label("month").alias("month_text"), long_date_label("last_week").alias("last_week_text"),
        short_scale("hours").alias("hours_text"), percent("share").alias("share_text"), percent("growth").alias("growth_text"),
        short_scale("year_to_date").alias("year_to_date_text"))


def area_changes(panel: DataFrame) -> DataFrame:
    """How each measure of an area changed from the first to the last year that has it.

    One aggregation finds both ends of all measures; they become rows inside each task. Measures that an area never has
    are left out. With a single year, the change is 0.
    """
    ends = [
        of(what, F.when(F.col(m).isNotNull(), F.col("year"))).alias(f"{m}_{name}")
        for m in MEASURES
        for name, of, what in (("from_year", F.min_by, "year"), ("to_year", F.max_by, "year"), ("from_value", F.min_by, m), ("to_value", F.max_by, m))
    ]
    areas = panel.groupBy("geoid").agg(F.max_by("name", "year").alias("name"), *ends)
    rows = unpivot_split_names(areas, ["geoid", "name"], MEASURES, ["from_year", "to_year", "from_value", "to_value"], stem_col="measure")
    change = F.col("to_value") - F.col("from_value")
    amount = lambda c: F.when(F.col("measure").isin(*MONEY), dollar(c)).otherwise(comma(c))
    return rows.where(F.col("to_year").isNotNull()).select(
        "*", change.alias("change"), safe_div(change, "from_value").alias("growth")).select(
        "*", amount("from_value").alias("from_text"), amount("to_value").alias("to_text"), amount("change").alias("change_text"),
        percent("growth").alias("growth_text"))


def monthly_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_digest(clean_global(read_table(spark, folder, "global_weekly")))


def area_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_changes(area_panel(read_table(spark, folder, "area_estimates")))
