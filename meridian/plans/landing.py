"""Deliveries as they land: plot boundaries, permit reports, weekly lists and survey extracts, turned into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meridian.operators.joins import natural_join
from meridian.operators.spatial import moved, planar_area, project_lcc, unproject_lcc
from meridian.plans.charts import clean_country
from meridian.plans.panel import MEASURES
from meridian.session import run_dir, stable_dir
from meridian.sources.files import clean_and_type, damaged_files, field_at, geojson_features, multiline_records, read_tsv, read_yearly, rejects
from meridian.sources.tables import export_once, read_table, write_table

#: The reference system in feet; pages without one give degrees.
FEET = r"EPSG:+2263$"
PLOT = StructType([StructField("area_id", StringType()), StructField("name", StringType())])
#: Heading lines of a permit report, and the columns that hold a record's area code and total.
REPORT_HEADING, AREA_CODE, TOTAL_UNITS = 11, (5, 10), (48, 53)
PERMITS = "cbsa bigint, new_housing_units_permitted int, year int"
#: Columns of a weekly list of the markets, which its files head with words.
MARKET_LIST = (
    "country_name string, country_iso2 string, week date, category string, weekly_rank int, show_title string,"
    " season_title string, cumulative_weeks_in_top_10 int")
EXTRACT = "geoid bigint, name string, value double, year int"


def boundary_features(pages: DataFrame) -> DataFrame:
    """All features of all pages, and one row without a plot for each page that has none."""
    return geojson_features(pages, "geojson", PLOT).withColumn("area_id", F.trim("area_id").try_cast("bigint"))


def plot_boundaries(features: DataFrame) -> DataFrame:
    """One row per plot: its boundary in degrees and its area in square feet.

    A plot delivered more than once counts as on its first page, and first there. It is chosen before any
    projection, so each boundary is projected once: to degrees from pages in feet, else to feet for its area.
    """
    plots = features.where(F.col("area_id").isNotNull()).groupBy("area_id").agg(
        F.min_by(F.struct("name", "geometry", F.coalesce(F.col("crs").rlike(FEET), F.lit(False)).alias("in_feet")), F.struct("page_id", "place")).alias("first"))
    plots = plots.select("area_id", "first.*")
    given = F.col("geometry")
    return plots.select(
        "area_id", "name",
        planar_area(F.when(F.col("in_feet"), given).otherwise(moved(given, project_lcc))).alias("shape_area"),
        F.when(F.col("in_feet"), moved(given, unproject_lcc)).otherwise(given).alias("geometry"))


def permits_of_reports(reports: DataFrame) -> DataFrame:
    """Permitted units per area and year from reports in fixed-width text, in the form of the later permit tables.

    A long name runs on over more lines, so the area code stands on a record's first line and the total on its
    last. A total that isn't a whole number is null. An area repeated in a year has its largest total.
    """
    records = reports.select("year", F.explode(multiline_records(F.col("report"), REPORT_HEADING)).alias("lines"))
    code = field_at(F.col("lines")[0], *AREA_CODE)
    total = field_at(F.element_at("lines", -1), *TOTAL_UNITS)
    rows = records.select(
        F.when(code.rlike("^[0-9]+$"), F.concat(code, F.lit("0")).try_cast("bigint")).alias("cbsa"), "year",
        F.when(total.rlike("^[0-9]+$"), total.try_cast("int")).alias("units"))
    return rows.where(F.col("cbsa").isNotNull()).groupBy("cbsa", "year").agg(F.max("units").alias("new_housing_units_permitted")) \
        .select("cbsa", "new_housing_units_permitted", F.col("year").cast("int"))


def import_market_lists(spark: SparkSession, files: str) -> DataFrame:
    """Load weekly lists of the markets from tab-separated files: one row per market, week, category and rank.

    What is lost on the way is stored beside the table: ``rejected_rows`` hold text that isn't of its column's type,
    and ``damaged_files`` names files that could be read in part only. A row with a market, week, category or rank
    that can't be read has no place in a list and is left out; other unreadable fields are null. Text that means
    "missing" is looked for in names and titles only, since NA is also a country's code.
    """
    base, columns = run_dir(spark, "market_lists"), StructType.fromDDL(MARKET_LIST)
    text = read_tsv(spark, files, tokens=(), tolerant=True)
    write_table(rejects(text, columns), f"{base}/rejected_rows")
    write_table(damaged_files(spark, files), f"{base}/damaged_files")
    rows = clean_and_type(text, columns, tokens=()).select(*columns.names)
    return write_table(clean_country(rows.dropna(subset=["country_name", "week", "category", "weekly_rank"])), f"{base}/table")


def panel_of_extracts(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Put survey extracts side by side: one row per area, name and year, with a column for each measure.

    ``root`` has a folder for each measure with one CSV folder per year; only ``years`` are read (all by default). Of
    repeated rows, the largest value counts. An area that one extract lacks has a null there. Each extract is reduced
    to its keys before they meet.
    """
    panel = None
    for measure in MEASURES:
        extract = read_yearly(spark, f"{root}/{measure}", years, "value", measure, "csv", EXTRACT)
        extract = extract.groupBy("geoid", "year", "name").agg(F.max(measure).alias(measure))
        panel = extract if panel is None else natural_join(panel, extract)
    return panel


def load_boundaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the plots, and beside them the ids of pages that can't be read; return the plots."""
    base = run_dir(spark, "boundaries")
    features = boundary_features(read_table(spark, folder, "boundary_pages"))
    write_table(features.where(~F.col("readable")).select("page_id").distinct(), f"{base}/unreadable_pages")
    return write_table(plot_boundaries(features), f"{base}/plots")


def load_permits_job(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Export the permits of all reports as CSV, unless the export of these reports exists, and read it."""
    reports = f"{folder.rstrip('/')}/permit_reports.parquet"
    where = f"{stable_dir(spark, 'permits', [reports], __name__, 'meridian.sources.files')}/csv"
    return export_once(lambda: permits_of_reports(read_table(spark, folder, "permit_reports")), where, spark, PERMITS, refresh)
