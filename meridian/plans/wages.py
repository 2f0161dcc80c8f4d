"""Yearly wage records by area, owner and industry, and the industry hierarchy.

The raw records hold every hierarchy level and several owners per area; one
area can hold a tenth of all rows. Every aggregate here is a plain
``groupBy`` so partial aggregation collapses hot areas before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import safe_div, whole_number
from meridian.operators.ranking import keep_extreme
from meridian.operators.summaries import missing_values, profile_columns
from meridian.plans import load_sql
from meridian.session import run_dir, stable_dir
from meridian.sources.files import read_yearly
from meridian.sources.tables import materialize_once, newest_version, read_table, write_table

# Years with published annual averages: 2009 to 2023, 2020 not collected.
EXPECTED_YEARS = tuple(y for y in range(2009, 2024) if y != 2020)


def metro(raw: DataFrame) -> DataFrame:
    """Records of metropolitan areas (codes starting with C)."""
    return raw.where(F.col("area_fips").startswith("C"))


def plain_industry(raw: DataFrame) -> DataFrame:
    """Metropolitan records with plain numeric industry codes, the all-industries total dropped."""
    code = F.col("industry_code")
    num = whole_number(code)
    return metro(raw).where((F.length(code) <= 5) & ~code.contains("-") & num.isNotNull() & (num != 10))


def clean_wage_records(raw: DataFrame) -> DataFrame:
    """Typed metropolitan records with average wage and the survey area key."""
    return plain_industry(raw).select(
        "year",
        F.col("area_fips").alias("fips"),
        whole_number("industry_code").cast("int").alias("industry"),
        "own_code",
        F.col("annual_avg_emplvl").alias("employment"),
        F.col("total_annual_wages").alias("total_wages"),
        safe_div("total_annual_wages", "annual_avg_emplvl").alias("avg_wage"),
        F.concat(F.substring("area_fips", 2, 1 << 20), F.lit("0")).try_cast("long").alias("geoid"),
    )


def missing_years(raw: DataFrame, expected=EXPECTED_YEARS) -> DataFrame:
    """Expected years absent from each metropolitan area's records."""
    return missing_values(metro(raw).select("area_fips", "year"), ["area_fips"], "year", expected) \
        .select("area_fips", F.col("year").cast("int"))


def subtotals(raw: DataFrame) -> DataFrame:
    """Jobs and wages per area and two-digit sector, with area and grand totals."""
    rows = metro(raw).where((F.length("industry_code") == 2) & (F.col("industry_code") != "10"))
    agg = rows.rollup("area_fips", "industry_code").agg(
        F.sum("annual_avg_emplvl").alias("jobs"), F.sum("total_annual_wages").alias("wages"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "area_total").otherwise("grand_total")
    return agg.select(level.alias("level"), "area_fips", "industry_code", "jobs", "wages")


def sector_share(raw: DataFrame, sector: int = 52) -> DataFrame:
    """Share of an area's wages paid in one sector, per year and over all years."""
    rows = plain_industry(raw).withColumn("_ind", whole_number("industry_code"))
    agg = rows.groupingSets([["area_fips", "year"], ["area_fips"]], "area_fips", "year").agg(
        F.coalesce(F.sum(F.when(F.col("_ind") == sector, F.col("total_annual_wages"))), F.lit(0.0)).alias("sector_wages"),
        F.sum("total_annual_wages").alias("all_wages"))
    return agg.select("area_fips", "year", "sector_wages", "all_wages",
                      safe_div("sector_wages", "all_wages").alias("share"))


def sector_vs_total(raw: DataFrame, sector: int = 62) -> DataFrame:
    """Sector jobs against all jobs per area and year; ratio of the two peaks."""
    rows = plain_industry(raw).withColumn("_ind", whole_number("industry_code"))
    per = rows.groupBy("area_fips", "year").agg(
        F.coalesce(F.sum(F.when(F.col("_ind") == sector, F.col("annual_avg_emplvl"))), F.lit(0)).cast("long").alias("sector_jobs"),
        F.sum("annual_avg_emplvl").alias("total_jobs"))
    peaks = per.groupBy("area_fips").agg(safe_div(F.max("sector_jobs"), F.max("total_jobs")).alias("peak_ratio"))
    return per.join(peaks, "area_fips").select("area_fips", "year", "sector_jobs", "total_jobs", "peak_ratio")


def years_led(raw: DataFrame) -> DataFrame:
    """Per industry, the areas with the most jobs, and in which years they led."""
    rows = plain_industry(raw).withColumn("industry", whole_number("industry_code").cast("int"))
    jobs = rows.groupBy("industry", "year", "area_fips").agg(F.sum("annual_avg_emplvl").alias("jobs"))
    leaders = keep_extreme(jobs, "jobs", ["industry", "year"])
    return leaders.groupBy("industry", "area_fips").agg(
        F.count(F.lit(1)).alias("years_led"), F.array_sort(F.collect_list("year")).alias("years"))


# A two-digit sector or a range of them, such as 31-33.
SECTOR = "^[0-9]{2}(-[0-9]{2})?$"


def level_totals(raw: DataFrame) -> DataFrame:
    """Jobs and wages per area and year at each level of the industry hierarchy.

    A code of n digits is level n, and a range of sectors is level 2. Each record counts at its own level
    only, so no total holds a job twice. The all-industries total and its sub-codes (10, 101, ...) are no industries.
    """
    code = F.col("industry_code")
    rows = metro(raw).where((code.rlike("^[0-9]{2,5}$") | code.rlike(SECTOR)) & ~code.startswith("10"))
    level = F.when(code.contains("-"), 2).otherwise(F.length(code)).alias("level")
    return rows.groupBy("area_fips", "year", level).agg(F.sum("annual_avg_emplvl").alias("jobs"), F.sum("total_annual_wages").alias("wages"))


def sector_totals(raw: DataFrame) -> DataFrame:
    """Jobs and wages per area (by its survey key), year and sector, over all owners."""
    rows = raw.where(F.col("industry_code").rlike(SECTOR) & (F.col("industry_code") != "10") & F.col("area_fips").rlike("^C[0-9]+$"))
    geoid = F.concat(F.substring("area_fips", 2, 1 << 20), F.lit("0")).try_cast("long")
    return rows.groupBy(geoid.alias("geoid"), "year", F.col("industry_code").alias("sector")).agg(
        F.sum("annual_avg_emplvl").alias("jobs"), F.sum("total_annual_wages").alias("wages"))


def sector_rent_burden(totals: DataFrame, estimates: DataFrame) -> DataFrame:
    """What a typical rent takes of the average pay in each sector, and the sector's rank in its area and year."""
    rents = estimates.where(F.col("measure") == "monthly_rent").groupBy("geoid", "year").agg(F.max("value").alias("monthly_rent"))
    paid = totals.where("jobs > 0 AND wages > 0").join(rents.where("monthly_rent IS NOT NULL"), ["geoid", "year"])
    rows = paid.select("geoid", "year", "sector", "jobs", safe_div("wages", "jobs").alias("avg_wage"), "monthly_rent")
    rows = rows.withColumn("burden", safe_div("monthly_rent", "avg_wage"))
    return rows.withColumn("burden_rank", F.rank().over(Window.partitionBy("geoid", "year").orderBy(F.desc("burden"))))


def job_shift_share(totals: DataFrame, start: int = 2009, end: int = 2023) -> DataFrame:
    """Each area's job change per sector, split into overall growth, the sector's own trend and local performance.

    ``totals`` holds sector totals of the two years. The three parts add up to the change; those that need growth from
    nothing are null.
    """
    at = lambda year: F.coalesce(F.sum(F.when(F.col("year") == year, F.col("jobs"))), F.lit(0)).cast("long")
    local = totals.groupBy("geoid", "sector").agg(at(start).alias("jobs_start"), at(end).alias("jobs_end"))
    sectors = totals.groupBy("sector").agg(at(start).alias("_start"), at(end).alias("_end"))
    # One row per sector: about twenty.
    every = Window.partitionBy(F.lit(0))
    sectors = sectors.select("sector", safe_div("_end", "_start").alias("_own"), safe_div(F.sum("_end").over(every), F.sum("_start").over(every)).alias("_all"))
    return local.join(sectors, "sector").select(
        "geoid", "sector", "jobs_start", "jobs_end",
        (F.col("jobs_start") * (F.col("_all") - 1)).alias("overall"),
        (F.col("jobs_start") * (F.col("_own") - F.col("_all"))).alias("mix"),
        (F.col("jobs_end") - F.col("jobs_start") * F.col("_own")).alias("local"))


def flatten_titles(titles: DataFrame) -> DataFrame:
    """Five-digit industry codes with their 2-, 3- and 4-digit ancestors and clean titles.

    The title list is a bounded dictionary (about a thousand codes), so the
    three ancestor lookups are broadcast joins.
    """
    prefix = F.concat(F.lit(r"^NAICS\s*"), F.regexp_replace("code", r"([^0-9A-Za-z])", r"\\$1"), F.lit(r"\s*"))
    clean = titles.select("code", F.trim(F.regexp_replace("industry_title", prefix, "")).alias("title"))
    ranges = clean.where(F.col("code").rlike(r"^[0-9]{2}-[0-9]{2}$")).select(
        F.explode(F.sequence(F.substring("code", 1, 2).cast("int"), F.substring("code", 4, 2).cast("int"))).alias("_c"),
        "title",
    ).select(F.col("_c").cast("string").alias("code"), "title")
    expanded = clean.unionByName(ranges.join(clean, "code", "left_anti"))
    lookup = expanded.select(F.col("code").alias("_k"), F.col("title").alias("_t"))
    leaves = expanded.where(F.col("code").rlike(r"^[0-9]{5}$"))
    out = leaves.select(F.col("code").alias("c5"), F.col("title").alias("t5"))
    for n in (2, 3, 4):
        out = (out.join(lookup, F.substring("c5", 1, n) == F.col("_k"), "inner")
               .withColumnRenamed("_t", f"t{n}").drop("_k"))
    return out.select(
        F.substring("c5", 1, 2).cast("int").alias("level1_code"), F.col("t2").alias("level1_title"),
        F.substring("c5", 1, 3).cast("int").alias("level2_code"), F.col("t3").alias("level2_title"),
        F.substring("c5", 1, 4).cast("int").alias("level3_code"), F.col("t4").alias("level3_title"),
        F.col("c5").cast("int").alias("level4_code"), F.col("t5").alias("level4_title"),
    )


# --- SQL statements ---------------------------------------------------------------


def sector_rent_burden_sql() -> str:
    return load_sql("sector_rent_burden").format(sectors=load_sql("sector_totals").format())


def job_shift_share_sql() -> str:
    return load_sql("job_shift_share").format(sectors=load_sql("sector_totals").format())


# --- jobs ----------------------------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wage_records")


def clean_wage_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, store partitioned by year, and store the expected years without any cleaned record beside it."""
    raw = _raw(spark, folder)
    base = run_dir(spark, "clean_wage_records")
    cols = clean_wage_records(raw).columns
    stored = write_table(clean_wage_records(raw), f"{base}/records", ["year"])
    write_table(missing_values(stored, [], "year", EXPECTED_YEARS), f"{base}/missing_years")
    return stored.select(*cols)


def _sector_folder(spark: SparkSession, folder: str) -> str:
    """Where the sector totals of these wage records are stored by year; built once while records and code stay the same."""
    path = stable_dir(spark, "sector_totals", [f"{folder.rstrip('/')}/wage_records.parquet"], __name__)
    materialize_once(lambda: sector_totals(_raw(spark, folder)), path, spark, partition_by=["year"])
    return newest_version(spark, path)


def level_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return level_totals(_raw(spark, folder))


def sector_rent_burden_job(spark: SparkSession, folder: str) -> DataFrame:
    return sector_rent_burden(read_yearly(spark, _sector_folder(spark, folder)), read_table(spark, folder, "area_estimates"))


def job_shift_share_job(spark: SparkSession, folder: str, start: int = 2009, end: int = 2023) -> DataFrame:
    """Compare two years; of the stored sector totals, only their folders are read."""
    return job_shift_share(read_yearly(spark, _sector_folder(spark, folder), [start, end]), start, end)


def missing_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_years(_raw(spark, folder))


def subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    return subtotals(_raw(spark, folder))


def sector_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return sector_share(_raw(spark, folder))


def sector_vs_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return sector_vs_total(_raw(spark, folder))


def years_led_job(spark: SparkSession, folder: str) -> DataFrame:
    return years_led(_raw(spark, folder))


def profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(_raw(spark, folder))


def flatten_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_titles(read_table(spark, folder, "industry_titles"))
