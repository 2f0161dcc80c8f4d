"""Food-site inspections: cleaning by ZIP rule, grade shares, indices and models.

Raw rows are cited violations; an inspection is a (site, date) pair, and the
first stored row of a pair speaks for it. District-level tables are bounded
by the number of districts, so the model fits run on a small checkpointed
table while every step that touches inspections is a partial aggregate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import parse_mdy
from meridian.functions.numbers import inv_logit, normal_pdf, normal_upper_tail, row_mean, safe_div
from meridian.operators.cleaning import find_duplicates, first_per_key
from meridian.operators.dip import dip_test
from meridian.operators.models import Fit, fit_logit
from meridian.operators.ranking import overall
from meridian.operators.reshape import nest
from meridian.operators.stats import rescale_min_max, standardize
from meridian.plans import load_sql
from meridian.operators.summaries import audit_nulls
from meridian.session import checkpointed, keyed_dir, run_dir
from meridian.sources.tables import read_table, read_with_position, write_table
from meridian.streaming.latest import keep_latest

GRADES = ("A", "B", "C")
INDICATORS = ("poverty", "rent_burden", "unemployment")
# Predictor sets of the model grid, in order P1 to P6.
PREDICTOR_SETS = (
    ("z_poverty",),
    ("z_rent_burden",),
    ("z_unemployment",),
    ("z_poverty", "z_rent_burden"),
    ("z_poverty", "z_unemployment"),
    ("z_poverty", "z_rent_burden", "z_unemployment"),
)


def zip_districts(profiles: DataFrame) -> DataFrame:
    """ZIP code to district: the rule with the lowest priority number wins.

    The result is a dictionary bounded by the number of ZIP codes.
    """
    rules = profiles.where(F.col("zip_rule").isNotNull()).select(
        F.explode("zip_codes").alias("zipcode"), "zip_rule",
        F.struct(F.col("id").alias("district_id"), F.col("name").alias("district"), "borough",
                 *INDICATORS).alias("d"))
    return rules.groupBy("zipcode").agg(F.min_by("d", "zip_rule").alias("d")).select("zipcode", "d.*")


def clean_inspections(raw_positioned: DataFrame, profiles: DataFrame,
                      years: tuple[int, int] = (2021, 2025)) -> DataFrame:
    """One graded inspection per site and date, with its district attached.

    The first stored row of each (site, date) decides; filtering on grade and
    year comes after that choice, so a pair whose first row is ungraded drops.
    """
    first = first_per_key(raw_positioned.select("camis", "inspection_date", "grade", "score", "zipcode",
                                                "_file", "_row"),
                          ["camis", "inspection_date"], ["_file", "_row"])
    dated = first.withColumn("inspection_date", parse_mdy("inspection_date"))
    kept = dated.where(F.col("grade").isin(*GRADES)
                       & F.year("inspection_date").between(years[0], years[1]))
    lookup = zip_districts(profiles)
    return kept.join(lookup, "zipcode", "left").select(
        "camis", "inspection_date", "grade", "score", "zipcode", "district", "district_id", "borough",
        "poverty", "unemployment", "rent_burden")


def grade_shares(clean: DataFrame) -> DataFrame:
    """Per district: graded inspections, count and share per grade, mean score."""
    counts = [F.count_if(F.col("grade") == g).alias(f"count_{g.lower()}") for g in GRADES]
    per = clean.where(F.col("district_id").isNotNull()).groupBy("district_id").agg(
        F.first("district").alias("district"), F.count(F.lit(1)).alias("inspections"), *counts,
        F.avg("score").alias("mean_score"),
        *[F.first(c).alias(c) for c in INDICATORS])
    return per.select("district_id", "district", "inspections", *[f"count_{g.lower()}" for g in GRADES],
                      *[safe_div(f"count_{g.lower()}", "inspections").alias(f"share_{g.lower()}") for g in GRADES],
                      "mean_score", "poverty", "rent_burden", "unemployment")


def grade_transitions(clean: DataFrame) -> DataFrame:
    """How grades change from one inspection of a site to its next, per district of the earlier one.

    A site's history is one sorted array, bounded by its inspection dates, so neighbours pair up without a
    window. ``share`` is of all pairs that start from the same grade in the district.
    """
    visits = nest(clean.select("camis", "inspection_date", "grade", "district_id"), ["camis"], "visits", ["inspection_date"])
    step = F.transform(F.slice("visits", 2, F.size("visits") - 1), lambda later, i: F.struct(F.col("visits")[i].alias("earlier"), later.alias("later")))
    pairs = visits.where(F.size("visits") > 1).select(F.inline(step))
    counts = pairs.groupBy(F.col("earlier.district_id"), F.col("earlier.grade").alias("from_grade"), F.col("later.grade").alias("to_grade")).agg(
        F.count(F.lit(1)).alias("pairs"), F.median(F.date_diff("later.inspection_date", "earlier.inspection_date")).alias("median_days"))
    start = Window.partitionBy("district_id", "from_grade")
    return counts.select("district_id", "from_grade", "to_grade", "pairs", safe_div(F.col("pairs"), F.sum("pairs").over(start)).alias("share"), "median_days")


def site_grades(rows: DataFrame) -> DataFrame:
    """One row per site: its latest grade with the date of it, and the date of its latest inspection.

    Both are largest values, so neither the order of rows nor repeats matter. Of several grades on one date, the worst
    counts, which is the last letter.
    """
    date = parse_mdy("inspection_date")
    date = F.when(date != F.lit("1900-01-01").cast("date"), date)
    graded = F.when(date.isNotNull() & F.col("grade").isin(*GRADES), F.struct(date.alias("on"), "grade"))
    return rows.groupBy("camis").agg(F.max(graded).alias("_g"), F.max(date).alias("last_inspection")).select(
        "camis", F.col("_g.grade").alias("grade"), F.col("_g.on").alias("graded_on"), "last_inspection")


def violation_recurrence(raw: DataFrame) -> DataFrame:
    """How often a site cited for a violation is cited for it again at its next inspection, per violation code.

    All dated inspections count, graded or not. ``base_share`` is the share citing the code among inspections that
    follow an earlier one, to compare with. A site's history is one sorted array, bounded by its inspection dates.
    """
    dated = raw.select("camis", parse_mdy("inspection_date").alias("date"), "violation_code", (F.col("critical_flag") == "Critical").alias("critical"))
    dated = dated.where(F.col("date") != F.lit("1900-01-01").cast("date"))
    codes = dated.groupBy("camis", "date", "violation_code").agg(F.bool_or("critical").alias("critical"))
    cited = F.collect_list(F.when(F.col("violation_code").isNotNull(), F.struct("violation_code", "critical"))).alias("cited")
    visits = nest(codes.groupBy("camis", "date").agg(cited), ["camis"], "visits", ["date"])
    nothing = F.array().cast("array<string>")
    steps = visits.select(F.posexplode("visits").alias("place", "visit"), "visits").select(
        F.posexplode_outer("visit.cited").alias("_n", "_code"), (F.col("place") > 0).alias("later"), (F.col("place") + 1 < F.size("visits")).alias("followed"),
        F.coalesce(F.try_element_at("visits", F.col("place") + 2)["cited"]["violation_code"], nothing).alias("next"))
    code = F.col("_code.violation_code")
    counts = steps.groupBy(code.alias("violation_code")).agg(
        F.count(F.lit(1)).alias("citations"), F.avg(F.coalesce(F.col("_code.critical"), F.lit(False)).cast("double")).alias("critical_share"),
        F.count_if("followed").alias("followed"), F.count_if(F.array_contains("next", code)).alias("repeats"),
        F.count_if("later").alias("_later"), F.count_if(F.col("later") & (F.coalesce("_n", F.lit(0)) == 0)).alias("_inspections"))
    # One row per code: a short list.
    shares = counts.withColumn("_inspections", F.sum("_inspections").over(Window.partitionBy(F.lit(0)))).where(F.col("violation_code").isNotNull())
    return shares.select("violation_code", "citations", "critical_share", "followed", "repeats",
                         safe_div("repeats", "followed").alias("repeat_share"), safe_div("_later", "_inspections").alias("base_share"))


def model_districts(clean: DataFrame) -> DataFrame:
    """District rows with shares and the indicators standardised over these districts.

    The district table is stored first: the three standardisations each take
    whole-table statistics of it, and must not recompute the inspections.
    """
    df = checkpointed(grade_shares(clean))
    for c in INDICATORS:
        df = standardize(df, c, f"z_{c}")
    return df


def equal_weight_index(profiles: DataFrame) -> DataFrame:
    """Mean of the indicators' z-scores, scaled to 0-100; 50 if it is the same everywhere."""
    df = profiles.where(F.col("id") >= 100).select("id", "name", *INDICATORS)
    for c in INDICATORS:
        df = standardize(df, c, f"z_{c}")
    df = df.withColumn("raw", row_mean(*[f"z_{c}" for c in INDICATORS]))
    return rescale_min_max(df, "raw", "index").select("id", "name", "raw", "index")


# --- model grid -----------------------------------------------------------------


def model_design(districts: DataFrame) -> DataFrame:
    """Stack the design rows of all grade x predictor-set models."""
    parts = []
    for g in GRADES:
        for k, preds in enumerate(PREDICTOR_SETS, start=1):
            usable = districts.where(F.col("inspections") > 0)
            for p in preds:
                usable = usable.where(F.col(p).isNotNull())
            parts.append(usable.select(
                F.lit(f"{g}_P{k}").alias("model_id"), F.lit(g).alias("grade"), "district_id",
                F.col(f"count_{g.lower()}").alias("s"), F.col("inspections").alias("n"),
                F.array(F.lit(1.0), *[F.col(p) for p in preds]).alias("x")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _terms(model_id: str) -> list[str]:
    k = int(model_id.split("_P")[1])
    return ["intercept", *PREDICTOR_SETS[k - 1]]


MODELS = tuple(f"{g}_P{k}" for g in GRADES for k in range(1, len(PREDICTOR_SETS) + 1))


def fit_grid(clean: DataFrame, models=MODELS) -> tuple[DataFrame, dict[str, Fit]]:
    """The district table and a fit for each of ``models``; one without usable rows has no estimates."""
    districts = checkpointed(model_districts(clean))
    fits = fit_logit(model_design(districts).where(F.col("model_id").isin(*models)))
    return districts, {m: fits.get(m, Fit(m, len(_terms(m)))) for m in models}


def grid_coefficients(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for m in sorted(fits):
        f = fits[m]
        for i, t in enumerate(_terms(m)):
            if f.converged and f.beta is not None:
                rows.append((m, t, float(f.beta[i]), float(math.sqrt(f.cov[i, i])), True))
            else:
                rows.append((m, t, None, None, False))
    return spark.createDataFrame(rows, "model_id string, term string, estimate double, std_error double, converged boolean")


def grid_compare(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for m in sorted(fits):
        f = fits[m]
        ok = f.converged and f.beta is not None
        aic = -2 * f.loglik + 2 * f.k if ok else None
        r2 = (1 - f.deviance / f.null_deviance) if ok and f.null_deviance else None
        rows.append((m, m.split("_")[0], f.n_obs, aic, f.deviance if ok else None,
                     f.null_deviance if ok else None, r2))
    df = spark.createDataFrame(rows, "model_id string, grade string, n long, aic double, deviance double, "
                                     "null_deviance double, deviance_r2 double")
    from pyspark.sql import Window
    w = Window.partitionBy("grade").orderBy(F.col("aic").asc_nulls_last())
    return df.withColumn("rank_in_grade", F.rank().over(w).cast("int"))


def grid_wald(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for m in sorted(fits):
        f = fits[m]
        for i, t in enumerate(_terms(m)):
            if f.converged and f.beta is not None:
                est = float(f.beta[i])
                se_c = float(math.sqrt(f.cov[i, i]))
                v = f.cov_hc1[i, i]
                se_h = float(math.sqrt(v)) if v is not None and v == v and v >= 0 else None
                rows.append((m, t, est, se_c, se_h))
            else:
                rows.append((m, t, None, None, None))
    df = spark.createDataFrame(rows, "model_id string, term string, estimate double, se_classical double, se_hc1 double")
    z = safe_div("estimate", "se_hc1")
    return df.withColumn("z", z).withColumn("p_value", 2.0 * normal_upper_tail(F.abs(F.col("z"))))


def predict_band(spark: SparkSession, districts: DataFrame, fits, model_id: str = "A_P1",
                 points: int = 300, predictor: str = "z_poverty") -> DataFrame:
    """Fitted share along an even grid of one predictor, with a 95% band."""
    f = fits[model_id]
    used = districts.where(F.col(predictor).isNotNull() & (F.col("inspections") > 0))
    bounds = used.agg(F.min(predictor).alias("lo"), F.max(predictor).alias("hi"))
    grid = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi").select(
        F.col("point").cast("int"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (points - 1)).alias("x"))
    if not f.converged or f.beta is None:
        return grid.select("point", "x", *[F.lit(None).cast("double").alias(c) for c in ("fit", "lower", "upper")])
    b0, b1 = (float(v) for v in f.beta[:2])
    v00, v01, v11 = (float(f.cov[0, 0]), float(f.cov[0, 1]), float(f.cov[1, 1]))
    x = F.col("x")
    eta = b0 + b1 * x
    se = F.sqrt(v00 + 2 * v01 * x + v11 * x * x)
    return grid.select("point", "x", inv_logit(eta).alias("fit"), inv_logit(eta - 1.96 * se).alias("lower"),
                       inv_logit(eta + 1.96 * se).alias("upper"))


def supervised_index(spark: SparkSession, districts: DataFrame, fits, model_id: str = "A_P6") -> DataFrame:
    """Standardised indicators weighted by the fitted grade-A effects, scaled to 0-100."""
    f = fits[model_id]
    used = districts.where(F.col("inspections") > 0)
    for c in INDICATORS:
        used = used.where(F.col(f"z_{c}").isNotNull())
    if not f.converged or f.beta is None:
        weights = [None, None, None]
        raw = F.lit(None).cast("double")
    else:
        weights = [float(v) for v in f.beta[1:4]]
        raw = sum((F.col(f"z_{c}") * w for c, w in zip(INDICATORS, weights)), F.lit(0.0))
    df = used.select("district_id", raw.alias("raw"))
    return rescale_min_max(df, "raw", "index").select(
        "district_id", "raw", "index", F.array(*[F.lit(w).cast("double") for w in weights]).alias("weights"))


# --- composite indices ------------------------------------------------------------

INDICES = ("equal", "supervised")


def fit_indices(clean: DataFrame, profiles: DataFrame) -> tuple[DataFrame, dict[str, Fit]]:
    """Logit models of each grade's share on each composite index, with the districts and their standardised indices.

    A model whose successes and failures don't overlap along the index has no finite estimates and gets none.
    """
    spark = clean.sparkSession
    districts, fits = fit_grid(clean, ("A_P6",))
    scores = {"equal": equal_weight_index(profiles).withColumnRenamed("id", "district_id"),
              "supervised": supervised_index(spark, districts, fits)}
    for name, table in scores.items():
        scored = standardize(checkpointed(table.select("district_id", "raw")), "raw", name)
        districts = districts.join(scored.select("district_id", name), "district_id", "left")
    districts = checkpointed(districts)
    models = F.array(*[F.struct(F.lit(f"{i}_{g}").alias("model_id"), F.col(f"count_{g.lower()}").alias("s"),
                                F.col(i).alias("_x")) for i in INDICES for g in GRADES])
    design = districts.where(F.col("inspections") > 0).select(F.col("inspections").alias("n"), F.inline(models)) \
        .where(F.col("_x").isNotNull())
    hit, miss = F.when(F.col("s") > 0, F.col("_x")), F.when(F.col("s") < F.col("n"), F.col("_x"))
    sizes = {r["model_id"]: r for r in design.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        ((F.max(hit) > F.min(miss)) & (F.max(miss) > F.min(hit))).alias("finite")).collect()}
    usable = [m for m, r in sizes.items() if r["finite"]]
    found = fit_logit(design.where(F.col("model_id").isin(*usable)).select(
        "model_id", "s", "n", F.array(F.lit(1.0), F.col("_x")).alias("x")))
    names = [f"{i}_{g}" for i in INDICES for g in GRADES]
    return districts, {m: found.get(m, Fit(m, 2, n_obs=sizes[m]["rows"] if m in sizes else 0)) for m in names}


def index_models(spark: SparkSession, fits: dict[str, Fit]) -> DataFrame:
    """Coefficients, robust test and fit statistics per index and grade."""
    rows = []
    for m, f in fits.items():
        figures = [None] * 5
        if f.converged and f.beta is not None:
            v = f.cov_hc1[1, 1]
            r2 = 1 - f.deviance / f.null_deviance if f.null_deviance > 1e-9 else None
            figures = [float(f.beta[0]), float(f.beta[1]), math.sqrt(v) if v >= 0 else None, -2 * f.loglik + 2 * f.k, r2]
        rows.append((*m.split("_"), f.n_obs, *figures))
    df = spark.createDataFrame(rows, "index_name string, grade string, n long, intercept double, slope double, "
                                     "se_hc1 double, aic double, deviance_r2 double")
    z = safe_div("slope", "se_hc1")
    return df.select("index_name", "grade", "n", "intercept", "slope", "se_hc1", z.alias("z"),
                     (2.0 * normal_upper_tail(F.abs(z))).alias("p_value"), "aic", "deviance_r2")


def index_curves(spark: SparkSession, districts: DataFrame, fits: dict[str, Fit], points: int = 300) -> DataFrame:
    """Fitted share of each grade along each index, with a 95% band; none for an index that no district has."""
    curves = [predict_band(spark, districts, fits, f"{i}_{g}", points, i).where(F.col("x").isNotNull())
              .select(F.lit(i).alias("index_name"), F.lit(g).alias("grade"), "*") for i in INDICES for g in GRADES]
    return reduce(DataFrame.unionByName, curves)


def indicator_dip(profiles: DataFrame, reps: int = 2000, seed: int = 20250101) -> DataFrame:
    """Dip test of unimodality of each indicator over the districts; an indicator without values has n = 0."""
    districts = profiles.where(F.col("id") >= 100).select(*[F.col(c).cast("double") for c in INDICATORS])
    values = districts.unpivot([], list(INDICATORS), "indicator", "value")
    names = profiles.sparkSession.createDataFrame([(c,) for c in INDICATORS], "indicator string")
    return names.join(dip_test(values, ["indicator"], "value", reps=reps, seed=seed), "indicator", "left").select(
        "indicator", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "dip", "p_value")


# --- score distribution ---------------------------------------------------------


def score_counts(clean: DataFrame) -> DataFrame:
    """(grade, score, count) over non-null scores, stored once.

    Scores take few distinct values, so this table is small; every score
    statistic below reads it instead of the inspections, which are then
    cleaned and scanned once per query.
    """
    return checkpointed(clean.where(F.col("score").isNotNull())
                        .groupBy("grade", "score").agg(F.count(F.lit(1)).alias("_c")))


def score_histogram(clean: DataFrame, width: float = 2.0) -> DataFrame:
    """Counts in right-closed bins centred on multiples of ``width``, with the overall median."""
    counts = score_counts(clean)
    median = overall(counts, F.percentile("score", F.lit(0.5), F.col("_c")))
    bins = counts.groupBy(F.ceil(F.col("score") / width - 0.5).alias("_bin")).agg(F.sum("_c").alias("count"))
    return bins.select((F.col("_bin") * width).cast("double").alias("center"), F.col("count").cast("long"),
                       median.alias("median"))


def score_box(clean: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the last scores within 1.5 IQR, and the outlier count, per grade."""
    counts = score_counts(clean)
    c, s = F.col("_c"), F.col("score")
    q = counts.groupBy("grade").agg(
        F.sum(c).cast("long").alias("n"),
        F.percentile(s, F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]), c).alias("_q"))
    q = q.select("grade", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    # Both sides hold one row per grade or per distinct score, so the join stays small.
    whiskers = counts.join(q, "grade").groupBy("grade").agg(
        F.min(F.when(s >= lo_fence, s)).alias("whisker_low"), F.max(F.when(s <= hi_fence, s)).alias("whisker_high"))
    out = q.join(whiskers, "grade")
    outside = counts.join(out.select("grade", "whisker_low", "whisker_high"), "grade").groupBy("grade").agg(
        F.coalesce(F.sum(F.when((s < F.col("whisker_low")) | (s > F.col("whisker_high")), c)), F.lit(0))
        .cast("long").alias("outliers"))
    return out.join(outside, "grade").select("grade", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                                             "outliers")


def score_density(clean: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density per grade on an even grid of ``points``; null for a grade of equal scores.

    Scores are first reduced to (grade, value, count), so the grid meets the
    distinct values only; the cost is grid x distinct scores, not grid x rows.
    """
    values = score_counts(clean).select("grade", "score", F.col("_c").alias("c"))
    c = F.col("c")
    means = values.groupBy("grade").agg(F.sum(c).alias("n"), (F.sum(c * F.col("score")) / F.sum(c)).alias("_mean"))
    # Sample sd from the count table in two passes (mean first), which keeps it accurate.
    stats = values.join(means, "grade").groupBy("grade", "n").agg(
        F.sqrt(F.try_divide(F.sum(c * (F.col("score") - F.col("_mean")) ** 2), F.col("n") - 1)).alias("sd"),
        F.percentile("score", F.array(F.lit(0.25), F.lit(0.75)), c).alias("_q"),
        F.min("score").alias("lo"), F.max("score").alias("hi"),
    ).where(F.col("n") >= 2)
    spread = F.least(F.col("sd"), (F.col("_q")[1] - F.col("_q")[0]) / 1.34)
    spread = F.when(spread == 0, F.col("sd")).otherwise(spread)
    stats = stats.withColumn("bandwidth", 0.9 * spread * F.pow(F.col("n").cast("double"), -0.2))
    grid = stats.select("grade", "n", "bandwidth", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "lo", "hi").withColumn(
        "x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (points - 1))
    kern = normal_pdf(F.try_divide(F.col("x") - F.col("score"), F.col("bandwidth"))) * F.col("c")
    dens = grid.join(values, "grade").groupBy("grade", "point", "x", "bandwidth", "n").agg(F.sum(kern).alias("_k"))
    return dens.select("grade", F.col("point").cast("int"), "x",
                       safe_div(F.col("_k"), F.col("n") * F.col("bandwidth")).alias("density"), "bandwidth")


def score_dip(clean: DataFrame, reps: int = 2000, seed: int = 20250101) -> DataFrame:
    """Dip test of unimodality of scores per grade and per district, with simulated p-values.

    ``grouping`` says which split a row belongs to (``grade`` or
    ``district``) and ``group`` is the grade or the district's id as text,
    since names may repeat.
    """
    by_grade = clean.select(F.lit("grade").alias("grouping"), F.col("grade").alias("group"), "score")
    by_district = clean.where(F.col("district_id").isNotNull()).select(
        F.lit("district").alias("grouping"), F.col("district_id").cast("string").alias("group"), "score")
    return dip_test(by_grade.unionByName(by_district), ["grouping", "group"], "score", reps=reps, seed=seed)


# Measures compared pairwise, in order.
CORRELATION_MEASURES = ("share_a", "mean_score", "poverty", "rent_burden", "unemployment")


def measure_correlations(shares: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every pair of measures over districts where both exist."""
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{i}"),
                 F.try_divide(F.regr_sxy(ya, xb), F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb))).alias(f"r{i}")]
    wide = shares.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("left_measure"), F.lit(b).alias("right_measure"),
                              F.col(f"n{i}").cast("long").alias("n"),
                              F.when(F.col(f"n{i}") >= 2, F.col(f"r{i}")).alias("r"))
                     for i, (a, b) in enumerate(pairs)])
    return wide.select(F.inline(rows))


# --- SQL statements -----------------------------------------------------------


def clean_inspections_sql() -> str:
    """The clean inspections as one SQL statement over the raw tables (stored order = scan order)."""
    return load_sql("clean_inspections")


def grade_shares_sql() -> str:
    return load_sql("grade_shares").format(clean=clean_inspections_sql())


def grade_transitions_sql() -> str:
    return load_sql("grade_transitions").format(clean=clean_inspections_sql())


def score_histogram_sql() -> str:
    return load_sql("score_histogram").format(clean=clean_inspections_sql())


def score_box_sql() -> str:
    return load_sql("score_box").format(clean=clean_inspections_sql())


def score_density_sql() -> str:
    return load_sql("score_density").format(clean=clean_inspections_sql())


def correlations_sql() -> str:
    return load_sql("district_correlations").format(shares=grade_shares_sql())


# --- jobs -----------------------------------------------------------------------


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_inspections(read_with_position(spark, folder, "inspections"),
                             read_table(spark, folder, "district_profiles"))


def clean_inspections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store the inspections; return the stored table."""
    clean = _clean(spark, folder)
    return write_table(clean, f"{run_dir(spark, 'clean_inspections')}/table").select(*clean.columns)


def audit_nulls_job(spark, folder):
    return audit_nulls(read_table(spark, folder, "inspections"))


def duplicate_inspections_job(spark, folder):
    raw = read_table(spark, folder, "inspections")
    return find_duplicates(raw, ["camis", "inspection_date"]).select(
        "camis", "inspection_date", "violation_code", "grade", "score", "dupe_count")


def grade_shares_job(spark, folder):
    return grade_shares(_clean(spark, folder))


def grade_transitions_job(spark, folder):
    return grade_transitions(_clean(spark, folder))


def violation_recurrence_job(spark, folder):
    return violation_recurrence(read_table(spark, folder, "inspections"))


def current_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each site's current grade up to date from the inspection rows that have arrived since the last run."""
    base = keyed_dir(spark, "site_grades", folder.rstrip("/"))
    # A stream takes a single file only from a pattern; this one matches just the table, be it a file or a folder.
    return keep_latest(spark, f"{folder.rstrip('/')}/inspections.parque[t]", site_grades, f"{base}/table", f"{base}/checkpoint")


def equal_weight_index_job(spark, folder):
    return equal_weight_index(read_table(spark, folder, "district_profiles"))


def glm_grid_job(spark, folder):
    _, fits = fit_grid(_clean(spark, folder))
    return grid_coefficients(spark, fits)


def glm_compare_job(spark, folder):
    _, fits = fit_grid(_clean(spark, folder))
    return grid_compare(spark, fits)


def glm_wald_job(spark, folder):
    _, fits = fit_grid(_clean(spark, folder))
    return grid_wald(spark, fits)


def glm_predict_job(spark, folder):
    districts, fits = fit_grid(_clean(spark, folder), ("A_P1",))
    return predict_band(spark, districts, fits)


def supervised_index_job(spark, folder):
    districts, fits = fit_grid(_clean(spark, folder), ("A_P6",))
    return supervised_index(spark, districts, fits)


def index_models_job(spark, folder):
    _, fits = fit_indices(_clean(spark, folder), read_table(spark, folder, "district_profiles"))
    return index_models(spark, fits)


def index_curves_job(spark, folder):
    districts, fits = fit_indices(_clean(spark, folder), read_table(spark, folder, "district_profiles"))
    return index_curves(spark, districts, fits)


def indicator_dip_job(spark, folder):
    return indicator_dip(read_table(spark, folder, "district_profiles"))


def score_histogram_job(spark, folder):
    return score_histogram(_clean(spark, folder))


def score_box_job(spark, folder):
    return score_box(_clean(spark, folder))


def score_density_job(spark, folder):
    return score_density(_clean(spark, folder))


def score_dip_job(spark, folder):
    return score_dip(_clean(spark, folder))


def correlations_job(spark, folder):
    return measure_correlations(grade_shares(_clean(spark, folder)))
