"""The effect of one measure on another over units and periods, with lasting differences taken out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import normal_upper_tail
from meridian.operators.ranking import overall_many
from meridian.session import checkpointed

# A measure counts as explained by unit and period effects when less than this share of its squares is left.
EXPLAINED = 1e-18


def two_way_effect(rows: DataFrame, unit: str, period: str, x: str, y: str) -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` with an effect per unit and per period, errors clustered by unit.

    ``rows`` holds one row per unit and period, without nulls. Returns one row: ``observations``, ``units``,
    ``estimate``, ``std_error``, ``z`` and ``p_value``. All four are null if the effects explain ``x`` fully;
    with under three units only the estimate is given.

    Unit effects are removed by taking each unit's means off. What is left of the period effects is a system with
    one unknown per period, summed up by Spark, so the driver's part grows with the number of periods alone.
    """
    spark = rows.sparkSession
    per_unit = Window.partitionBy("unit")
    centred = checkpointed(rows.select(F.col(unit).alias("unit"), F.col(period).alias("period"),
                                       F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).select(
        "unit", "period", F.col("x").alias("raw"), (F.col("x") - F.avg("x").over(per_unit)).alias("x"),
        (F.col("y") - F.avg("y").over(per_unit)).alias("y")))
    sums = centred.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")) \
        .orderBy("period").collect()
    # Two periods are tied to each other by every unit that has both.
    seen = centred.groupBy("unit").agg(F.collect_list("period").alias("periods"))
    ties = seen.select("periods", F.explode("periods").alias("a")).select("a", F.explode("periods").alias("b"), (1 / F.size("periods")).alias("tie")) \
        .groupBy("a", "b").agg(F.sum("tie").alias("tie")).collect()
    place = {r["period"]: i for i, r in enumerate(sums)}
    system = np.diag([float(r["n"]) for r in sums]) if sums else np.zeros((0, 0))
    for r in ties:
        system[place[r["a"]], place[r["b"]]] -= r["tie"]
    solved = np.linalg.pinv(system, rcond=1e-10, hermitian=True) @ np.array([[r["x"], r["y"]] for r in sums]).reshape(-1, 2)
    effects = spark.createDataFrame([(p, *map(float, solved[i])) for p, i in place.items()],
                                    f"period {centred.schema['period'].dataType.simpleString()}, px double, py double")
    left = centred.join(effects, "period").select(
        "unit", "raw", (F.col("x") - F.col("px") + F.avg("px").over(per_unit)).alias("x"),
        (F.col("y") - F.col("py") + F.avg("py").over(per_unit)).alias("y"))
    units = checkpointed(left.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("raw") ** 2).alias("raw"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")))
    xx, xy = overall_many(units, F.sum("xx"), F.sum("xy"))
    slope = F.try_divide(xy, xx)
    total = units.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("observations"), F.count(F.lit(1)).alias("units"), F.sum("raw").alias("raw"),
                      F.sum((F.col("xy") - slope * F.col("xx")) ** 2).alias("spread"))
    known = xx > EXPLAINED * F.col("raw")
    fit = total.select("observations", "units", F.when(known, slope).alias("estimate"),
                       F.when(known & (F.col("units") >= 3), F.sqrt("spread") / xx).alias("std_error"))
    fit = fit.withColumn("z", F.try_divide("estimate", "std_error"))
    return fit.withColumn("p_value", 2 * normal_upper_tail(F.abs("z")))
