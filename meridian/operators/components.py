"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import run_dir
from meridian.sources.tables import write_table


def _merged(edges: DataFrame, turn: int) -> DataFrame:
    """Each node with the first of all nodes at most two links away, in an order that is random anew each turn."""
    rank = lambda node: F.xxhash64(node, F.lit(turn))
    first = lambda column: F.min_by(column, rank(column))
    near = edges.groupBy(F.col("a").alias("middle")).agg(first("b").alias("near"))
    near = near.select("middle", F.when(rank("near") < rank("middle"), F.col("near")).otherwise(F.col("middle")).alias("near"))
    return edges.join(near, edges["b"] == near["middle"]).groupBy(F.col("a").alias("node")).agg(first("near").alias("into"))


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach, as (node, component).

    Each turn merges every node into one at most two links away and keeps only the links between what is left. Of a
    long chain that leaves about a third of the nodes, of crowded links far fewer, so turns are few and all of them
    together cost little more than the first. Turns are stored, so a lost executor costs one.
    """
    spark = links.sparkSession
    # Both directions come from one pass, since finding the links may be costly.
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    edges = write_table(both.distinct(), run_dir(spark, "links"))
    turns = []
    while not turns or not edges.isEmpty():
        merged = write_table(_merged(edges, len(turns)), run_dir(spark, "merged"))
        turns.append(merged)
        ends = [merged.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in ("a", "b")]
        left = edges.join(ends[0], "a").join(ends[1], "b").where("a_into != b_into")
        edges = write_table(left.select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct(), run_dir(spark, "links"))
    labels = turns.pop()
    while turns:
        further = labels.select(F.col("node").alias("into"), F.col("into").alias("last"))
        labels = turns.pop().join(further, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    labels = write_table(labels, run_dir(spark, "labels"))
    least = labels.groupBy("into").agg(F.min("node").alias("component"))
    return write_table(labels.join(least, "into").select("node", "component"), run_dir(spark, "labels"))
