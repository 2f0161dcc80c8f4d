"""From raw documents to packed training sequences, in stages that are each stored.

Every stage works on the documents that the one before kept. A job that stops goes on after its last stored stage if it
is started again with the same ``work`` folder.
The first stage gives each row a key of its own, by which later ones decide, since ids may be null or repeated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.benchmark_leaks import find_leaks
from meridian.llm.line_dedup import dedup_lines
from meridian.llm.near_duplicates import near_duplicates
from meridian.llm.packing import pack_documents
from meridian.llm.quality import keep_good
from meridian.session import run_dir
from meridian.sources.tables import materialize_once, read_table, write_table


ROW_KEY = "_row_key"
#: Words of a benchmark item that a document must hold to be dropped.
LEAKED_WORDS = 8


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for each row, which they have already after the first stage."""
    if ROW_KEY in docs.columns:
        return docs
    return write_table(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), run_dir(spark, "keyed-documents"))


def _by_key(docs: DataFrame) -> DataFrame:
    """Texts with the row's key for their id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, and number them."""
    return keep_good(docs, read_table(spark, folder, "labels")).withColumn(ROW_KEY, F.monotonically_increasing_id())


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of texts; a document that loses all its text goes."""
    docs = _keyed(spark, docs)
    cleaned = dedup_lines(docs, ROW_KEY)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id."""
    docs = _keyed(spark, docs)
    groups = near_duplicates(_by_key(docs)).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    first = groups.join(docs.select("doc_id", ROW_KEY), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(F.col("first")[ROW_KEY].alias(ROW_KEY)), ROW_KEY, "left_semi")


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that agree with an item of the benchmark in :data:`LEAKED_WORDS` words and more.

    Shorter items, such as one-word answers, stand in many texts by chance; ``find_leaks`` reports them all the same.
    """
    docs = _keyed(spark, docs)
    leaks = find_leaks(_by_key(docs), read_table(spark, folder, "benchmark")).where(F.col("n_matched") >= LEAKED_WORDS)
    leaks = leaks.select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(leaks, ROW_KEY, "left_anti")


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Take the documents in ``folder`` through all stages, each stored under ``work``, by default a new folder."""
    work = work or run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize_once(partial(stage, spark, docs, folder), f"{work}/{name.replace(' ', '-')}", spark)
    return docs
