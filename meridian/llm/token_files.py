"""Token ids of documents as ORC files, in the order of their document ids.

Ids are lists of integers, which ORC packs by run-length encoding within stripes. The files keep row indexes
and Bloom filters on ``doc_id``: Spark reads stripes in parallel and skips those that can't hold a wanted id.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.tokens import encoder, tokenizer_json
from meridian.llm.words import ragged, slices
from meridian.session import run_dir
from meridian.sources.tables import read_table

END_ID = 2


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write each document's ids to ORC files under ``path``, a new folder.

    Files and the rows in them ascend by ``doc_id`` (null first, repeated ids by text). ``part`` numbers the
    files, ``part_start`` counts the ids before a document in its file. A null or empty text has the end id alone.
    """
    spec = tokenizer or tokenizer_json("word_bpe_49k.json")

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, bounds = encoder(spec).encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(batch.num_rows, part), pa.int32()), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), ragged(ids, bounds, pa.int32())],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        rows.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
        .write.mode("errorifexists")
        .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with their ids and ``start``, the number of ids in all documents before them."""
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One row per file, whose number the shuffle partitions set; rows with all their ids aren't shuffled for it.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace each document's ids by the crc32 of them as little-endian unsigned 32-bit integers."""

    def add_up(batches):
        for batch in batches:
            lists = batch.column("ids")
            bounds, ids = np.asarray(lists.offsets), np.asarray(lists.values).astype("<u4")
            sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])), np.int64, len(lists))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(add_up, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to files, read them back, and return each document's place and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return checksums(read_token_files(spark, path))
