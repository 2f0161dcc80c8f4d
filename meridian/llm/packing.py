"""Pack documents into sequences of a fixed number of tokens.

Documents are cut into pieces of at most one sequence. How many pieces there are of each length is all that the
plan needs, and there are no more lengths than tokens in a sequence, so the plan is made in one place at any
scale. Pieces above a third of a sequence are matched first, at most two to a sequence, the longest with the
longest that fits beside it. Shorter ones then go, longest first, where they leave the smallest gap.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.tokens import encoder, tokenizer_json
from meridian.llm.words import slices
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

CAPACITY = 2048
#: Pieces of one length that are numbered together.
GROUP_ROWS = 1000


def cut_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids as pieces of at most ``capacity``: where each starts, its length and checksum.

    Only longer documents are cut, and only their first piece may be shorter than ``capacity``. A null or
    empty text is one piece that holds the end id alone.
    """

    def cut(batches):
        for batch in slices(batches):
            ids, bounds = encoder(spec).encode(batch.column("text"), end_id)
            ids = ids.astype("<u4")
            sizes = np.diff(bounds)
            counts = -(-sizes // capacity)
            owners = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
            head = sizes - (counts - 1) * capacity
            start = np.where(piece > 0, head[owners] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[owners])
            at = bounds[:-1][owners] + start
            sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)), np.int64, len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners)), *map(pa.array, (piece.astype(np.int32), start, length, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Plan:
    """Sequences so far as ranges with equal gaps, and runs that say where the pieces of each length go."""

    def __init__(self, capacity: int):
        self.capacity, self.used, self.runs = capacity, 0, []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.has = bytearray(capacity + 1)
        self.placed: dict[int, int] = defaultdict(int)

    def leave(self, gap: int, first: int, count: int) -> None:
        if count and gap:
            self.open[gap].append((first, count))
            self.has[gap] = 1

    def take(self, gap: int) -> tuple[int, int]:
        found = self.open[gap].pop()
        self.has[gap] = bool(self.open[gap])
        return found

    def fresh(self, count: int) -> int:
        self.used += count
        return self.used - count

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], count, sequence, each, offset))
        self.placed[length] += count


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are.

    A run places ``count`` pieces of its length, from number ``first`` on, ``each`` to a sequence, from
    ``sequence`` and ``offset`` on.
    """
    plan, left = _Plan(capacity), {k: n for k, n in counts.items() if n}
    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        longest = large[-1]
        partner = next((k for k in reversed(large) if k + longest <= capacity and (k < longest or left[k] > 1)), None)
        if partner is None:
            n = left[longest]
            first = plan.fresh(n)
            plan.put(longest, n, first, 1, 0)
        elif partner == longest:
            n = left[longest] // 2 * 2
            first = plan.fresh(n // 2)
            plan.put(longest, n, first, 2, 0)
        else:
            n = min(left[longest], left[partner])
            first = plan.fresh(n)
            plan.put(longest, n, first, 1, 0)
            plan.put(partner, n, first, 1, longest)
            left[partner] -= n
        plan.leave(capacity - longest - (partner or 0), first, plan.used - first)
        left[longest] -= n
        large = [k for k in large if left[k]]
    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        n = left[length]
        while n:
            gap = plan.has.find(1, length)
            if gap < 0:
                gap, first, bins = capacity, plan.used, -(-n // (capacity // length))
                plan.fresh(bins)
            else:
                first, bins = plan.take(gap)
            each = gap // length
            full = min(bins, n // each)
            if full:
                plan.put(length, full * each, first, each, capacity - gap)
                plan.leave(gap - each * length, first, full)
                n -= full * each
            if full < bins and n and n < each:
                plan.put(length, n, first + full, n, capacity - gap)
                plan.leave(gap - n * length, first + full, 1)
                n, full = 0, full + 1
            plan.leave(gap, first + full, bins - full)
    return pd.DataFrame(plan.runs, columns=["length", "first", "count", "sequence", "each", "at"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``length`` from 1 to ``capacity``.

    Pieces of one length are numbered in groups of about GROUP_ROWS, so a common length is spread over many
    tasks. Repeated rows are packed as often as they occur. Without pieces the result is empty.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n"))
    runs = plan_packing({r["length"]: r["n"] for r in sizes.collect()}, capacity)
    runs = spark.createDataFrame(runs, "length long, first long, count long, sequence long, each long, at long")
    keys = ["doc_id", "piece", "start", "ids_crc32"]
    group = F.pmod(F.xxhash64(*keys), F.ceil(F.col("n") / GROUP_ROWS)).alias("_group")
    grouped = pieces.join(F.broadcast(sizes), "length").select(pieces["*"], group)
    before = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", (F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")).alias("_before")
    )
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)) - 1
    numbered = grouped.select("*", number.alias("_row")).join(before, ["length", "_group"])
    rank = F.col("_before") + F.col("_row")
    numbered = numbered.select(*pieces.columns, rank.alias("_rank"))
    r = F.broadcast(runs).alias("r")
    inside = F.col("_rank") - F.col("r.first")
    return (
        numbered.alias("p")
        .join(r, (F.col("p.length") == F.col("r.length")) & (inside >= 0) & (inside < F.col("r.count")))
        .select(
            *(f"p.{c}" for c in pieces.columns),
            (F.col("r.sequence") + F.floor(inside / F.col("r.each"))).alias("sequence_id"),
            (F.col("r.at") + inside % F.col("r.each") * F.col("p.length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents into pieces, store those, and place each in a sequence; one row per piece."""
    pieces = cut_pieces(docs, tokenizer or tokenizer_json("byte_bpe_50k.json"), end_id, capacity)
    return pack_pieces(write_table(pieces, run_dir(docs.sparkSession, "pieces")), capacity)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
