"""Hard negatives for training embeddings: rows of another label that score close to an anchor's own kind.

Components become integers, whose bits are packed by eight dimensions to a byte, plane by plane. For a block of
anchors, tables hold the sum of every subset of eight dimensions. A candidate's bytes pick from them, and the sums
of its planes, each doubled and added to the next, are its exact inner products with all anchors of the block.

Every row meets every anchor: candidates are dealt over segments and sent to each block of anchors. A task streams
its candidates past one block and remembers the best rows of each list, so its memory depends on the block alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import run_dir
from meridian.sources.tables import write_table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows with a scaled component of this size and more take no part, so that scores fit 64 bits.
LARGEST = 1 << 22
#: Anchors of a block, about. Their tables take 8 KB each in 64 dimensions.
BLOCK_ANCHORS = 2048
#: Candidates scored together.
CHUNK = 512
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of two's complement integers as bytes of eight dimensions' bits, highest plane first."""
    wide = np.zeros((len(values), -(-values.shape[1] // 8) * 8), np.int64)
    wide[:, : values.shape[1]] = values
    return np.stack([np.packbits((wide >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(planes)[::-1]], axis=1)


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The integers of :func:`bit_planes`."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    total = -bits[:, 0]
    for k in range(1, bits.shape[1]):
        total = 2 * total + bits[:, k]
    return total


def subset_sums(anchors: np.ndarray, planes: int) -> np.ndarray:
    """For each group of eight dimensions and each of its subsets, the sum over the subset for all anchors."""
    groups = anchors.shape[1] // 8
    wide = int(np.abs(anchors).sum(axis=1).max(initial=0)) << planes >= 1 << 31
    tables = np.zeros((groups, 256, len(anchors)), np.int64 if wide else np.int32)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + anchors.T.reshape(groups, 8, -1)[:, bit, None]
    return tables


def scores(packed: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) with anchors (columns), from looked up and shifted subset sums."""
    total = np.zeros((len(packed), tables.shape[2]), tables.dtype)
    for plane in range(packed.shape[1]):
        total <<= 1
        for group in range(packed.shape[2]):
            part = tables[group].take(packed[:, plane, group], axis=0)
            total = np.subtract(total, part, out=total) if plane == 0 else np.add(total, part, out=total)
    return total


class _Lists:
    """The first ``k`` rows of each list: higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.found: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def offer(self, got: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        for n in range(self.low.shape[1]):
            row, anchor = np.nonzero((got >= self.low[:, n]) & (got <= self.high[:, n]) & allowed)
            self.found.append((anchor * self.low.shape[1] + n, got[row, anchor].astype(np.int64), ids[row]))
            self.size += len(row)
        if self.size > 4 * self.low.size * self.k:
            self.trim()

    def trim(self) -> tuple[np.ndarray, ...]:
        """Keep each list's first rows and raise its lowest score to that of its last."""
        lists, got, ids = (np.concatenate([f[i] for f in self.found]) if self.found else np.zeros(0, np.int64) for i in range(3))
        order = np.lexsort((ids, -got, lists))
        lists, got, ids = lists[order], got[order], ids[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        last = place == self.k - 1
        self.low.reshape(-1)[lists[last]] = got[last]
        kept = place < self.k
        self.found, self.size = [(lists[kept], got[kept], ids[kept])], int(kept.sum())
        return self.found[0]


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Stored rows (vec_id, label, anchor, planes) of usable vectors, and the number of planes."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    rows = usable.select(F.col("vec_id").cast("long"), "anchor", F.struct(F.col("label").cast("long").alias("label"), value.alias("value")).alias("row"))
    rows = write_table(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor")), run_dir(vectors.sparkSession, "vectors"))
    seen = rows.agg(F.max(F.size("row.value")).alias("n"), F.max(F.array_max("row.value")).alias("high"), F.min(F.array_min("row.value")).alias("low")).first()
    width, planes = max(seen["n"] or 1, 1), max(int(seen["high"] or 0).bit_length(), int(-(seen["low"] or 0)).bit_length()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("value")
            sizes = np.asarray(lists.value_lengths())
            values = np.zeros((batch.num_rows, width), np.int64)
            values[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
            packed = [p.tobytes() for p in bit_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "anchor")), pa.array(packed, pa.binary())], ["vec_id", "label", "anchor", "planes"])

    found = rows.select("vec_id", "row.label", "row.value", "anchor").mapInArrow(pack, "vec_id long, label long, anchor boolean, planes binary")
    return write_table(found, run_dir(vectors.sparkSession, "bit-planes")), planes


def _search(rows: DataFrame, planes: int, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of each anchor's lists, as (anchor_id, list, vec_id, score).

    ``anchors`` has, for each list, the range of scores wanted in ``low`` and ``high``. Each segment of the rows
    returns its own first ``k``; the rank over all segments then decides.
    """
    spark = rows.sparkSession
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    segments = max(1, math.ceil(2 * spark.sparkContext.defaultParallelism / blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("array<long>")
    sent = anchors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(segments).alias("segment"), F.lit(0).alias("kind"), "vec_id", "label", "planes", "low", "high")
    dealt = rows.select(every(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(segments)).cast("int").alias("segment"), F.lit(1).alias("kind"), "vec_id", "label", "planes", none.alias("low"), none.alias("high"))
    unit = (F.col("block") * segments + F.col("segment")).alias("unit")
    units = sent.union(dealt).select(unit, "kind", "vec_id", "label", "planes", "low", "high")

    def read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.frombuffer(b"".join(part.column("planes").to_pylist()), np.uint8)
        return np.asarray(part.column("vec_id")), np.asarray(part.column("label")), flat.reshape(part.num_rows, planes, -1)

    def result(ids: np.ndarray, lists: _Lists) -> pa.RecordBatch:
        which, got, rows = lists.trim()
        anchor, number = np.divmod(which, lists.low.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(ids[anchor]), pa.array(number), pa.array(rows), pa.array(got)], ["anchor_id", "list", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, lists = None, [], None
        for batch in batches:
            key = np.asarray(batch.column("unit")) * 2 + np.asarray(batch.column("kind"))
            cuts = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if key[a] // 2 != current:
                    if lists:
                        yield result(ids, lists)
                    current, waiting, lists = key[a] // 2, [], None
                if key[a] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    pieces = [read(p) for p in waiting]
                    ids, labels, packed = (np.concatenate(x) for x in zip(*pieces))
                    low, high = (np.array([v for p in waiting for v in p.column(c).to_pylist()], np.int64) for c in ("low", "high"))
                    tables, lists, waiting = subset_sums(from_planes(packed), planes), _Lists(low, high, k), []
                if lists is None:
                    continue
                others, kinds, packed = read(part)
                for i in range(0, len(others), CHUNK):
                    own = kinds[i : i + CHUNK, None] == labels
                    allowed = own & (others[i : i + CHUNK, None] != ids) if same_label else ~own
                    used = allowed.any(axis=1)
                    lists.offer(scores(packed[i : i + CHUNK][used], tables), allowed[used], others[i : i + CHUNK][used])
        if lists:
            yield result(ids, lists)

    found = units.repartition(blocks * segments, "unit").sortWithinPartitions("unit", "kind").mapInArrow(search, "anchor_id long, list long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its first positives, the first rows of other labels within a band of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says which rows are anchors. A score is the inner
    product of components times ``scale``, rounded down. Higher scores come first, then smaller ids. An anchor's
    positives are its first ``positives`` other rows of the same label. A negative scores from ``least`` to ``most`` per
    cent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with a null, non-finite or huge component (:data:`LARGEST`) take no
    part. Shorter vectors count as filled up with zeros. Of rows that share an id, the one with the least label and
    vector counts. Anchors without positives, positives without negatives and empty tables give no rows.
    """
    rows, planes = _packed(vectors.withColumn("anchor", F.coalesce(anchor, F.lit(False))), scale)
    anchors = rows.where("anchor")
    whole = anchors.withColumns({"low": F.array(F.lit(int(_LOWEST))), "high": F.array(F.lit(int(_HIGHEST)))})
    own = _search(rows, planes, whole, positives, same_label=True).select("anchor_id", F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).alias("own"))
    own = write_table(own, run_dir(vectors.sparkSession, "positives"))
    part = lambda n, share: F.try_element_at("own", n)["positive_score"] * share
    down = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    number = F.sequence(F.lit(1), F.lit(positives))
    # The band in whole scores; nothing fits the one of a positive that an anchor lacks.
    lists = own.groupBy("anchor_id").agg(F.sort_array(F.collect_list("own")).alias("own")).select(
        F.col("anchor_id").alias("vec_id"),
        F.transform(number, lambda n: F.coalesce(-down(-part(n, least)), F.lit(1))).cast("array<long>").alias("low"),
        F.transform(number, lambda n: F.coalesce(down(part(n, most)), F.lit(0))).cast("array<long>").alias("high"),
    )
    found = _search(rows, planes, anchors.join(lists, "vec_id"), negatives, same_label=False)
    return found.join(own.select("anchor_id", (F.col("own.rank") - 1).cast("long").alias("list"), "own.positive_id", "own.positive_score"), ["anchor_id", "list"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

