"""Remove long passages that occur more than once, byte for byte, by suffix arrays over shards of the corpus.

Every 400-byte string is named by its anchor, the 64 bytes in it with the least hash. Equal strings have equal
anchors, so shards that hold all strings of an anchor can be searched on their own. Neighbouring strings mostly share
their anchor; such a stretch is kept as one piece of text.

1. Anchors that occur once are dropped, as is all text around them: nothing there is repeated.
2. Stretches that are equal as a whole are merged; all their strings are repeated.
3. Where an anchor has several different stretches, those go to a shard. It sorts their suffixes by doubling the
   compared length, and only within groups that are still tied, up to 400 bytes. Strings that stay tied are repeated.
4. An anchor with very many stretches is split over shards. Each shard posts its distinct strings in blocks of
   neighbours, under a hash of the bytes that all strings of a block share. Only blocks that meet others there can
   hold a string of another shard, and their strings are compared by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import _powers_to, hash_spans, mix, ragged, slices, text_bytes
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

LENGTH = 400
ANCHOR = 64
SLICE = 2 << 20
#: Stretches of one anchor in a shard, about.
SHARD_STRETCHES = 2000
#: Neighbouring strings that shards post together.
BLOCK_STRINGS = 32
#: Bytes whose suffixes are sorted together.
SORT_BYTES = 1 << 20
SLOTS = 1 << 26
_PAGE_BITS = 1 << 15
_PLACE_BITS = 28


def _gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from each place on."""
    out = np.zeros(max(0, len(data) - n + 1), np.uint64)
    for low in range(0, len(out), 1 << 19):
        high = min(low + (1 << 19), len(out))
        part = data[low : high + n - 1].astype(np.uint64) + np.uint64(1)
        powers, inverse = _powers_to((1 << 20) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(part * powers[: len(part)], dtype=np.uint64)]
        out[low:high] = mix((sums[n:] - sums[:-n]) * inverse[: high - low])
    return out


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first string, number of strings and anchor hash of each stretch of strings with the same anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.view(np.uint64)
    grams = _gram_hashes(data, ANCHOR)
    low_bits = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~low_bits) | np.arange(len(grams), dtype=np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & low_bits).astype(np.int64)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= bounds[owners + 1])
    anchors, owners = anchors[starts], owners[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(fresh)
    return owners[first], starts[first], np.diff(np.r_[first, len(starts)]), grams[anchors[first]]


def _marked(table: bytes, hashes: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(table, np.uint8)[(hashes & np.uint64(SLOTS - 1)) >> np.uint64(3)]
    return np.flatnonzero(bits >> (hashes & np.uint64(7)).astype(np.uint8) & 1)


def _bit_table(hashes: DataFrame) -> bytes:
    """A table of SLOTS bits, whatever the number of ``hash`` values; false marks cost time only."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    pages = hashes.groupBy(F.floor(slot / _PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(slot % _PAGE_BITS).alias("bits"))
    table = bytearray(SLOTS // 8)
    for row in pages.toLocalIterator():
        table[row["page"] * _PAGE_BITS // 8 : (row["page"] + 1) * _PAGE_BITS // 8] = row["bits"]
    return bytes(table)


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """Hashes of anchors with more than one stretch."""

    def read(batches):
        for batch in slices(batches, size=SLICE):
            *_, anchors = stretches(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], ["hash"])

    return texts.select("text").mapInArrow(read, "hash long").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def located_stretches(texts: DataFrame, wanted: bytes) -> DataFrame:
    """Place, number of strings, anchor and hash of each stretch with a wanted anchor."""

    def read(batches):
        for batch in slices(batches, size=SLICE):
            data, bounds = text_bytes(batch.column("text"))
            owners, starts, counts, anchors = stretches(data, bounds)
            k = _marked(wanted, anchors)
            owners, starts, counts, anchors = owners[k], starts[k], counts[k], anchors[k]
            whole = hash_spans(data, starts, starts + counts - 1 + LENGTH)
            ids = [batch.column(c).take(pa.array(owners)) for c in ("doc_id", "text_id")]
            yield pa.RecordBatch.from_arrays(
                [*ids, *map(pa.array, (starts - bounds[owners], counts, anchors.view(np.int64), whole.view(np.int64)))],
                ["doc_id", "text_id", "start", "strings", "anchor", "stretch"],
            )

    return texts.mapInArrow(read, "doc_id long, text_id long, start long, strings long, anchor long, stretch long")


def stretch_texts(texts: DataFrame, wanted: bytes) -> DataFrame:
    """The text of each distinct stretch with a wanted anchor."""

    def read(batches):
        for batch in slices(batches, size=SLICE):
            data, bounds = text_bytes(batch.column("text"))
            _, starts, counts, anchors = stretches(data, bounds)
            k = _marked(wanted, anchors)
            starts, ends, anchors = starts[k], starts[k] + counts[k] - 1 + LENGTH, anchors[k]
            whole = hash_spans(data, starts, ends)
            _, once = np.unique(whole, return_index=True)
            parts = [data[a:b].tobytes() for a, b in zip(starts[once], ends[once])]
            yield pa.RecordBatch.from_arrays([pa.array(anchors[once].view(np.int64)), pa.array(whole[once].view(np.int64)), pa.array(parts, pa.binary())], ["anchor", "stretch", "bytes"])

    return texts.select("text").mapInArrow(read, "anchor long, stretch long, bytes binary").dropDuplicates(["anchor", "stretch"])


def suffix_ranks(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Rank of the suffix at each place by its first ``depth`` bytes; suffixes that agree in them share a rank.

    Suffixes are sorted by eight bytes first. Each further pass doubles the compared length by the ranks so far,
    and sorts only what is still tied. A suffix's rank is the number of smaller ones, so untied ranks stay.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + len(data)]
    ranks, tied, length = np.zeros(len(data) + depth, np.int64), np.arange(len(data)), 0
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old = ranks[tied]
        index = np.arange(len(tied))
        fresh = np.ones(len(tied), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group = np.ones(len(tied), bool)
        group[1:] = old[1:] != old[:-1]
        first = np.maximum.accumulate(np.where(fresh, index, 0))
        ranks[tied] = old + first - np.maximum.accumulate(np.where(group, index, 0))
        length = min(max(8, 2 * length), depth)
        if length == depth:
            break
        single = fresh & np.r_[fresh[1:], True]
        tied = tied[~single]
        step = min(length, depth - length)
        keys = ranks[tied].astype(np.uint64) << np.uint64(32) | (ranks[tied + step] + (tied + step < len(data))).astype(np.uint64)
    return ranks[: len(data)]


def _blocks(data: np.ndarray, rows: list[tuple[int, int, int, bytes]], begins: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the blocks of some strings, each block's hash, and each string's hash.

    Places count from the anchor, so equal strings lie in blocks of the same number, and the bytes that all strings
    of such a block share are part of both.
    """
    grams, anchors = _gram_hashes(data, ANCHOR), np.zeros(len(rows), np.int64)
    for k in np.unique(owner):
        own = grams[begins[k] : begins[k] + len(rows[k][3]) - ANCHOR + 1]
        anchors[k] = np.argmax(own.view(np.int64) == rows[k][1])
    number = (place - anchors[owner]) // BLOCK_STRINGS
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(fresh)
    shared = (begins + anchors)[owner[first]] + number[first] * BLOCK_STRINGS + BLOCK_STRINGS - 1
    names = np.array([r[1] for r in rows], np.int64)[owner[first]].view(np.uint64)
    keys = mix(_gram_hashes(data, LENGTH - BLOCK_STRINGS + 1)[shared] + mix(names + number[first].astype(np.uint64)))
    return np.r_[first, len(owner)], keys, _gram_hashes(data, LENGTH)[begins[owner] + place]


def _search(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Sort the suffixes of some stretches; ranges of repeated strings, and blocks of distinct ones of split anchors."""
    sizes = np.array([len(r[3]) for r in rows])
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    _, once, inverse, times = np.unique(suffix_ranks(data)[begins[owner] + place], return_index=True, return_inverse=True, return_counts=True)
    again = times[inverse] > 1
    edge = np.ones(len(owner), bool)
    edge[1:] = (owner[1:] != owner[:-1]) | (again[1:] != again[:-1])
    first = np.flatnonzero(edge)
    length = np.diff(np.r_[first, len(owner)])
    first, length = first[again[first]], length[again[first]]
    once = np.sort(once)
    once = once[np.array([r[0] > 1 for r in rows])[owner[once]]]
    bounds, keys, strings = _blocks(data, rows, begins, owner[once], place[once]) if len(once) else (np.zeros(1, np.int64), *[np.zeros(0, np.uint64)] * 2)
    picked, n = np.r_[first, once[bounds[:-1]]].astype(np.int64), len(first)
    names = np.array([(r[1], r[2]) for r in rows], np.int64)[owner[picked]].reshape(-1, 2)
    lists = np.r_[np.zeros(n, np.int64), bounds]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(place[picked]), pa.array(np.r_[length, np.diff(bounds)]),
            pa.array(np.r_[np.zeros(n, np.int64), keys.view(np.int64)], mask=np.arange(len(picked)) < n),
            ragged(place[once], lists, pa.int64()), ragged(strings.view(np.int64), lists, pa.int64()),
        ],
        ["anchor", "stretch", "skip", "strings", "block", "places", "hashes"],
    )


def repeated_strings(parts: DataFrame) -> DataFrame:
    """Ranges of strings in stretches that occur in other stretches too, or elsewhere in the same one."""
    counts = parts.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_STRETCHES).cast("int").alias("shards"))
    keyed = parts.join(counts, "anchor").select("shards", F.pmod("stretch", "shards").alias("shard"), "anchor", "stretch", "bytes")

    def search(batches):
        rows, size, last = [], 0, None
        for batch in batches:
            for shards, shard, anchor, stretch, text in zip(*(batch.column(c).to_pylist() for c in ("shards", "shard", "anchor", "stretch", "bytes"))):
                if size >= SORT_BYTES and (shard, anchor) != last:
                    yield _search(rows)
                    rows, size = [], 0
                rows.append((shards, anchor, stretch, text))
                size, last = size + len(text), (shard, anchor)
        if rows:
            yield _search(rows)

    found = keyed.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        search, "anchor long, stretch long, skip long, strings long, block long, places array<long>, hashes array<long>"
    )
    found = write_table(found, run_dir(parts.sparkSession, "repeated-strings"))
    blocks = found.where("block IS NOT NULL")
    met = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    posted = blocks.join(met, "block").select("anchor", "stretch", F.inline(F.arrays_zip("places", "hashes")).alias("skip", "hash"))
    across = posted.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    columns = ["anchor", "stretch", "skip", "strings"]
    return found.where("block IS NULL").select(columns).union(posted.join(across, "hash").withColumn("strings", F.lit(1)).select(columns))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """For each document with repeated 400-byte strings, the first place and number of strings of each range of them."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    located = write_table(located_stretches(texts, _bit_table(repeated_anchors(texts))), run_dir(spark, "stretches"))
    # Stored, so that Spark can split the join below where most rows have one key.
    kinds = write_table(located.groupBy("anchor", "stretch").agg(F.count("*").alias("n")), run_dir(spark, "stretch-kinds"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(F.col("anchor").alias("hash"))
    parts = write_table(stretch_texts(texts, _bit_table(several)), run_dir(spark, "stretch-texts"))
    copies = located.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("doc_id", "text_id", "start", "strings")
    partly = located.drop("strings").join(repeated_strings(parts), ["anchor", "stretch"]).select("doc_id", "text_id", (F.col("start") + F.col("skip")).alias("start"), "strings")
    return copies.union(partly).groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "strings")).alias("ranges"))


def covered(ranges: list[dict], length: int = LENGTH) -> list[tuple[int, int]]:
    """The stretches of bytes that the strings of all ranges cover, merged where they touch."""
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["strings"] - 1 + length) for r in ranges):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Take every byte out of texts that a 400-byte string covers which also starts anywhere else.

    Texts count as UTF-8; strings never cross documents, may overlap, and are judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the remaining bytes. Null
    counts as empty. Rows repeated as a whole are copies of each other and lose all their strings.
    """
    ranges = repeated_ranges(docs).select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "ranges")

    def cut(batches):
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            rows = []
            for a, b, found in zip(bounds[:-1], bounds[1:], batch.column("ranges").to_pylist()):
                text, spans = data[a:b].tobytes(), covered(found or [])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(spans), kept))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ranges, same, "left").select("doc_id", "text", "ranges")
    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents; the remaining bytes are returned as their SHA-256."""
    cleaned = remove_repeated(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
