"""Find benchmark passages in documents, even where single words were replaced.

Seeds are hashes of eight adjacent words of which a fixed mask ignores two, so a replaced word spoils only some
masks. Seeds that documents share with benchmark items are joined; around each shared seed the two texts are laid
side by side, and stretches that agree in most words are reported. Items too short for a seed are found by a hash of
all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import _BASE, mix, ngrams, ragged, slices, words_of
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

#: Places marked 0 are ignored.
MASKS = ("00111111", "11001111", "11110011", "11111100")
SPAN = 8
#: Words that must agree, or all but one of the item.
MIN_MATCHED = 13
#: What a differing word costs against an equal one: stretches agree in over three of four words.
MISMATCH = -3
#: Hashes are first looked up in tables of so many bits, one for each part of a hash; they are sent to all tasks and
#: never grow.
SLOTS = 1 << 22
#: Where the parts of a hash begin. A hash that only looks like one of the benchmark's seldom agrees in every part.
PARTS = (0, 21, 42)


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every seed, by mask and place."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    places = np.flatnonzero(left >= SPAN)
    found = []
    for number, mask in enumerate(MASKS):
        total = np.full(len(places), number, np.uint64)
        for k in range(SPAN):
            if mask[k] == "1":
                total += hashes[places + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        found.append(mix(total))
    return np.tile(places, len(MASKS)), np.concatenate(found)


def _part_tables(hashes: DataFrame) -> np.ndarray:
    """For each part, a row of bits that marks its values in the only column of ``hashes``."""
    column = hashes.columns[0]
    slots = [F.shiftrightunsigned(column, start).bitwiseAND(SLOTS - 1) + k * SLOTS for k, start in enumerate(PARTS)]
    marked = np.zeros(len(PARTS) * SLOTS, bool)
    marked[hashes.select(F.explode(F.array(*slots)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(marked.reshape(len(PARTS), SLOTS), axis=1)


def _look_up(places: np.ndarray, hashes: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep hashes of which every part is marked, and their places."""
    for start, table in zip(PARTS, tables):
        marked = np.unpackbits(table).view(bool)
        hit = marked[(hashes >> np.uint64(start)) & np.uint64(SLOTS - 1)]
        places, hashes = places[hit], hashes[hit]
    return places, hashes


def _normal_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(column, lower=True, punctuation=False)
    return words.hashes(), words.bounds


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """Each distinct item with its words and seeds as hashes; ``item`` identifies it."""

    def hashed(batches):
        for batch in slices(batches):
            hashes, bounds = _normal_words(batch.column("text"))
            places, seeds = _seeds(hashes, bounds)
            order = np.argsort(places, kind="stable")
            places, seeds = places[order], seeds[order]
            cuts = np.searchsorted(places, bounds)
            own = places - np.repeat(bounds[:-1], np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), batch.column("item_id"), ragged(hashes.view(np.int64), bounds, pa.int64()), ragged(own, cuts, pa.int64()), ragged(seeds.view(np.int64), cuts, pa.int64())],
                ["item", "item_id", "item_words", "places", "seeds"],
            )

    items = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("long"), "text").dropDuplicates(["item"])
    return items.mapInArrow(hashed, "item long, item_id long, item_words array<long>, places array<long>, seeds array<long>")


def _regions(docs: DataFrame, tables: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around possible seeds of the benchmark, ``reach`` words to either side."""

    def look_up(batches):
        for batch in slices(batches):
            hashes, bounds = _normal_words(batch.column("text"))
            places, seeds = _look_up(*_seeds(hashes, bounds), tables)
            order = np.argsort(places, kind="stable")
            places, seeds = places[order], seeds[order].view(np.int64)
            owners = np.searchsorted(bounds, places, "right") - 1
            low = np.maximum(places - reach, bounds[owners])
            high = np.minimum(places + SPAN + reach, bounds[owners + 1])
            fresh = np.ones(len(places), bool)
            fresh[1:] = (owners[1:] != owners[:-1]) | (low[1:] > high[:-1])
            first = np.flatnonzero(fresh)
            cuts = np.r_[first, len(places)].astype(np.int64)
            last = cuts[1:] - 1
            parts = [hashes[a:b] for a, b in zip(low[first], high[last])]
            words = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            base = bounds[owners[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owners[first])), pa.array(low[first] - base),
                    ragged(words, np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64), pa.int64()),
                    ragged(places - bounds[owners], cuts, pa.int64()), ragged(seeds, cuts, pa.int64()),
                ],
                ["doc_id", "at", "words", "places", "seeds"],
            )

    schema = "doc_id long, at long, words array<long>, places array<long>, seeds array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema)


def _short_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Every copy in documents of items that have one of ``lengths`` words, all too few for a seed."""

    def hashed(batches):
        for batch in batches:
            found = []
            for words in batch.column("item_words"):
                own = words.values.to_numpy().view(np.uint64)
                found.append(int(ngrams(own, np.array([0, len(own)]), len(own))[0][0].view(np.int64)))
            columns = [batch.column("item_id"), pa.array([len(w) for w in batch.column("item_words")], pa.int64()), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "n_words", "whole"])

    short = items.where(F.size("item_words").isin(lengths)).select("item_id", "item_words").mapInArrow(hashed, "item_id long, n_words long, whole long")
    short = write_table(short, run_dir(docs.sparkSession, "short-items"))
    tables = _part_tables(short.select("whole"))

    def look_up(batches):
        for batch in slices(batches):
            hashes, bounds = _normal_words(batch.column("text"))
            for n in lengths:
                found, enough = ngrams(hashes, bounds, n)
                places, whole = _look_up(np.flatnonzero(enough), found[enough], tables)
                owners = np.searchsorted(bounds, places, "right") - 1
                columns = [batch.column("doc_id").take(pa.array(owners)), pa.array(places - bounds[owners]), pa.array(np.full(len(places), n)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_word", "n_words", "whole"])

    copies = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, "doc_id long, doc_word long, n_words long, whole long")
    return copies.join(short, ["n_words", "whole"]).select(
        "doc_id", "item_id", "doc_word", F.lit(0).cast("long").alias("item_word"), "n_words", F.col("n_words").alias("n_matched")
    )


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with the highest sum of 1 for each equal and MISMATCH for each differing word."""
    sums = np.r_[0, np.cumsum(np.where(equal, 1, MISMATCH))]
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    return int(np.flatnonzero(sums[: end + 1] == lowest[end])[-1]), end


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each stretch of a document that agrees with a benchmark item.

    Returns ``doc_id``, ``item_id``, the stretch's first word in the document and in the item, its length in words
    and how many agree. Case and punctuation don't count. At least 13 words must agree, or all but one of the item;
    items of under eight words must agree in all. Null texts have no words; ids may be null or
    repeated, and every row is searched.
    """
    spark = docs.sparkSession
    items = write_table(benchmark_words(benchmark), run_dir(spark, "benchmark-words"))
    seeds = items.select("item", F.inline(F.arrays_zip("places", "seeds")).alias("item_place", "seed"))
    n_words = F.size("item_words")
    reach, lengths = items.agg(F.max(n_words), F.collect_set(F.when(n_words.between(1, SPAN - 1), n_words))).first()
    reach = reach or 0
    regions = _regions(docs, _part_tables(seeds.select("seed")), reach).withColumn("region", F.monotonically_increasing_id())
    regions = write_table(regions, run_dir(spark, "benchmark-regions"))
    pairs = (
        regions.select("region", F.inline(F.arrays_zip("places", "seeds")).alias("place", "seed"))
        .join(seeds, "seed").select("region", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
        .join(regions.select("region", "doc_id", "at", "words"), "region")
        .join(items.select("item", "item_id", "item_words"), "item")
    )

    def compare(batches):
        columns = ("doc_id", "item_id", "doc_word", "item_word", "n_words", "n_matched")
        for batch in batches:
            rows = []
            for doc, item, at, shift, words, wanted in zip(*(batch.column(c) for c in ("doc_id", "item_id", "at", "shift", "words", "item_words"))):
                words, wanted = words.values.to_numpy(), wanted.values.to_numpy()
                skip = shift.as_py() - at.as_py()
                low, high = max(0, -skip), min(len(wanted), len(words) - skip)
                equal = wanted[low:high] == words[low + skip : high + skip]
                a, b = best_stretch(equal)
                matched = int(equal[a:b].sum())
                if matched < MIN_MATCHED and equal.sum() >= len(wanted) - 1:
                    same = np.flatnonzero(equal)
                    a, b, matched = int(same[0]), int(same[-1]) + 1, len(same)
                if matched >= min(MIN_MATCHED, len(wanted) - 1):
                    rows.append((doc.as_py(), item.as_py(), low + a + shift.as_py(), low + a, b - a, matched))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], columns)

    found = pairs.select("doc_id", "item_id", "at", "shift", "words", "item_words").mapInArrow(
        compare, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_matched long"
    )
    return found.union(_short_items(docs, items, sorted(lengths))) if lengths else found


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's passages in all documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
