"""Remove runs of words that occurred before, found by naming texts the same way wherever they are equal.

Rounds replace neighbouring words by shorter rows of names, as grammars compress text. First each run of one word gets
a name. Then, in every round, names are dealt to a left and a right side, and each left name followed by a right one
becomes one name. Names are hashes of what they stand for, so all tasks give equal words equal names. Only
names at the edge of an equal stretch may differ, since what stands beyond it can join them.

1. For each window of words, the names that can't depend on words outside are followed from round to round. The
   longest of the last ones left is the window's anchor. Equal windows have equal anchors at equal places, and neighbouring
   windows mostly share one; together they are a stretch.
2. Spark counts the stretches of each anchor. Those of anchors met once are dropped: nothing in them is repeated.
3. Equal stretches are grouped, and the earliest of each kind is kept. All others go, whatever their number.
4. Windows of the earliest stretches are compared one by one, since different stretches may share some of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.repeated_passages import _bit_table, _marked
from meridian.llm.words import mix, ngrams, ragged, slices, words_of
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

#: Words of a window.
WINDOW = 20
#: Rounds of naming pairs. Names stand for two to three words on average then, and a window still holds several.
ROUNDS = 3
_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def _groups(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First member of each group and the group of each member, where ``joined`` marks members that follow another."""
    return np.flatnonzero(~joined), np.cumsum(~joined) - 1


def name_runs(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One name for each run of equal names, with its first place and the run of each place."""
    joined = np.zeros(len(names), bool)
    joined[1:] = names[1:] == names[:-1]
    joined[bounds[bounds < len(names)]] = False
    first, group = _groups(joined)
    length = np.diff(np.r_[first, len(names)]).astype(np.uint64)
    return np.where(length > 1, mix(names[first] + length * _ODD[0]), names[first]), first, group


def name_pairs(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One name for each left name with a right one behind it; first place and group as above, and the right names."""
    right = (mix(names * _ODD[1]) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(names), bool)
    joined[1:] = right[1:] & ~right[:-1]
    joined[bounds[bounds < len(names)]] = False
    first, group = _groups(joined)
    second = np.minimum(first + 1, len(names) - 1)
    paired = np.diff(np.r_[first, len(names)]) == 2
    return np.where(paired, mix(names[first] * _ODD[0] + names[second]), names[first]), first, group, right


def _longest(names: np.ndarray, first: np.ndarray, end: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range of names, the one that stands for the most words; hashes settle ties."""
    length = np.minimum(np.diff(np.r_[first, end]), 255).astype(np.uint64)
    order = mix(names) >> np.uint64(8) | (np.uint64(255) - length) << np.uint64(56)
    best, least = low.copy(), order[low]
    for step in range(1, int((high - low).max(initial=0))):
        other = np.minimum(low + step, high - 1)
        found = order[other]
        better = found < least
        best[better], least[better] = other[better], found[better]
    return best


def anchors(words: np.ndarray, bounds: np.ndarray, starts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Anchor name and its first word for the window from each of ``starts`` on."""
    # Windows in one run of words keep no name; their first word stands for them.
    name, place = words[starts].copy(), starts.copy()
    if not len(starts):
        return name, place
    names, first, group = name_runs(words, bounds)
    # The outer runs may reach beyond the window.
    low, high, alive = group[starts] + 1, group[starts + window - 1], np.arange(len(starts))
    low, high, alive = (x[low < high] for x in (low, high, alive))
    bounds = np.r_[group, len(names)][bounds]
    for step in range(ROUNDS + 1):
        shorter, begins, group, right = name_pairs(names, bounds)
        # A right name may join one before the window, a left name one behind it.
        new_low, new_high = low + right[low], high - ~right[high - 1]
        left = new_low < new_high if step < ROUNDS else np.zeros(len(low), bool)
        best = _longest(names, first, len(words), low[~left], high[~left])
        name[alive[~left]], place[alive[~left]] = names[best], first[best]
        low, high, alive = group[new_low[left]], group[new_high[left] - 1] + 1, alive[left]
        names, first, bounds = shorter, first[begins], np.r_[group, len(shorter)][bounds]
    return name, place


def _stretches(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Text, first word in it, number of windows and anchor of each stretch, and all windows' hashes with their bounds."""
    words = words_of(batch.column("text"))
    hashes, owners = words.hashes(), words.owners
    windows, full = ngrams(hashes, words.bounds, window)
    starts = np.flatnonzero(full)
    name, place = anchors(hashes, words.bounds, starts, window)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    text = owners[starts[first]]
    return text, starts[first] - words.bounds[text], np.diff(np.r_[first, len(starts)]), name[first], windows[starts], np.r_[first, len(starts)]


def shared_anchors(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hashes of anchors with more than one stretch."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_stretches(batch, window)[3].view(np.int64))], ["hash"])

    return texts.select("text").mapInArrow(read, "hash long").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def located_stretches(texts: DataFrame, wanted: bytes, window: int = WINDOW, windows: bool = False) -> DataFrame:
    """Stretches with a wanted anchor: their place, anchor and hash, and on request the hashes of their ``windows``."""
    schema = "doc_id long, text_id int, start int, windows int, anchor long, stretch long" + ", hashes array<long>" * windows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, start, count, anchor, hashes, bounds = _stretches(batch, window)
            k = _marked(wanted, anchor)
            # At most 20 windows hold one word, so the first and the last of them cover a stretch.
            whole = mix(hashes[bounds[k]] + mix(hashes[bounds[k + 1] - 1] + count[k].astype(np.uint64)))
            columns = [batch.column(c).take(pa.array(text[k])) for c in ("doc_id", "text_id")]
            columns += [pa.array(start[k].astype(np.int32)), pa.array(count[k].astype(np.int32)), pa.array(anchor[k].view(np.int64)), pa.array(whole.view(np.int64))]
            if windows:
                kept = np.repeat(np.isin(np.arange(len(text)), k), count)
                columns.append(ragged(hashes[kept].view(np.int64), np.r_[0, np.cumsum(count[k])], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return texts.mapInArrow(read, schema)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, ranges (start, windows) of windows whose words also start earlier."""
    spark = docs.sparkSession
    # The short hash of the text tells rows with equal ids apart.
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_id"), "text")
    found = write_table(located_stretches(texts, _bit_table(shared_anchors(texts, window)), window), run_dir(spark, "word-stretches"))
    place = F.struct("doc_id", "text_id", "start")
    # Stored, so that Spark can split a join whose rows mostly have one key.
    kinds = write_table(found.groupBy("anchor", "stretch").agg(F.min(place).alias("earliest"), F.count("*").alias("n")), run_dir(spark, "stretch-kinds"))
    copied = kinds.where("n > 1").select("anchor", "stretch", "earliest")
    later = found.join(copied, ["anchor", "stretch"]).where(place != F.col("earliest")).select("doc_id", "text_id", "start", "windows")

    # Texts are read once more for the windows of anchors with several kinds, which are few.
    mixed = kinds.groupBy(F.col("anchor").alias("hash")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    firsts = located_stretches(texts, _bit_table(mixed), window, windows=True).join(kinds.drop("n"), ["anchor", "stretch"]).where(place == F.col("earliest"))
    single = firsts.select("doc_id", "text_id", "start", F.posexplode("hashes").alias("skip", "hash"))
    single = write_table(single.select("hash", "doc_id", "text_id", (F.col("start") + F.col("skip")).alias("start")).distinct(), run_dir(spark, "word-windows"))
    met = write_table(single.groupBy("hash").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1"), run_dir(spark, "shared-windows"))
    partly = single.join(met, "hash").where(place != F.col("earliest")).select("doc_id", "text_id", "start", F.lit(1).alias("windows"))
    return later.union(partly).groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "windows")).alias("ranges"))


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take every word out of texts that lies in a window of ``window`` words which also starts earlier.

    Earlier is a smaller ``doc_id`` (null first), or a place further ahead in the same document; windows never cross
    documents and are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces. Null, empty and blank texts have no words. Of rows with one id and different texts, the
    order is fixed but arbitrary; rows repeated as a whole count as one document, and each returns its result.
    """
    ranges = repeated_windows(docs, window).select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            lists = batch.column("ranges")
            starts, counts = (np.asarray(lists.flatten().field(k)) for k in (0, 1))
            starts = starts + np.repeat(words.bounds[:-1], np.asarray(lists.value_lengths().fill_null(0)))
            steps = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + counts - 1 + window, -1)
            gone = np.cumsum(steps[:-1]) > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.bounds])
            # Each kept word brings a space with it, which the last one of a text loses.
            sizes = np.where(gone, 0, words.ends - words.starts + 1)
            ends = np.r_[0, np.cumsum(sizes)]
            source = np.arange(ends[-1]) + np.repeat(words.starts - ends[:-1], sizes)
            data = np.r_[words.data, np.uint8(32)][source]
            data[ends[1:][~gone] - 1] = 32
            bounds = ends[words.bounds]
            kept = [data[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.hash("text") == F.col("_text_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ranges, same, "left").select("doc_id", "text", "ranges")
    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated words from all documents; the remaining ones are returned as their SHA-256."""
    cleaned = remove_repeated_words(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
