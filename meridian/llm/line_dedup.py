"""Remove lines that occurred before, exactly or but for a word.

Two lines are near if their edit distance in words is one: a word is replaced, added or missing. Every line is posted
under its own hash and those of all its variants with one word left out, and lines that meet under a hash are
compared. Both hashes of 64 bits that a variant has must agree, which stands for comparing the words. The distance
follows from the places left out: a line that equals a variant has one word less, and variants must lack the same
place, or else a word was moved, which takes two edits. Of lines that are equal or near, only the earliest is kept, by
``doc_id`` and place.

One change can't touch both halves of a line. So of longer lines, variants are made only if they begin or end, for
about half their length, like another line. Variants are compared only if another line has them too. Tables of bits of
a fixed size tell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import _BASE, lines_of, mix, slices, words_of
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

#: The edit bound of a line: one word for this many, and never more than one. Shorter lines must be equal.
MIN_NEAR_WORDS = 4
#: Half of a shorter line is too common to rule anything out, so its variants are always made.
MIN_HALVED_WORDS = 8
SLOTS = 1 << 26
_PAGE_BITS = 1 << 15


class _Lines:
    """Hashes of all lines of some texts: of the whole line, and of its first and last words."""

    def __init__(self, column: pa.Array):
        words = words_of(column)
        starts, ends, owners = lines_of(words.data, words.text_bounds)
        low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
        first = np.r_[0, np.flatnonzero(np.diff(owners)) + 1] if len(owners) else np.zeros(0, np.int64)
        places = np.arange(len(owners)) - np.repeat(first, np.diff(np.r_[first, len(owners)]))
        filled = high > low
        self.owners, self.places, self.low, self.high = owners[filled], places[filled], low[filled], high[filled]
        hashes = words.hashes()
        self.counts = self.high - self.low
        longest = int(self.counts.max(initial=0)) + 1
        self.powers, self.inverse = (np.cumprod(np.r_[np.uint64(1), np.full(longest, x, np.uint64)], dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.hashes = [mix(hashes + np.uint64(salt)) for salt in (0, 1)]  # two independent hashes of each word
        self.bounds = np.r_[0, np.cumsum(self.counts)]
        self.places_in_line = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.counts)
        self.word = np.repeat(self.low, self.counts) + self.places_in_line
        self.sums = [np.r_[np.uint64(0), np.cumsum(h[self.word] * self.powers[self.places_in_line], dtype=np.uint64)] for h in self.hashes]
        self.whole = self._part(0, self.bounds[:-1], self.bounds[1:])
        self.short = np.flatnonzero((self.counts >= MIN_NEAR_WORDS) & (self.counts < MIN_HALVED_WORDS))
        self.halved = np.flatnonzero(self.counts >= MIN_HALVED_WORDS)

    def _part(self, salt: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.sums[salt][end] - self.sums[salt][start]

    def ends(self, lines: np.ndarray) -> np.ndarray:
        """For each of ``lines``, four hashes of its first and last words.

        They cover the largest power of two that fits in half of the line, and in half of the line less one word,
        so lines with one word more or less have a length in common.
        """
        low, high, counts = self.bounds[lines], self.bounds[lines + 1], self.counts[lines]
        found = []
        for less in (1, 2):
            n = 1 << np.log2((counts - less) / 2).astype(np.int64)
            found.append(mix(self._part(0, low, low + n) + n.astype(np.uint64)))
            found.append(mix(self._part(0, high - n, high) * self.inverse[counts - n] - n.astype(np.uint64)))
        return np.stack(found, axis=1) if len(counts) else np.zeros((0, 4), np.uint64)

    def variants(self, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the chosen lines: line, place left out (-1 for none), hash and check of the line and of each variant."""
        counts = self.counts[chosen]
        inside = np.repeat(chosen_mask(len(self.low), chosen), self.counts)
        word, place = self.word[inside], self.places_in_line[inside]
        line = np.repeat(chosen, counts)
        firsts = np.cumsum(counts) - counts
        found = []
        for salt, hashes in enumerate(self.hashes):
            here, earlier = hashes[word] * self.powers[place], np.zeros(len(word), np.uint64)
            earlier[1:] = hashes[word[1:]] * self.powers[np.maximum(place[1:] - 1, 0)]
            up, down = np.cumsum(here, dtype=np.uint64), np.cumsum(np.where(place > 0, earlier, np.uint64(0)), dtype=np.uint64)
            base_up = np.repeat(up[firsts] - here[firsts], counts)
            last = np.repeat(firsts + counts - 1, counts)
            total = self._part(salt, self.bounds[chosen], self.bounds[chosen + 1])
            found.append(np.r_[total, up - here - base_up + down[last] - down])
        return np.r_[chosen, line], np.r_[np.full(len(chosen), -1), place], *found


def chosen_mask(n: int, chosen: np.ndarray) -> np.ndarray:
    mask = np.zeros(n, bool)
    mask[chosen] = True
    return mask


def _records(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns.values()], list(columns))


def all_lines(texts: DataFrame) -> DataFrame:
    """Place and hash of every line that holds a word."""

    def read(batches):
        for batch in slices(batches):
            x = _Lines(batch.column("text"))
            ids = [batch.column(c).take(pa.array(x.owners)) for c in ("doc_id", "text_id")]
            places = pa.array(x.places.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*ids, places, pa.array(x.whole.view(np.int64))], ["doc_id", "text_id", "place", "line"])

    return texts.mapInArrow(read, "doc_id long, text_id long, place int, line long")


def line_ends(texts: DataFrame) -> DataFrame:
    """Hashes of the first and last words of lines long enough to be halved, with a short hash of the line."""

    def read(batches):
        for batch in slices(batches):
            x = _Lines(batch.column("text"))
            # Lines of one word less may be near a line that is halved.
            lines = np.flatnonzero(x.counts >= MIN_HALVED_WORDS - 1)
            ends = x.ends(lines)
            found = np.unique(np.stack([ends.ravel(), np.repeat(x.whole[lines] >> np.uint64(33), 4)], axis=1), axis=0)
            yield _records(key=found[:, 0].copy(), line=found[:, 1].astype(np.int32))

    return texts.mapInArrow(read, "key long, line int")


def _chosen_variants(x: _Lines, ends: bytes) -> tuple[np.ndarray, ...]:
    marks = _marked(ends, x.ends(x.halved).ravel()).reshape(-1, 4).any(axis=1)
    return x.variants(np.sort(np.r_[x.short, x.halved[marks]]))


def _marked(table: bytes, hashes: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(table, np.uint8)[(hashes & np.uint64(SLOTS - 1)) >> np.uint64(3)]
    return (bits >> (hashes & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def shared_keys(keys: DataFrame) -> bytes:
    """A table of SLOTS bits that marks each ``key`` of more than one distinct line."""
    shared = keys.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b")
    slot = F.col("key").bitwiseAND(SLOTS - 1)
    pages = shared.groupBy(F.floor(slot / _PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(slot % _PAGE_BITS).alias("bits"))
    table = bytearray(SLOTS // 8)
    for row in pages.toLocalIterator():
        table[row["page"] * _PAGE_BITS // 8 : (row["page"] + 1) * _PAGE_BITS // 8] = row["bits"]
    return bytes(table)


def variant_keys(texts: DataFrame, ends: bytes) -> DataFrame:
    """Hashes of lines and of their variants, with a short hash of the line."""

    def read(batches):
        for batch in slices(batches):
            x = _Lines(batch.column("text"))
            line, _, key, _ = _chosen_variants(x, ends)
            yield _records(key=key, line=(x.whole[line] >> np.uint64(33)).astype(np.int32))

    return texts.mapInArrow(read, "key long, line int")


def line_variants(texts: DataFrame, ends: bytes, keys: bytes) -> DataFrame:
    """Lines under those of their own and their variants' hashes that other lines have too."""

    def read(batches):
        for batch in slices(batches):
            x = _Lines(batch.column("text"))
            line, left_out, key, check = _chosen_variants(x, ends)
            k = _marked(keys, key)
            yield _records(key=key[k], check=check[k], left_out=left_out[k].astype(np.int32), line=x.whole[line[k]])

    return texts.mapInArrow(read, "key long, check long, left_out int, line long").distinct()


def repeated_lines(docs: DataFrame, text_id: Column) -> DataFrame:
    """The places of lines to remove, as a list for each document that has any."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_id.alias("text_id"), "text")
    lines = write_table(all_lines(texts), run_dir(spark, "lines"))
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "text_id", "place")).alias("first"), F.count("*").alias("n"))
    firsts = write_table(firsts, run_dir(spark, "first-lines"))
    ends = shared_keys(line_ends(texts))
    variants = line_variants(texts, ends, shared_keys(variant_keys(texts, ends))).join(firsts.drop("n"), "line")
    variants = write_table(variants, run_dir(spark, "line-variants"))
    # A word more or less: one line as it is, the other as a variant. A word replaced: variants that lack the same place.
    sides = variants.groupBy("key", "check").agg(
        F.min(F.when(F.col("left_out") < 0, F.col("first"))).alias("whole"), F.min(F.when(F.col("left_out") >= 0, F.col("first"))).alias("part"))
    sides = write_table(sides.where("whole IS NOT NULL AND part IS NOT NULL"), run_dir(spark, "lines-and-variants"))
    longer = variants.join(sides, ["key", "check"]).where(F.when(F.col("left_out") < 0, F.col("part")).otherwise(F.col("whole")) < F.col("first"))
    places = variants.where("left_out >= 0").groupBy("key", "check", "left_out").agg(F.min("first").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    places = write_table(places.drop("n"), run_dir(spark, "replaced-words"))
    replaced = variants.join(places, ["key", "check", "left_out"]).where("earliest < first")
    near = longer.select("line").union(replaced.select("line")).distinct()
    wanted = firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("n > 1 OR near")
    own = F.struct("doc_id", "text_id", "place").alias("own")
    again = lines.select("line", own).join(wanted, "line").where("near OR first < own")
    return again.groupBy("own.doc_id", "own.text_id").agg(F.collect_set("own.place").alias("places"))


def dedup_lines(docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """All rows and columns with repeated lines taken out of ``text``, and ``n_removed``, their number.

    A column of that name is replaced.
    Lines without words stay; those of under four words are removed only if equal to an earlier one, white space
    aside. Null and empty texts stay as they are. Rows with equal id and text are one document and lose the same
    lines; they keep what is first in either. With ``row_key``, a stored column of distinct numbers, every row is a
    document of its own, and of rows with equal ids the one with the smaller key comes first.
    """
    text_id = F.col(row_key) if row_key else F.xxhash64("text")
    # Names that no column has, so that columns of any name pass through.
    free = "_" * max(map(len, docs.columns))
    own, own_text, places = (free + name for name in ("doc_id", "text_id", "places"))
    found = repeated_lines(docs, text_id).toDF(own, own_text, places)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(own)) & (text_id == F.col(own_text))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(places, i))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(found, same, "left")
    return joined.select(
        *(text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_removed"), F.coalesce(F.size(places), F.lit(0)).alias("n_removed")
    )


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take repeated lines out of all documents."""
    return dedup_lines(read_table(spark, folder, "documents"))
