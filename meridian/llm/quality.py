"""Quality rules: count-based rules, then a likelihood ratio between trusted texts and the corpus.

Every text's byte trigrams are hashed into a fixed number of buckets. Two multinomials over the buckets are
counted, one over trusted texts and one over all texts. A text's score is the mean log ratio of the two over
its trigrams; texts below a fixed score are rejected. No draw is random: equal texts get equal verdicts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import hash_spans, lines_of, mix, ngrams, slices, text_bytes, words_of
from meridian.sources.tables import read_table

BUCKETS = 1 << 16
#: At most so many trusted texts shape the target distribution; their ids are broadcast.
TRUSTED_ROWS = 20_000
#: Mean log ratio per trigram from which on a text is kept.
MIN_SCORE = -0.2
PRIOR = 10
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids labelled as good; of more than ``rows``, those with the smallest hashes."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte but each text's last two, and each text's bounds among them."""
    if len(data) < 3:
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    wide = data.astype(np.uint32)
    packed = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    buckets = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    counts = np.maximum(np.diff(bounds) - 2, 0)
    inside = np.ones(len(packed), bool)
    for back in (1, 2):
        cut = bounds[1:] - back
        inside[cut[(cut >= bounds[:-1]) & (cut < len(packed))]] = False
    return buckets[inside], np.r_[0, np.cumsum(counts)]


def trigram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in trusted texts to its share in all texts.

    PRIOR is added to the count in trusted texts and to the count to expect there, so rare trigrams weigh little. Each task adds up its own buckets first, so the shuffle and the result are bounded by the number of buckets.
    """

    def count(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            buckets, bounds = _trigrams(*text_bytes(batch.column("text")))
            good = np.repeat(np.asarray(batch.column("trusted").fill_null(False)), np.diff(bounds))
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[good], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])], ["bucket", "everywhere", "good"])

    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
    sums = (
        marked.select("text", "trusted")
        .mapInArrow(count, "bucket long, everywhere long, good long")
        .groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("good").alias("good"))
        .toPandas()
    )
    ratios = np.zeros(BUCKETS, np.float32)
    expected = sums["everywhere"] * (sums["good"].sum() / max(sums["everywhere"].sum(), 1))
    ratios[sums["bucket"]] = np.log((sums["good"] + PRIOR) / (expected + PRIOR))
    return ratios


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of whole texts: words, code points in words, symbols, repeated lines, words in repeated 3-word windows."""
    words = words_of(column)
    data, bounds = words.data, words.text_bounds
    letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    in_words = np.r_[0, np.cumsum(letters[words.ends] - letters[words.starts])]
    starts, ends, owners = lines_of(data, bounds)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, owners = starts[filled], ends[filled], owners[filled]
    lines = mix(hash_spans(data, starts, ends) + owners.astype(np.uint64))
    again = pd.Series(lines).duplicated().to_numpy()
    windows, full = ngrams(words.hashes(), words.bounds, 3)
    places = np.flatnonzero(full)
    repeated = pd.Series(mix(windows[places] + words.owners[places].astype(np.uint64))).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(windows), bool)
    for k in range(3):
        covered[places[repeated] + k] = True
    return {
        "n_words": words.counts,
        "word_chars": np.diff(in_words[words.bounds]),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(owners[again], minlength=len(column)),
        "n_repeat_words": _per_text(covered, words.bounds),
    }


def _verdicts(text: pa.Array, ratios: np.ndarray, min_score: float) -> dict[str, np.ndarray]:
    """Counts, score and verdict of each text."""
    counts = text_counts(text)
    buckets, bounds = _trigrams(*text_bytes(text))
    sums = np.diff(np.r_[0, np.cumsum(ratios[buckets], dtype=np.float64)][bounds])
    score = sums / np.maximum(np.diff(bounds), 1)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    return counts | {"score": score, "base_failed": failed, "kept": ~failed & (score >= min_score)}


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Counts, score and verdict of every document.

    ``base_failed`` marks texts of under 50 words or with over half their words in repeated 3-word windows.
    ``kept`` needs a text to pass those rules and to score at least ``min_score``. Null and empty texts have
    counts of 0, a score of 0 and fail. Each row is judged by itself, so repeated rows and ids get equal results.
    Without trusted texts every score is 0.
    """
    ratios = trigram_ratios(docs, trusted_ids(labels))

    def judge(batches):
        for batch in slices(batches):
            found = _verdicts(batch.column("text"), ratios, min_score)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " score double, base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns; texts don't leave their tasks."""
    ratios = trigram_ratios(docs, trusted_ids(labels))

    def select(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(_verdicts(batch.column("text"), ratios, min_score)["kept"]))

    return docs.mapInArrow(select, docs.schema)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the rules and by its likeness to the documents labelled as good."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
