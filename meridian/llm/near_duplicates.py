"""Near-duplicate documents by MinHash signatures in an inverted index, confirmed on their full shingle sets.

A text's set holds its distinct five-word shingles. Its signature has 24 coordinates, each the least of its
shingles under one hash function, so two sets agree in about as large a share of coordinates as they share
shingles. Pairs must agree in at least 8 of 24; for sets just similar enough that fails three times in a million.

1. Every distinct set is posted under each of its coordinate values. A set of which fewer than 8 values occur
   elsewhere can't agree with any other in 8 and is skipped from here on.
2. The rest are posted under a prefix of their shingles, rare ones first, that is just too long to be missed by a
   set similar enough. A passage that many texts share comes last, so it brings only texts together that hold
   little else.
3. Each set is compared with one set that many of its groups have in common. That joins large groups of copies
   without comparing all their pairs. Sets left out are compared with the most similar of many sets from the
   largest component that they meet. Only groups that still hold several components are then compared in full,
   all sets outside a group's largest component with all sets in the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import mix, ragged, shingles, slices, words_of
from meridian.operators.components import components
from meridian.session import run_dir
from meridian.sources.tables import read_table, write_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 24
MIN_MATCHES = 8
#: How often sets are compared with one of a group's largest component before groups are compared in full.
APPROACHES = 1
#: Sets that are compared with each other in one piece.
BLOCK_SETS = 1024
#: Shingles by which two blocks are compared at a time.
BLOCK_SHINGLES = 2048
BOTH_SIDES = 2
#: So many shingles count as common; the list is sent to all tasks.
COMMON_SHINGLES = 50_000
#: One set in so many is read to find common shingles. That decides the order of posting, not what is found.
COUNTED_SETS = 8


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text, their bounds, and a hash of each set."""
    values, bounds = shingles(words_of(column, lower=True), SHINGLE_WORDS)
    sums = np.r_[np.uint64(0), np.cumsum(mix(values), dtype=np.uint64)]
    return values, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """Each row's shingle count, a hash that equal sets share (null for an empty set), and signature."""

    def sign(batches):
        factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
        for batch in slices(batches):
            values, bounds, ids = _sets(batch.column("text"))
            filled = np.flatnonzero(np.diff(bounds))
            least = np.zeros((len(ids), COORDINATES), np.uint64)
            for k in range(COORDINATES if len(filled) else 0):
                hashed = (values ^ factors[k]) * (factors[k] | np.uint64(1))
                least[filled, k] = np.minimum.reduceat(hashed, bounds[:-1][filled])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(bounds)),
                    pa.array(ids.view(np.int64), mask=np.diff(bounds) == 0),
                    ragged(least.ravel().view(np.int64), np.arange(len(ids) + 1) * COORDINATES, pa.int64()),
                ],
                ["doc_id", "text_id", "n_shingles", "set_id", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        sign, "doc_id long, text_id long, n_shingles long, set_id long, signature array<long>"
    )


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted sets, each read from the document that ``wanted`` names."""

    def read(batches):
        for batch in slices(batches):
            values, bounds, ids = _sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), ragged(values.view(np.int64), bounds, pa.int64())], ["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"), F.col("text").alias("whole"))
    found = texts.join(wanted.select("doc_id", "text_id"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text") == F.col("text_id")), "left_semi")
    return found.select(F.col("whole").alias("text")).mapInArrow(read, "set_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("first"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("second"))
    common = F.size(F.array_intersect("first", "second"))
    similar = 100 * common >= MIN_PERCENT * (F.size("first") + F.size("second") - common)
    return pairs.join(first, "a").join(second, "b").where(similar).select("a", "b").distinct()


def _candidates(signed: DataFrame) -> DataFrame:
    """One row for each distinct set that agrees with others in enough coordinates to be near any of them."""
    distinct = signed.where("set_id IS NOT NULL").dropDuplicates(["set_id"])
    posted = distinct.select("set_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    enough = posted.join(shared, ["coordinate", "value"]).groupBy("set_id").agg(F.count("*").alias("n"))
    return distinct.join(enough.where(F.col("n") >= MIN_MATCHES).select("set_id"), "set_id")


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """The shingles that most sets hold, from the most common on."""
    some = sets.where(F.pmod("set_id", F.lit(COUNTED_SETS)) == 0).select(F.explode("shingles").alias("value"))
    counts = some.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return counts.orderBy(F.desc("n"), "value").limit(COMMON_SHINGLES).toPandas()["value"].to_numpy(np.int64)


def _postings(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """Each set under its prefix: of all its shingles, the rarest quarter and one more.

    ``common`` lists common shingles from the most common on. Any one order of all shingles gives right results.
    """
    places = np.argsort(common)
    listed = common[places]

    def post(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                lists = part.column("shingles")
                bounds = np.asarray(lists.offsets).astype(np.int64)
                values, bounds = np.asarray(lists.values)[bounds[0] : bounds[-1]], bounds - bounds[0]
                sizes = np.diff(bounds)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                at = np.minimum(np.searchsorted(listed, values), max(len(listed) - 1, 0))
                rank = np.where(listed[at] == values, len(listed) - places[at], 0) if len(listed) else np.zeros(len(values), np.int64)
                order = np.argsort(owners * (len(listed) + 1) + rank, kind="stable")
                prefix = sizes + (-MIN_PERCENT * sizes) // 100 + 1
                first = order[np.arange(len(values)) - bounds[owners] < prefix[owners]]
                kept = owners[first]
                yield pa.RecordBatch.from_arrays([part.column("set_id").take(pa.array(kept)), pa.array(sizes[kept]), pa.array(values[first])], ["set_id", "size", "key"])

    return sets.mapInArrow(post, "set_id long, size long, key long")


def _leaders(posted: DataFrame) -> DataFrame:
    """For each set, the first set of most of its groups."""
    first = posted.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last").select("key", "b")
    counts = posted.join(first, "key").where("set_id != b").groupBy(F.col("set_id").alias("a"), "b").agg(F.count("*").alias("n"))
    return counts.groupBy("a").agg(F.max(F.struct("n", "b")).alias("most")).select("a", F.col("most.b").alias("b"))


def _mixed(posted: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings of the groups that hold several components, with each set's and the largest component."""
    named = posted.join(labels, posted["set_id"] == labels["node"], "left").select("key", "set_id", "size", F.coalesce("component", "set_id").alias("component"))
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("n")).where("n > 1")
    return named.join(mixed.select("key", F.col("most.component").alias("largest")), "key")


def _agreeing(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that agree in enough coordinates, with their number."""
    first = candidates.select(F.col("set_id").alias("a"), F.col("signature").alias("first"))
    second = candidates.select(F.col("set_id").alias("b"), F.col("signature").alias("second"))
    equal = F.size(F.filter(F.zip_with("first", "second", lambda x, y: x == y), lambda same: same))
    return pairs.join(first, "a").join(second, "b").select("a", "b", equal.alias("n")).where(F.col("n") >= MIN_MATCHES)


def _toward_largest(mixed: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each set outside a largest component, the most similar of one set from it for each shared group."""
    inside = mixed.where("component = largest").groupBy("key").agg(F.min_by("set_id", F.xxhash64("key", "set_id")).alias("b"))
    pairs = mixed.where("component != largest").join(inside, "key").select(F.col("set_id").alias("a"), "b").distinct()
    return _agreeing(pairs, candidates).groupBy("a").agg(F.max(F.struct("n", "b")).alias("most")).select("a", F.col("most.b").alias("b"))


def _block_links(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links between two blocks of sets, as few as connect what is linked."""
    both = [np.concatenate([x for _, x in side]) for side in (left, right)]
    common = np.intersect1d(*both)
    shared = np.zeros((len(left), len(right)), np.float32)
    at = [np.searchsorted(common, x) for x in both]
    inside = [(i < len(common)) & (common[np.minimum(i, len(common) - 1)] == x) if len(common) else np.zeros(len(x), bool) for i, x in zip(at, both)]
    rows = [np.repeat(np.arange(len(side)), [len(x) for _, x in side])[k] for side, k in zip((left, right), inside)]
    at = [i[k] for i, k in zip(at, inside)]
    for low in range(0, len(common), BLOCK_SHINGLES):
        parts = []
        for side, row, column in zip((left, right), rows, at):
            part = np.zeros((len(side), min(BLOCK_SHINGLES, len(common) - low)), np.float32)
            here = (column >= low) & (column < low + BLOCK_SHINGLES)
            part[row[here], column[here] - low] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    sizes = np.array([len(x) for _, x in left])[:, None] + np.array([len(x) for _, x in right])
    names = {n: n for n, _ in (*left, *right)}

    def top(n: int) -> int:
        while names[n] != n:
            names[n] = n = names[names[n]]
        return n

    links = []
    for i, j in zip(*np.nonzero(100 * shared >= MIN_PERCENT * (sizes - shared))):
        a, b = left[i][0], right[j][0]
        if top(a) != top(b):
            names[top(a)] = top(b)
            links.append((a, b))
    return links


def _across(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) of sets outside a largest component with all sets that meet in its groups.

    Both sides are cut into blocks of about BLOCK_SETS, and each pair of blocks is compared in one piece. Where one
    block holds all sets, each is sent once and those outside the largest component stand on both sides.
    """
    met = mixed.groupBy("largest", "set_id").agg(F.min("component").alias("component"))
    outside = met.where("component != largest").select("largest", "set_id")
    counts = met.groupBy("largest").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("n"), F.ceil(F.count_if(F.col("component") != F.col("largest")) / BLOCK_SETS).cast("int").alias("n_outside")
    )
    block = lambda n: F.pmod(F.xxhash64("set_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = outside.join(counts.where("n > 1"), "largest").select("largest", block("n_outside").alias("i"), every(F.col("n")).alias("j"), F.lit(0).alias("side"), "set_id")
    side = F.when((F.col("n") == 1) & (F.col("component") != F.col("largest")), BOTH_SIDES).otherwise(1)
    right = met.join(counts, "largest").select("largest", every(F.col("n_outside")).alias("i"), block("n").alias("j"), side.alias("side"), "set_id")
    keys = ["largest", "i", "j"]

    def compare(batches):
        current, sides = None, ([], [])
        for batch in batches:
            links = []
            for *key, side, name, values in zip(*(batch.column(c).to_pylist() for c in (*keys, "side", "set_id")), batch.column("shingles")):
                if key != current:
                    links += _block_links(*sides) if all(sides) else []
                    current, sides = key, ([], [])
                for chosen in (0, 1) if side == BOTH_SIDES else (side,):
                    sides[chosen].append((name, values.values.to_numpy()))
            yield _pairs(links)
        yield _pairs(_block_links(*sides) if all(sides) else [])

    rows = left.union(right).join(sets.dropDuplicates(["set_id"]), "set_id")
    return rows.select(*keys, "side", "set_id", "shingles").repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(compare, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by links between texts that share at least 75 of 100 of their shingles.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable) and ``kept``
    (whether that is its own). A text of fewer than five words has its whole sequence as its one shingle; a null or
    empty text is linked with nothing. Repeated rows get equal results. A null id is never a component's name unless
    all its ids are null.
    """
    spark = docs.sparkSession
    signed = write_table(signatures(docs), run_dir(spark, "signatures"))
    candidates = write_table(_candidates(signed), run_dir(spark, "near-candidates"))
    sets = write_table(full_sets(docs, candidates), run_dir(spark, "near-sets"))
    posted = write_table(_postings(sets, _common_shingles(sets)).distinct(), run_dir(spark, "near-postings"))
    links = confirmed(_leaders(posted), sets)
    labels = components(links)
    for _ in range(APPROACHES):
        nearest = _toward_largest(_mixed(posted, labels), candidates)
        labels = components(confirmed(nearest, sets).union(labels))
    mixed = write_table(_mixed(posted, labels), run_dir(spark, "near-mixed"))
    labels = components(_across(mixed, sets).union(labels))
    least = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = least.join(labels, least["set_id"] == labels["node"], "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with their near copies."""
    return near_duplicates(read_table(spark, folder, "documents"))
