"""Hard negatives against every pair of rows, scored directly."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import hard_negatives as module
from meridian.llm.hard_negatives import bit_planes, from_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def test_scores_are_inner_products():
    pick = np.random.default_rng(1)
    values = pick.integers(-700, 700, (50, 19))
    packed = bit_planes(values, 11)
    assert (from_planes(packed)[:, :19] == values).all()
    assert (scores(packed, subset_sums(from_planes(packed[:7]), 11)) == values @ values[:7].T).all()


def expected(rows, positives=5, negatives=10):
    """The same by plain loops."""
    best = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = label, tuple(math.floor(256 * float(np.float32(x))) for x in vector)
        best[i] = min(best.get(i, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(best[a][1], best[b][1]))
    found = []
    for a in (i for i in best if i % 10 == 0):
        order = sorted((-dot(a, b), b) for b in best if b != a)
        for p, i in [x for x in order if best[x[1]][0] == best[a][0]][:positives]:
            far = [(n, j) for n, j in order if best[j][0] != best[a][0] and -30 * p <= -100 * n <= -90 * p]
            found += [(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(far[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block, chunk", [(2048, 512), (3, 7)])
def test_against_all_pairs(spark, monkeypatch, block, chunk):
    """Invented vectors: ties, copies, repeated ids, short ones, and rows with nulls or values that aren't finite."""
    monkeypatch.setattr(module, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(module, "CHUNK", chunk)
    pick = random.Random(2)
    rows = [(i, pick.choice([0, 0, 0, 1, 2]), [pick.gauss(0.3, 0.4) for _ in range(11)], "x") for i in range(150)]
    rows += [(i, i % 2, [0.5] * 11, None) for i in range(150, 190)] + [(7, 0, [0.1], ""), (20, 1, [2.0, -3.0], ""), (200, 3, [], "")]
    rows += [(None, 1, [1.0], ""), (300, None, [1.0], ""), (310, 1, None, ""), (320, 1, [1.0, None], ""), (330, 1, [math.nan], ""), (340, 1, [-math.inf], "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], ""), (1, 2, [1.0], "")], SCHEMA)
    assert hard_negatives(alone, F.lit(True)).count() == 0
