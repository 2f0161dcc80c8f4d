"""Sets compared in blocks against sets compared one by one."""

from __future__ import annotations

import random

import pytest

from meridian.llm import near_duplicates as N
from meridian.operators.components import components


@pytest.mark.parametrize("block", [4, 1024])
def test_blocks_find_all_components(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_SETS", block)
    draw = random.Random(3)
    sets = {}
    for i in range(30):  # made-up sets, in families whose members differ by a few shingles
        base = range(1000 * (i % 6), 1000 * (i % 6) + 40)
        sets[i] = sorted(set(base) - set(draw.sample(base, draw.choice([1, 2, 9]))))
    near = lambda a, b: 100 * len(set(sets[a]) & set(sets[b])) >= 75 * len(set(sets[a]) | set(sets[b]))
    # The sets 0, 6 and 12 are known to be the largest component; all others are on their own so far.
    rows = [(7, i, len(s), 0 if i in (0, 6, 12) else i, 0) for i, s in sets.items()]
    mixed = spark.createDataFrame(rows, "key long, set_id long, size long, component long, largest long")
    stored = spark.createDataFrame(list(sets.items()), "set_id long, shingles array<long>")
    found = N._across(mixed, stored).collect()
    assert found and all(near(a, b) for a, b in found)
    got = dict(components(spark.createDataFrame([*found, (0, 6), (0, 12)], "a long, b long")).collect())
    links = [(a, b) for a in sets for b in sets if a < b and near(a, b)] + [(0, 6), (0, 12)]
    assert got == dict(components(spark.createDataFrame(links, "a long, b long")).collect())
