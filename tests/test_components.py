"""Connected components of long chains, stars and single nodes."""

from __future__ import annotations

import random

from meridian.operators import components as C


def test_long_chain_takes_few_steps(spark, monkeypatch):
    stored = []

    def write(df, path):
        stored.append(path)
        assert len(stored) <= 40
        return write_table(df, path)

    write_table = C.write_table
    monkeypatch.setattr(C, "write_table", write)
    chain = random.Random(5).sample(range(10, 10_000), 1500)
    star = [(20_000, 20_001 + i) for i in range(300)]
    links = [*zip(chain, chain[1:]), *star, (1, 1), (3, 2), (2, 3)]
    got = dict(C.components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {n: min(chain) for n in chain} | {n: 20_000 for link in star for n in link} | {1: 1, 2: 2, 3: 2}
    assert got == expected


def test_no_links(spark):
    assert C.components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_links_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)], "a long, b long").mapInArrow(count, "a long, b long")
    assert C.components(links).count() == 40
    assert found.value == 20
