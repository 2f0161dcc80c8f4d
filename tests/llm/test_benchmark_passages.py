"""Benchmark passages against a search that lays every item along every place of every document."""

from __future__ import annotations

import random

import numpy as np

from meridian.llm import benchmark_leaks
from meridian.llm.benchmark_leaks import MIN_MATCHED, best_stretch, find_leaks


def laid_everywhere(docs, items):
    """(document, item, first word, words, equal words) of each place where enough words agree."""
    found = set()
    for d, text in docs.items():
        words = np.array(text.split())
        for i, item in items.items():
            wanted = np.array(item.split())
            for shift in range(-len(wanted) + 1, len(words)):
                low, high = max(0, -shift), min(len(wanted), len(words) - shift)
                equal = wanted[low:high] == words[low + shift : high + shift]
                a, b = best_stretch(equal)
                if equal[a:b].sum() >= MIN_MATCHED:
                    found.add((d, i, low + a + shift, b - a, int(equal[a:b].sum())))
    return found


def test_planted_passages(spark):
    """Made-up texts: parts of items, some with words replaced at least nine apart, between unrelated words."""
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    items = {i: fresh(rng.randint(20, 60)) for i in range(12)}
    docs = {}
    for d in range(60):
        words = fresh(rng.randint(0, 40))
        for i in rng.sample(range(12), rng.randint(0, 3)):
            start = rng.randint(0, len(items[i]) - 14)
            part = items[i][start : start + rng.randint(10, 60)]
            if rng.random() < 0.6:
                for k in range(rng.randint(4, 8), len(part), rng.randint(9, 12)):
                    part[k] = fresh(1)[0]
            words += part + fresh(rng.randint(1, 30))
        docs[d] = " ".join(words)
    items = {i: " ".join(words) for i, words in items.items()}
    got = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    expected = laid_everywhere(docs, items)
    assert len(expected) > 30
    assert {(r.doc_id, r.item_id, r.doc_word, r.n_words, r.n_matched) for r in got.collect()} == expected


def test_unrelated_texts_are_not_compared(spark, monkeypatch):
    """Made-up texts: only the few that hold a part of an item are stored for the comparison."""
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    items = [(i, fresh(60)) for i in range(100)]
    docs = [(d, f"{fresh(150)} {items[d][1] if d < 5 else fresh(60)} {fresh(150)}") for d in range(100)]
    stored = {}

    def write_table(df, path):
        stored[path.split("/")[-2]] = table = original(df, path)
        return table

    original = benchmark_leaks.write_table
    monkeypatch.setattr(benchmark_leaks, "write_table", write_table)
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_matched) for r in found.collect()) == [(d, d, 60) for d in range(5)]
    assert sorted(r.doc_id for r in stored["benchmark-regions"].collect()) == [0, 1, 2, 3, 4]


def test_null_and_repeated_rows(spark):
    """Made-up rows: each row with a passage is reported, whatever its id; an item that is stored twice counts once."""
    long, short = " ".join(f"w{k}" for k in range(20)), "just four short words"
    docs = [(None, long), (1, long), (1, long), (1, short), (None, short), (2, None), (3, ""), (None, None), (4, "something else")]
    items = [(7, long), (7, long), (None, long), (8, short), (8, short), (9, None), (None, ""), (None, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((tuple(r) for r in find_leaks(docs, items).collect()), key=str)
    rows = [(d, i, 0, 0, 20, 20) for d in (None, 1, 1) for i in (None, 7)] + [(d, 8, 0, 0, 4, 4) for d in (None, 1)]
    assert found == sorted(rows, key=str)
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0
