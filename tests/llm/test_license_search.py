"""Fingerprints and places of license templates, against a search that aligns every template with every text."""

from __future__ import annotations

import random

from meridian.llm import licenses


def test_winnowed_windows():
    pick = random.Random(1)
    for size in (0, 1, 2, 3, 40):
        grams = [pick.randrange(25) for _ in range(size)]
        for window in (1, 2, 4):
            chosen = set(licenses.winnow(grams, window))
            assert all(chosen & set(range(k, k + window)) for k in range(size - window + 1))
            assert bool(chosen) == bool(grams)


def matched(template: list[str], text: list[str]) -> int:
    """Most template words found in order, where an equal word counts 2 and any other step costs 1."""
    best, row = (0, 0), [(0, 0)] * (len(text) + 1)
    for wanted in template:
        new = [(0, 0)]
        for k, word in enumerate(text):
            same = (row[k][0] + 2, row[k][1] + 1) if word == wanted else (row[k][0] - 1, row[k][1])
            cell = max(same, (row[k + 1][0] - 1, row[k + 1][1]), (new[k][0] - 1, new[k][1]))
            new.append(cell if cell[0] > 0 else (0, 0))
        row = new
        best = max(best, *row)
    return best[1]


def test_same_as_exhaustive_search(spark):
    """Made-up templates and texts: copies with up to a third of their words replaced, added or left out."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghij", k=4))
    templates = [[word() for _ in range(size)] for size in (20, 25, 40, 90)]
    texts = []
    for number in range(160):
        copy = []
        changes = pick.choice((0, 0.1, 0.2, 0.3))
        for k, w in enumerate(templates[number % 4]):
            if pick.random() >= changes:
                copy.append(w)
            else:
                copy += pick.choice(([], [word()], [word()], [w, word()]))
        texts.append([*(word() for _ in range(pick.randrange(30))), *copy, *(word() for _ in range(pick.randrange(30)))])
    # Every fifth word replaced, which leaves just the wanted coverage.
    texts += [[w if k % 5 != 4 else word() for k, w in enumerate(t)] for t in templates]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    given = [(f"L{i}", " ".join(t)) for i, t in enumerate(templates)]
    found = {(r.doc_id, r.template): round(r.coverage * len(templates[r.template])) for r in licenses.scan_licenses(docs, given).collect()}
    plain = {(i, n): matched(t, text) for i, text in enumerate(texts) for n, t in enumerate(templates)}
    assert found == {pair: count for pair, count in plain.items() if count >= licenses.MIN_COVERAGE * len(templates[pair[1]])}
