"""Repeated words against a dictionary of all windows."""

from __future__ import annotations

import random
import re

import numpy as np

from meridian.llm.repeated_words import anchors, remove_repeated_words
from meridian.llm.words import mix

SCHEMA = "doc_id long, text string, ranges string"


def expected(rows, window=20):
    """The same by a plain loop over documents in their order."""
    seen, found = set(), {}
    for i, text, _ in sorted(rows):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(own)
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            if key in seen:
                gone[k : k + window] = [True] * window
            seen.add(key)
        found[i] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)
    return found


def test_equal_windows_have_equal_anchors():
    pick = np.random.default_rng(5)
    passage = mix(pick.integers(0, 9, 60).astype(np.uint64))
    for _ in range(50):
        before, behind = (mix(pick.integers(0, 9, n).astype(np.uint64)) for n in pick.integers(0, 30, 2))
        words = np.r_[passage, before, passage, behind]
        bounds = np.array([0, 60, len(words)])
        starts = np.arange(41)
        again = starts + 60 + len(before)
        name, place = anchors(words, bounds, np.r_[starts, again])
        assert (name[:41] == name[41:]).all() and (place[:41] - starts == place[41:] - again).all()
        assert (place >= np.r_[starts, again]).all() and (place < np.r_[starts, again] + 20).all()


def test_against_all_windows(spark):
    """Invented texts: copies, near copies, shared passages, runs of one word, repeated phrases, odd and empty ones."""
    pick = random.Random(6)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 6))) for _ in range(60)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, base = prose(45), prose(200)
    texts = [None, "", " \n\t", "one", base, base, "a " * 19, "a " * 20, "a " * 21, "b\n" * 500, "x y " * 200, "p q r " * 90]
    texts += [" ".join(w if pick.random() > 0.03 else "new" for w in base.split(" ")) for _ in range(15)]
    texts += [f"{prose(pick.randint(0, 40))} {' '.join(passage.split(' ')[pick.randint(0, 20):])}\n{prose(30)}" for _ in range(40)]
    texts += [prose(20_000), f"{passage} {passage}", prose(20) + " a" * 50 + " " + prose(20), " a" * 50]
    rows = [(i, t, "") for i, t in enumerate(texts)]
    found = remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(rows)


def test_repeated_rows_and_no_rows(spark):
    """A row stored twice is one document, and a null id comes first."""
    text = " ".join(map(str, range(30)))
    rows = [(1, text, ""), (1, text, ""), (None, text, ""), (2, text + " more", "")]
    found = sorted((r.doc_id or 0, r.n_removed, r.kept) for r in remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 0, text), (1, 30, ""), (1, 30, ""), (2, 30, "more")]
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
