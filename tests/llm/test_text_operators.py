"""The text operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from meridian.llm import benchmark_leaks, licenses, line_dedup, near_duplicates, packing, quality, repeated_passages, token_files
from meridian.llm.tokens import tokenizer_json

SCHEMA = "doc_id long, text string, extra string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, and null, empty, short and very long ones."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base, passage = [prose(60), prose(40), prose(90)], prose(120)
    changed = lambda text: " ".join(w if pick.random() > 0.03 else "new" for w in text.split(" "))
    texts = [None, "", " \n\t", "one", "one two three", "one two three", "\n".join(base), "\n".join(base)]
    texts += ["\n".join(map(changed, base)) for _ in range(12)]
    texts += [f"{prose(50)} {passage}\n{prose(30)}" for _ in range(4)] + [prose(30_000), "x" * 5000, "\n".join([prose(20)] * 3)]
    return [(i, t, "e") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(spark, docs, rows, nothing):
    labels = spark.createDataFrame([(6, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for i, text, _ in rows:
        own = words(text)
        windows = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        covered = {k + j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert found[i].n_dup_lines == len(lines) - len(set(lines))
        assert found[i].base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
    assert quality.judge_quality(nothing, labels).count() == 0
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for i, text, _ in rows:
        own = words(text)
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), name[i], name[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def near(a: tuple, b: tuple) -> bool:
    """Whether one word replaced, added or missing makes the lines equal."""
    if min(len(a), len(b)) < 4 or abs(len(a) - len(b)) > 1:
        return a == b
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_lines(docs, rows, nothing):
    known, gone, expected = {}, {}, {}
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            own = tuple(words(line))
            drop = bool(own) and (own in gone or any(near(own, x) for x in known))
            if own and own not in gone:
                gone[own] = drop
                known[own] = None
            if not drop:
                kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == expected
    assert line_dedup.dedup_lines(nothing).count() == 0


@pytest.mark.parametrize("n", [4, 7, 8, 9, 30])
def test_one_edit_at_any_length(spark, n):
    """Invented lines: one word replaced, added or missing is near at every length, a moved word or two edits never."""
    line = [f"w{k}" for k in range(n)]
    near_lines = [[*line[:k], "x", *line[k + 1 :]] for k in (0, n // 2, n - 1)] + [[*line[:k], "x", *line[k:]] for k in (0, n // 2, n)]
    near_lines += [line[:k] + line[k + 1 :] for k in (0, n // 2, n - 1)] if n > 4 else []
    far = [[*line[1:], line[0]], [line[n - 1], *line[: n - 1]], ["y", *line[1 : n - 1], "y"], [*line, "y", "y"]]
    for others, removed in ((near_lines, 1), (far, 0)):
        for other in others:
            assert near(tuple(line), tuple(other)) == bool(removed)
        pairs = [(2 * k + j, " ".join(f"{k}{w}" for w in text), "a", "b", 3) for k, other in enumerate(others) for j, text in enumerate((line, other))]
        found = line_dedup.dedup_lines(spark.createDataFrame(pairs, "doc_id long, text string, _doc_id string, _places string, _text_id int"))
        assert {r.doc_id: r.n_removed for r in found.collect()} == {i: removed * (i % 2) for i, *_ in pairs}
        assert found.columns == ["doc_id", "text", "_doc_id", "_places", "_text_id", "n_removed"]


def test_short_lines(spark):
    """Invented lines of one to seven words: copies go at any length, near copies from four words on."""
    texts = ["Les.\n\nAll rights reserved.\nread more about our news", "Les.\n\nAll rights  reserved.\nread more about the news\nAll rights waived."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("\nAll rights waived.", 3)}


@pytest.mark.parametrize("stretches", [1, 2000])
def test_repeated_passages(docs, rows, nothing, stretches, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    counts = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    expected = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if counts[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        expected[i] = sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g)
    found = repeated_passages.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_packing_and_token_files(spark, docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    ids = {i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    crc = lambda x: zlib.crc32(b"".join(n.to_bytes(4, "little") for n in x))
    pieces = sorted(packing.pack_documents(docs).collect())
    for r in pieces:
        assert crc(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    at = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 2048 and len(at) <= 1.1 * sum(at.values()) / 2048 + 1
    assert packing.pack_documents(nothing).count() == 0
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, tokenizer_json("byte_bpe_50k.json"), 0)
    found, before = token_files.read_token_files(spark, path).orderBy("doc_id").collect(), 0
    for r in found:
        assert (r.start, r.ids) == (before, ids[r.doc_id])
        before += r.n_tokens


def test_plan_pairs_large_pieces():
    runs = packing.plan_packing({60: 2, 40: 2, 70: 1, 30: 1, 10: 3}, capacity=100)
    assert runs["sequence"].nunique() <= 4 and runs["count"].sum() == 9


def test_benchmark_and_licenses(spark, docs, rows, nothing):
    item = words(rows[6][1])[5:35]
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(changed).upper().lower()), (None, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert {(6, 1), (7, 1), (6, 2), (7, 2)} <= found and all(6 <= i < 20 for i, _ in found)
    assert benchmark_leaks.find_leaks(nothing, benchmark).count() == 0
    text = "é intro. RELEASED under the MIT license, and more"
    marked = spark.createDataFrame([(1, text, ""), (2, None, ""), (3, "released under", "")], SCHEMA)
    (one,) = licenses.scan_licenses(marked).collect()
    assert (one.doc_id, one.license, text[one["first"] : one["last"]]) == (1, "MIT", "RELEASED under the MIT license")


def test_license_notices_and_texts(spark):
    """Invented files with real license texts: each text is named, and notices in a row are each found."""
    full = dict(licenses.all_templates()[-len(licenses.FULL_TEXTS) - 1 :])
    changed = {name: " ".join(w if k % 12 else "changed" for k, w in enumerate(text.split())) for name, text in full.items()}
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    credit = "Licensed under CC BY 4.0\n"
    cases = [(text, [name]) for name, text in changed.items()]
    cases += [(gpl, ["GPL-3.0"]), ("Released under an MIT License", ["MIT"]), (credit * 300, ["CC-BY-4.0"] * 300), ("Released under the MIT License. " * 2, ["MIT"] * 2)]
    cases += [("Released under the Other License", []), ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {i: [] for i in range(len(cases))}
    for r in licenses.scan_licenses(docs).collect():
        found[r.doc_id].append(r.license)
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_short_benchmark_items(spark):
    """Invented questions: of under eight words as they are, longer ones also with one word replaced."""
    items = ["What is the capital of Peru?", "Which of these four metals melts at the lowest temperature?", "Name the river that runs through the old town of Bern and seven more"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["So: what is the capital of Peru? What is the capital of Peru", "what is the capital of Chile", "Which of those four metals melts at the lowest temperature", "Which of those four metals melts at the highest temperature"]
    texts.append("Name a river that runs through the old town of Bern and seven more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in benchmark_leaks.find_leaks(docs, benchmark).collect())
    assert found == [(0, 0, 1, 0, 6, 6), (0, 0, 7, 0, 6, 6), (2, 1, 0, 0, 10, 9), (4, 2, 0, 0, 14, 13)]


def test_pipeline_decides_by_row(spark, tmp_path):
    """Invented rows with repeated and null ids: copies leave one row, and a leak drops only its own row."""
    pick = random.Random(5)
    prose = lambda: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(60))
    copied, leaking, clean, other = (prose() for _ in range(4))
    spark.createDataFrame([(1, leaking)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, copied), (1, copied), (1, other), (None, leaking), (None, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stages in (["line dedup"], ["near-duplicates"]):
        left = docs
        for name in [*stages, "benchmark decontamination"]:
            left = dict(corpus_pipeline.STAGES)[name](spark, left, str(tmp_path))
        assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, copied), (1, other), (0, clean)])


def test_passages_of_an_anchor_split_over_shards(spark, monkeypatch):
    """Invented near copies of many passages; the stretches of each anchor are dealt over several shards."""
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 1)
    pick = random.Random(8)
    texts = []
    for _ in range(40):
        passage = "".join(pick.choices("abcdefgh ", k=700))
        for at in pick.choices((100, 250, 400, 550), k=5):
            texts.append(passage[:at] + pick.choice("123456789") + passage[at + 1 :])
    counts = Counter(t[k : k + 400] for t in texts for k in range(301))
    expected = {i: len({k + j for k in range(301) if counts[t[k : k + 400]] > 1 for j in range(400)}) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated(docs).collect()} == expected


def test_pipeline_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    """A run that fails in its second stage and is started again does only that stage."""
    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def first(spark, docs, folder):
        calls.append("first")
        return docs.where("doc_id = 2")

    def second(spark, docs, folder):
        calls.append("second")
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert [tuple(r) for r in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()] == [(2, "two")]
    assert calls == ["first", "second", "second"]
