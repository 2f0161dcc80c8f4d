"""Find license texts in documents.

Hashes of adjacent words are taken from every license template, two words for short templates and three for others.
Longer templates are winnowed: of neighbouring hashes only the least is a fingerprint. Fingerprints are kept in an
inverted index, and a document's hits in it pick templates and places. There the template is aligned with the document
word by word within a band, which gives the matched share and the span, and what is left on both sides is searched again.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import ngrams, slices, words_of
from meridian.sources.tables import read_table

#: Licenses whose full terms are in ``license_texts``.
FULL_TEXTS = (
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
    "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "Unlicense",
)
_GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]
#: Notices and short texts by the name of their license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}") for name, kind, version in _GNU),
    *((name, f"under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation") for name, kind, version in _GNU),
    *(
        (
            name,
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            f" {kind} Public License as published by the Free Software Foundation, either version {version} of the"
            " License, or (at your option) any later version.",
        )
        for name, kind, version in _GNU
    ),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *(
        (f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}")
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
#: Templates of fewer words are short: they are indexed by pairs of words and must hold those that name the license.
SHORT = 20
#: How far, in words, an alignment may stray to either side of the hits.
BAND = 8
MIN_COVERAGE = 0.8
#: Of this many hashes in a row, one at least is a fingerprint. If a fifth of 16 or more words are replaced, four words in
#: a row are left somewhere. They hold two hashes of three words, so every such copy has a fingerprint of its template.
WINDOW = 2
SLOTS = 1 << 21
#: A cell of an alignment packs its score, matches and first word.
_SCORE, _MATCH = 1 << 42, 1 << 21


def all_templates() -> list[tuple[str, str]]:
    """Notices, identifier lines of source files and full texts, by the name of their license."""
    names = sorted({*FULL_TEXTS, *(name for name, _ in NOTICES)})
    full = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in FULL_TEXTS}
    # The terms of the Affero license are those of the general one under its own name, but for a section.
    full["AGPL-3.0"] = re.sub(r"(?i)\bGNU(\s+)General\b", r"GNU\1Affero General", full["GPL-3.0"])
    return [*NOTICES, *((name, f"SPDX-License-Identifier: {name}") for name in names), *full.items()]


def winnow(grams: list[int], window: int = WINDOW) -> list[int]:
    """Places of the fingerprints: in every ``window`` of neighbouring hashes, the rarest and then the least one."""
    counts = Counter(grams)
    spans = range(max(len(grams) - window + 1, min(len(grams), 1)))
    return sorted({min(range(k, min(k + window, len(grams))), key=lambda i: (counts[grams[i]], grams[i], -i)) for k in spans})


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Best local alignment with word ``i`` of the template near word ``i + shift``: matches, first and last word.

    An equal word counts 2; a differing, missing or added one costs 1. Of equal sums, that with more matches is best.
    """
    across = np.arange(2 * band + 1)
    row, best, last = np.zeros(len(across), np.int64), 0, 0
    steps = across * _SCORE
    for i, wanted in enumerate(template):
        first = i + shift - band
        low, high = max(first, 0), min(first + len(across), len(words))
        equal = np.zeros(len(across), bool)
        if low < high:
            equal[low - first : high - first] = words[low:high] == wanted
        cell = np.where(row > 0, row, np.maximum(across + first, 0)) + np.where(equal, 2 * _SCORE + _MATCH, -_SCORE)
        cell[:-1] = np.maximum(cell[:-1], row[1:] - _SCORE)
        cell = np.maximum.accumulate(cell + steps) - steps
        row = np.where(cell >= _SCORE, cell, 0)
        at = int(row.argmax())
        if row[at] // _MATCH > best // _MATCH:
            best, last = int(row[at]), first + at
    return best % _SCORE // _MATCH, best % _MATCH, last


def _ranges(shifts: list[int], length: int, least: int) -> list[tuple[int, int]]:
    """Ranges of shifts with at least ``least`` hits that may belong to copies of a template of ``length`` words.

    Hits are chained while their shifts lie close. Long chains are cut into ranges that overlap by more than a copy.
    """
    shifts, found, begin = sorted(shifts), [], 0
    step = max(4 * BAND, length)
    for end in range(1, len(shifts) + 1):
        if end < len(shifts) and shifts[end] - shifts[end - 1] <= BAND:
            continue
        low, high = shifts[begin], shifts[end - 1]
        for a in range(low, max(low, high - step) + 1, step):
            b = high if a + 2 * step >= high else a + 2 * step
            if bisect_left(shifts, b + 1) - bisect_left(shifts, a) >= least:
                found.append((a, b))
        begin = end
    return found


def _copies(template: np.ndarray, words: np.ndarray, shifts: tuple[int, int], least: float) -> list[tuple[int, int, int]]:
    """Matches, first and last word of every copy with ``least`` matches that begins within a range of shifts."""
    centre, band = sum(shifts) // 2, BAND + (shifts[1] - shifts[0] + 1) // 2
    wanted, found = template.tolist(), []
    rest = [(max(0, centre - band), min(len(words), centre + band + len(template)))]
    while rest:
        low, high = rest.pop()
        here = set(words[low:high].tolist()) if high - low >= least else ()
        if sum(w in here for w in wanted) < least:
            continue
        matched, first, last = align(template, words[low:high], centre - low, band)
        if matched >= least:
            found.append((matched, low + first, low + last))
        if matched:
            rest += [(low, low + first), (low + last + 1, high)]
    return found


def _best(rows: list[tuple]) -> list[tuple]:
    """Of found places that overlap in a text, the one with the most matched words less missing ones."""
    kept: dict[int, list[tuple]] = defaultdict(list)
    for _, row in sorted(rows, key=lambda r: (-r[0], -r[1][3], r[1][5] - r[1][4], r[1][2], r[1][4])):
        others = kept[row[0]]
        at = bisect_left(others, (row[5],))
        if not at or others[at - 1][1] <= row[4]:
            insort(others, (row[4], row[5], row))
    return [row for text in sorted(kept) for _, _, row in kept[text]]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every place where a document holds a license template.

    Returns ``doc_id``, ``license``, ``template`` (its number), ``coverage`` (the share of the template's words found
    there in order) and the characters ``first`` to ``last`` (exclusive) that hold them. Case and punctuation don't
    count. Of templates that fit the same place, the best one is returned. Short templates must also match in the words
    that name their license. Null and empty texts give no rows; repeated rows and ids are each scanned. Templates need
    two words; without any given, ``all_templates`` are looked for.
    """
    templates = templates or all_templates()
    known = words_of(pa.array([text for _, text in templates]), lower=True, punctuation=False)
    hashes = known.hashes()
    names = words_of(pa.array([name for name, _ in templates]), lower=True, punctuation=False)
    name_hashes = names.hashes()
    grams = {n: ngrams(hashes, known.bounds, n) for n in (2, 3)}
    index, wanted, telling, least = defaultdict(list), [], [], []
    for number, (a, b) in enumerate(zip(known.bounds[:-1], known.bounds[1:])):
        short = b - a < SHORT
        values, full = grams[2 if short else 3]
        own = values[a:b][full[a:b]].tolist()
        places = range(len(own)) if short else winnow(own)
        for k in places:
            index[own[k]].append((number, k))
        wanted.append(hashes[a:b])
        name = name_hashes[names.bounds[number] : names.bounds[number + 1]]
        telling.append(np.intersect1d(name, hashes[a:b]) if short else name[:0])
        # With a fifth of the words changed, about two fifths of the fingerprints remain.
        least.append(1 if short else max(1, len(places) // 10))
    slots = np.zeros(SLOTS, bool)
    slots[[x % SLOTS for x in index]] = True

    def scan(batches):
        for batch in slices(batches):
            words = words_of(batch.column("text"), lower=True, punctuation=False)
            own = words.hashes()
            near = defaultdict(list)
            for n in (2, 3):
                found, enough = ngrams(own, words.bounds, n)
                hits = np.flatnonzero(slots[found % np.uint64(SLOTS)] & enough)
                texts = np.searchsorted(words.bounds, hits, "right") - 1
                for place, text, gram in zip((hits - words.bounds[texts]).tolist(), texts.tolist(), found[hits].tolist()):
                    for number, at in index.get(gram, ()):
                        near[text, number].append(place - at)
            rows = []
            for (text, number), shifts in near.items():
                if len(shifts) < least[number]:
                    continue
                begin, size = words.bounds[text], len(wanted[number])
                inside = own[begin : words.bounds[text + 1]]
                for part in _ranges(shifts, size, least[number]):
                    for matched, first, last in _copies(wanted[number], inside, part, min_coverage * size):
                        if np.isin(telling[number], inside[first : last + 1]).all():
                            a, b = words.starts[begin + first], words.ends[begin + last]
                            rows.append((2 * matched - size, (text, templates[number][0], number, matched / size, int(a), int(b))))
            if rows:
                texts, *columns, first, last = zip(*_best(rows))
                letters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                begins = letters[words.text_bounds[list(texts)]]
                columns += [letters[list(first)] - begins, letters[list(last)] - begins]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts)), *map(pa.array, columns)],
                    ["doc_id", "license", "template", "coverage", "first", "last"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, template long, coverage double, first long, last long"
    )


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find license notices and texts in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
