"""Fill-in-the-middle outputs against a plain version, and the round trip back."""

from __future__ import annotations

import hashlib
import random
import re

from meridian.llm.fill_in_middle import fill_in_middle, restored

SCHEMA = "doc_id long, text string, draw_0 string"


def expected(i, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return i, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_against_plain_version(spark):
    """Invented texts: null, empty, blank, very long ones, other scripts, whole and cut marks."""
    pick = random.Random(4)
    texts = [None, "", " ", "a", " a ", "a<P>b", "<P", "M>", "<M", ">", "<<S>>", "<X> <p>", "é ü 日本 語\r\n", "word " * 300_000, "x" * 3_000_000]
    texts += ["".join(pick.choices(["a", "ß", "<", ">", "P", "S", " ", "\n", " ", "𝄞"], k=pick.randint(0, 30))) for _ in range(600)]
    rows = [(i, t, "") for i, t in enumerate(texts * 2)] + [(None, "no id but words", ""), (5, "again", "")]
    found = restored(fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted((expected(i, t) for i, t, _ in rows), key=order)
    assert sorted(r.text for r in found) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert restored(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
