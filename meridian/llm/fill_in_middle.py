"""Rewrite texts for fill-in-the-middle training: prefix, middle and suffix in another order, between marks.

A batch of texts is one row of bytes. Every text falls into three parts; each part moves by one distance, noted where
the part begins as the difference from the part before. Summed up, the differences give each byte its new place, to
which one scatter moves them all. To restore texts, the marks tell the parts, and a gather fetches the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import _BLANK, slices, text_bytes
from meridian.sources.tables import read_table

#: Marks before prefix, suffix and middle. Texts that hold one stay plain.
MARKS = b"<P>", b"<S>", b"<M>"
#: Order of the parts in each form: 0 prefix, 1 suffix, 2 middle.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
_WIDTH = 3


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and kind of each mark."""
    if len(data) < _WIDTH:
        return (np.zeros(0, np.int64),) * 3
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    kind = np.full(256, -1)
    kind[[m[1] for m in MARKS]] = range(3)
    found = kind[data[at + 1]]
    text = np.searchsorted(bounds, at, "right") - 1
    own = (found >= 0) & (at + _WIDTH <= bounds[text + 1])
    return at[own], text[own], found[own]


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units begin: words, each with the white space before it, and white space at a text's end."""
    blank = _BLANK[data]
    return np.union1d(np.flatnonzero(blank[1:] & ~blank[:-1]) + 1, bounds[:-1][np.diff(bounds) > 0]).astype(np.int64)


def _moves(starts: np.ndarray, lengths: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Distance that each of ``size`` bytes moves, for parts in rising order that go to ``places``."""
    used = lengths > 0
    moves = places[used] - starts[used]
    steps = np.zeros(size, np.int64)
    steps[starts[used]] = np.diff(moves, prepend=0)
    return np.cumsum(steps)


def _layout(lengths: np.ndarray, forms: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the three parts of each text and their marks go; ``lengths`` are of prefix, suffix and middle."""
    parts, marks = np.zeros_like(lengths), np.zeros_like(lengths)
    for form, order in enumerate(ORDERS.values(), 1):
        rows, at = np.flatnonzero(forms == form), begins[forms == form].copy()
        for part in order:
            marks[rows, part], parts[rows, part] = at, at + _WIDTH
            at += _WIDTH + lengths[rows, part]
    plain = forms == 0
    parts[plain] = begins[plain, None] + np.c_[np.zeros(plain.sum(), np.int64), lengths[plain, 0] + lengths[plain, 2], lengths[plain, 0]]
    return parts, marks


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))


def transform(column: pa.Array, draws: np.ndarray, rate: int, spm_rate: int) -> list[pa.Array]:
    """Units, form, characters of prefix and middle, and the output of each text; ``draws`` has four numbers for each."""
    data, bounds = text_bytes(column)
    starts = unit_starts(data, bounds)
    first = np.searchsorted(starts, bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    edges = np.r_[starts, len(data)][np.minimum(first[:-1, None] + cuts, len(starts))]
    edges = np.c_[bounds[:-1], np.minimum(edges, bounds[1:, None]), bounds[1:]]
    marked = np.bincount(_marks(data, bounds)[1], minlength=len(n)) > 0
    forms = np.where((n == 0) | marked | (draws[:, 2] % 100 >= rate), 0, np.where(draws[:, 3] % 100 < spm_rate, 2, 1))
    lengths = np.diff(edges, axis=1)[:, [0, 2, 1]]
    new_bounds = np.r_[0, np.cumsum(np.diff(bounds) + np.where(forms > 0, 3 * _WIDTH, 0))]
    parts, marks = _layout(lengths, forms, new_bounds[:-1])
    out = np.empty(new_bounds[-1], np.uint8)
    out[np.arange(len(data)) + _moves(edges[:, :3].ravel(), lengths[:, [0, 2, 1]].ravel(), parts[:, [0, 2, 1]].ravel(), len(data))] = data
    for part, mark in enumerate(MARKS):
        out[marks[forms > 0, part][:, None] + np.arange(_WIDTH)] = np.frombuffer(mark, np.uint8)
    letters = np.r_[0, np.cumsum(data & 0xC0 != 0x80)][edges]
    chars = [pa.array(np.diff(letters, axis=1)[:, k], mask=forms == 0) for k in (0, 1)]
    names = pa.array(["plain", *ORDERS]).take(pa.array(forms))
    return [pa.array(n), names, *chars, _strings(out, new_bounds)]


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts from which :func:`transform` made ``outputs``."""
    data, bounds = text_bytes(outputs)
    form = np.zeros(len(forms), np.int64)
    for k, name in enumerate(ORDERS, 1):
        form[np.asarray(forms.to_numpy(zero_copy_only=False) == name, bool)] = k
    at, text, kind = _marks(data, bounds)
    used = form[text] > 0
    marks = np.zeros((len(form), 3), np.int64)
    marks[text[used], kind[used]] = at[used]
    ends = np.repeat(bounds[1:, None], 3, axis=1)
    for k, order in enumerate(ORDERS.values(), 1):
        for part, following in zip(order, order[1:]):
            ends[form == k, part] = marks[form == k, following]
    begins = marks + _WIDTH
    lengths = np.where(form[:, None] > 0, ends - begins, 0)[:, [0, 2, 1]]
    begins = begins[:, [0, 2, 1]]
    plain = form == 0
    begins[plain, 0], lengths[plain, 0] = bounds[:-1][plain], np.diff(bounds)[plain]
    flat = lengths.ravel()
    old_starts = np.cumsum(flat) - flat
    size = int(flat.sum())
    whole = data[np.arange(size) + _moves(old_starts, flat, begins.ravel(), size)]
    return _strings(whole, np.r_[0, np.cumsum(lengths.sum(axis=1))])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Cut each text at two places and put its parts into another order.

    A unit is a word with the white space before it, or white space at the end. Returns ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``. About ``rate`` per cent of the texts change; of
    these, ``spm_rate`` per cent have the suffix first (spm), others the prefix (psm). Cuts and forms depend on the
    seed and ``doc_id`` alone, so repeated ids get the same draws. A null id counts as empty text in them. Null and
    empty texts, and texts that hold a mark, stay plain; null becomes empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers = np.stack([np.asarray(batch.column(f"draw_{k}")) for k in range(4)], axis=1)
            found = transform(batch.column("text"), numbers, rate, spm_rate)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found[:-1], found[-1].cast(pa.string())], names)

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(changed: DataFrame) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form``, to rows of :func:`fill_in_middle`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            whole = restore(batch.column("output"), batch.column("form")).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, whole], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changed.schema.fields)
    return changed.mapInArrow(run, f"{fields}, text string")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change all documents, restore them from the output, and return both as their SHA-256."""
    both = restored(fill_in_middle(read_table(spark, folder, "documents")))
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
