"""Token ids of whole columns of texts, by a tokenizer of the ``tokenizers`` library.

Tokenizers cut texts at white space before they merge anything, so a text's ids are the ids of its words, each
with the white space before it. Words repeat; each task encodes a word once and looks it up from then on.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from meridian.llm.words import hash_spans, text_bytes

#: Words that a worker remembers before it starts afresh.
CACHED_WORDS = 1_500_000
#: New words that are encoded as one text.
JOINED_WORDS = 50
_BLANKS = " \t\n\v\f\r"
#: Byte-level vocabularies write the blanks as these signs.
_NO_BLANKS = {256 + ord(b): None for b in _BLANKS}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def word_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin with their white space; no run of white space is cut, whether ASCII or not."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    solid = (data > 32) & (data != 127)
    for back, leads in ((1, (0xC2,)), (2, (0xE1, 0xE2, 0xE3))):  # first bytes of all other white space
        solid[back:] &= ~np.isin(data[: len(data) - back], leads)
    cut = np.zeros(len(data), bool)
    cut[1:] = blank[1:] & solid[:-1]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer with the words it has met."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes of text that each token stands for, white space aside.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(suffix).translate(_NO_BLANKS))
        self._forget()

    def _forget(self) -> None:
        self.known = pd.Index(np.zeros(0, np.uint64))
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of each text's."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _joined_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_ids`, for ASCII words that begin with white space: many are encoded as one text.

        The bytes that tokens stand for tell where each word ends. If they don't add up, words are encoded singly.
        """
        ids, _ = self._ids(["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)])
        ends = np.cumsum(np.fromiter((len(w.strip(_BLANKS)) for w in words), np.int64, len(words)))
        reached = np.cumsum(self.sizes[ids])
        last = np.searchsorted(reached, ends)
        if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all() and last[-1] == len(ids) - 1:
            return ids, np.diff(last, prepend=-1)
        return self._ids(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.fromiter((w.isascii() and w[0] in _BLANKS and w[-1] not in _BLANKS for w in words), bool, len(words))
        for chosen, encode in ((plain, self._joined_ids), (~plain, self._ids)):
            rows = np.flatnonzero(chosen)
            ids, lengths = encode([words[i] for i in rows])
            self.ids = np.r_[self.ids, ids]
            self.bounds = np.r_[self.bounds, self.bounds[-1] + np.cumsum(lengths)]
            self.known = pd.Index(np.r_[self.known.to_numpy(), hashes[rows]])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, ``end_id`` after each text, and the bounds of each text's ids."""
        data, bounds = text_bytes(column)
        starts = word_cuts(data, bounds)
        ends = np.r_[starts[1:], len(data)] if len(starts) else starts
        codes, hashes = pd.factorize(hash_spans(data, starts, ends))
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(self.known.get_indexer(hashes) < 0)
        if len(new):
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
            self._learn(hashes[new], words.take(pa.array(first[new])).to_pylist())
        rows = self.known.get_indexer(hashes)[codes]
        lengths = np.diff(self.bounds)[rows]
        placed = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.repeat(self.bounds[rows] - placed[:-1], lengths) + np.arange(placed[-1])]
        text_ends = placed[np.searchsorted(starts, bounds)]
        return np.insert(ids, text_ends[1:], end_id), text_ends + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file's text."""
    return Encoder(spec)
