"""Where texts are cut into words with their white space."""

from __future__ import annotations

import pyarrow as pa
import pytest

from meridian.llm.tokens import word_cuts
from meridian.llm.words import text_bytes


@pytest.mark.parametrize("texts, cuts", [(["a b", "", None, " c"], [0, 1, 3]), (["x", "y  z\n"], [0, 1, 2, 5]), (["", None], []), ([], [])])
def test_each_text_and_word_begins_once(texts, cuts):
    assert word_cuts(*text_bytes(pa.array(texts, pa.string()))).tolist() == cuts
