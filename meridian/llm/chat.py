"""Chat formatting with templates that are known only by what they print.

A template is any function from a list of (role, text) turns to a string. Each conversation is rendered turn by
turn: what one more turn adds to the output is that turn's piece. Where the output so far changes as well, the
template rewrites history, and the turn is marked. A stand-in text shows where a turn's own text lies in its piece.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]
#: A private-use character that stands for a turn's text.
STAND_IN = "\ue000"
_TURN = re.compile(r"### ((?:[^\\:]+|\\.)*+): ((?:[^\\<]+|\\.|<(?!/turn>))*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)
PIECE = "conv_id long, position long, start long, piece string, text_start long, text_end long, in_loss boolean, rewritten boolean"


def marked_turns(turns: list[tuple[str, str]]) -> str:
    r"""A template with ``### role: text</turn>`` per turn; a backslash stands before such marks inside texts."""
    role_marks, text_marks = re.compile(r"\\|:"), re.compile(r"\\|###|</turn>")
    mark = lambda found: "\\" + found[0]
    return "".join(f"### {role_marks.sub(mark, role)}: {text_marks.sub(mark, text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``marked_turns`` printed; raises ValueError for other text."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        turns.append((_ESCAPED.sub(r"\1", found[1]), _ESCAPED.sub(r"\1", found[2])))
        at = found.end()
    return turns


class _Conversation:
    """Renders one more turn at a time after the last ``lookback`` ones."""

    def __init__(self, template: Template, lookback: int | None):
        self.template, self.turns, self.position, self.length = template, deque(maxlen=lookback), 0, 0

    def add(self, role: str, text: str, loss_role: str) -> tuple:
        history = list(self.turns)
        before = self.template(history)
        after = self.template([*history, (role, text)])
        trial = self.template([*history, (role, STAND_IN)])
        same = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        start = self.length - len(before) + same
        head = trial.rfind(STAND_IN)
        tail = len(after) - (len(trial) - head - 1)
        found = head >= same and after[:head] == trial[:head] and after[tail:] == trial[head + 1 :]
        row = (self.position, start, after[same:], head - same if found else None, tail - same if found else None, found and role == loss_role, same < len(before))
        self.length, self.position = start + len(after) - same, self.position + 1
        self.turns.append((role, text))
        return row


def format_chats(turns: DataFrame, template: Template, lookback: int | None = None, loss_role: str = "assistant") -> DataFrame:
    """Render conversations; one row per turn with its ``piece`` and the piece's ``start`` in the formatted text.

    ``text_start`` and ``text_end`` bound the turn's text within its piece (null if the template changes or drops
    it); ``in_loss`` marks texts to learn from. ``lookback`` says how many earlier turns a template heeds; by
    default all, which takes time in the square of a conversation's turns. Turns follow their number, those without one come last; repeated
    numbers follow role and text. Null roles and texts count as empty; rows without ``conv_id`` are one conversation.
    A task reads its conversations as a stream and holds ``lookback`` turns, so a conversation may be of any length.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv != current:
                    current, state = conv, _Conversation(template, lookback)
                rows.append((conv, *state.add(role, text, loss_role)))
            yield from _batches(rows, PIECE)

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    )
    return ordered.mapInArrow(render, PIECE)


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [x.split() for x in schema.split(", ")]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], [n for n, _ in fields])


def chat_digests(pieces: DataFrame) -> DataFrame:
    """Read ``marked_turns`` back from the output of ``format_chats`` and sum up each conversation.

    Takes the rows as ``format_chats`` returns them, each conversation's together and in order. Returns the number
    of turns, the SHA-256 of all roles and texts, characters and SHA-256 of the texts to learn from, and the
    formatted text's length.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n = None, 0
        close = lambda: (current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                if not n or x["conv_id"] != current:
                    if n:
                        rows.append(close())
                    current, n, turns, loss, loss_chars, chars = x["conv_id"], 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                for role, text in read_turns(x["piece"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                if x["in_loss"]:
                    text = _ESCAPED.sub(r"\1", x["piece"][x["text_start"] : x["text_end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars = x["start"] + len(x["piece"])
            yield from _batches(rows, schema)
        if n:
            yield from _batches([close()], schema)

    return pieces.mapInArrow(sum_up, schema)


def chat_summary(turns: DataFrame) -> DataFrame:
    """Format conversations with marked turns and return what reading them back gives."""
    return chat_digests(format_chats(turns, marked_turns, lookback=1))
