"""Format conversations for training, and prove for every turn that the formatted text can be read back.

A turn is rendered and parsed again by the format's grammar. Where the parser doesn't recover the turn, because its
texts hold control strings, these are escaped, until what is recovered equals the source. Formatted turns are read
back one after another, in one stream for each partition, so that a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ESCAPE = "\\"


class FormattedTurn(NamedTuple):
    """A turn's part of the training text, and where its own text starts and ends in it."""

    formatted: str
    start: int
    end: int


class ChatFormat:
    """A grammar in which every turn is ``begin`` role ``body`` text ``end``.

    ``reserved`` are further strings that a tokenizer takes as control tokens; the grammar allows them nowhere, so
    they are escaped too. An escaped string has a backslash more after its first character. Control strings must have
    two characters at least, and none may hold the first character of any other one behind its own first.
    """

    def __init__(self, begin: str = "<|im_start|>", body: str = "<|im_sep|>", end: str = "<|im_end|>",
                 reserved: Iterable[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")):
        self.begin, self.body, self.end = self.turn = begin, body, end
        controls = sorted({begin, body, end, *reserved}, key=lambda x: (-len(x), x))
        openers = {x[:1] for x in controls} | {ESCAPE}
        if len({begin, body, end}) < 3 or any(len(x) < 2 or x[0] == ESCAPE or openers & set(x[1:]) for x in controls):
            raise ValueError("control strings must differ, and may hold no other one's first character or backslash")
        self.controls = controls

    @cached_property
    def control(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.controls)) + ")")

    @cached_property
    def escapable(self) -> re.Pattern:
        """A control string, with any number of backslashes after its first character."""
        return re.compile("|".join(rf"(?<={re.escape(x[0])})(?=\\*{re.escape(x[1:])})" for x in self.controls))

    @cached_property
    def escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(x[0])})\\(?=\\*{re.escape(x[1:])})" for x in self.controls))

    def escape(self, text: str) -> str:
        return self.escapable.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)

    def parse(self, formatted: str) -> list[tuple[str, str]] | None:
        """Role and text of every turn, or None if ``formatted`` isn't made of whole turns."""
        parts = self.control.split(formatted)  # texts and control strings in turn
        count = len(parts) // 6
        if parts[1::2] != list(self.turn) * count or any(parts[::6]):
            return None
        return [(self.unescape(role), self.unescape(text)) for role, text in zip(parts[2::6], parts[4::6])]

    def format_turn(self, role: str, text: str) -> FormattedTurn:
        """Render a turn; escape its role and text until the parser recovers both."""
        shown_role, shown = role, text
        while True:
            start = len(self.begin) + len(shown_role) + len(self.body)
            formatted = f"{self.begin}{shown_role}{self.body}{shown}{self.end}"
            if self.parse(formatted) == [(role, text)]:
                return FormattedTurn(formatted, start, start + len(shown))
            escaped = self.escape(shown_role), self.escape(shown)
            if escaped == (shown_role, shown):
                raise ValueError(f"no escape makes this turn readable: {text[:80]!r}")
            shown_role, shown = escaped


def format_conversations(turns: DataFrame, chat_format: ChatFormat | None = None, learned: str = "assistant") -> DataFrame:
    """The part of each turn in its conversation's training text, with the span that counts in the loss.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns one row per input row:
    ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end`` (characters of ``formatted``; null unless the
    role is ``learned``). A conversation is its parts ordered by ``turn``, one after another. A null role or text
    counts as empty. Repeated rows stay repeated.
    """
    chat_format = chat_format or ChatFormat()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = ([value or "" for value in batch.column(x).to_pylist()] for x in ("role", "text"))
            shown = [chat_format.format_turn(*pair) for pair in zip(roles, texts)]
            spans = [(x.start, x.end) if role == learned else (None, None) for role, x in zip(roles, shown)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([x.formatted for x in shown], pa.string()),
                 *(pa.array(column, pa.int64()) for column in zip(*spans))], names)

    names = ["conv_id", "turn", "formatted", "loss_start", "loss_end"]
    keys = ", ".join(f"{x} {turns.schema[x].dataType.simpleString()}" for x in names[:2])
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        render, f"{keys}, formatted string, loss_start long, loss_end long")


def read_conversation(parts: Iterable[tuple], chat_format: ChatFormat) -> tuple:
    """Counts and digests of one conversation, read from its formatted parts alone."""
    turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for _, formatted, start, end in parts:
        chars += len(formatted)
        for role, text in chat_format.parse(formatted):
            turns.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        if start is not None:
            learned = chat_format.unescape(formatted[start:end])
            loss.update(learned.encode())
            loss_chars += len(learned)
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def read_back(formatted: DataFrame, chat_format: ChatFormat | None = None) -> DataFrame:
    """One row per conversation, read from what :func:`format_conversations` returned.

    ``n_turns``; ``turns_sha256`` of role, line end, text and line end of every turn; ``loss_chars`` and
    ``loss_sha256`` of all text that counts in the loss; ``formatted_chars``. Turns without a number come last, and
    turns of the same number in the order of their formatted text. Rows with a null ``conv_id`` are one conversation.
    """
    chat_format = chat_format or ChatFormat()
    kind = formatted.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                yield from zip(*(column.to_pylist() for column in batch.slice(first, 256).columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, *read_conversation(parts, chat_format)) for key, parts in groupby(rows(batches), itemgetter(0)))
        for some in iter(lambda: list(islice(found, 1024)), []):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), schema.types)], schema=schema)

    in_order = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "formatted")
                .select("conv_id", "formatted", "loss_start", "loss_end"))
    return in_order.mapInArrow(read, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
