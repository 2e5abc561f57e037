"""Rearrange documents so that a model learns to fill in a missing middle, and restore them again.

A document is cut at two line ends into prefix, middle and suffix. Its text leaves the scan in pieces of whole lines,
each with the place it has in the output. One shuffle by document with a sort by place brings the pieces into the
order of the output, where they are read one after another, so that no text has to be held as a whole. The pieces are
then sorted back, inside the same partitions, to restore the document from its output.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sentiforge.llm.text_arrays import Slice, slices

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
#: The order in which each form shows the parts.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The order of the parts in the document.
SOURCE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Lines are put together to pieces of about so many bytes, and longer lines are cut.
PIECE_BYTES = 1 << 18
#: Pieces are handed on in batches of about so many bytes.
BATCH_BYTES = 1 << 22


class Cut(NamedTuple):
    """How a document is rearranged: its lines, its form and the bytes at which prefix and middle end."""

    lines: int
    form: str
    prefix_end: int
    middle_end: int


def cut_document(key: str, text: bytes, ends: np.ndarray, percent: int, percent_spm: int) -> Cut:
    """Cut after two random lines, given where lines end; ``key`` decides all draws."""
    first, second, any_, which = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or any_ % 100 >= percent or any(marker in text for marker in MARKERS):
        return Cut(len(ends), "plain", len(text), len(text))
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    starts = [0, *ends[[low - 1, high - 1]].tolist()]
    return Cut(len(ends), "spm" if which % 100 < percent_spm else "psm", starts[1] if low else 0, starts[2] if high else 0)


def cut_pieces(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """``text[start:end]`` in pieces that end with a line, or inside a line that is too long for one."""
    while end - start > PIECE_BYTES:
        at = int(np.searchsorted(ends, start + PIECE_BYTES, "right")) - 1
        stop = int(ends[at]) if at >= 0 and ends[at] > start else start + PIECE_BYTES
        yield text[start:stop]
        start = stop
    yield text[start:end]


def rearranged(part: Slice, keys: list, seed: int, percent: int, percent_spm: int) -> Iterator[tuple]:
    """(document, place, piece, lines, form, prefix_chars, middle_chars); only a document's first piece describes it."""
    whole, breaks = part.data.tobytes(), np.flatnonzero(part.data == 10) + 1
    bounds = np.searchsorted(breaks, part.offsets, "right")
    for i, key in enumerate(keys):
        start, end = part.offsets[i:i + 2].tolist()
        text, ends = whole[start:end], breaks[bounds[i]:bounds[i + 1]] - start
        if text and not text.endswith(b"\n"):
            ends = np.append(ends, len(text))
        cut = cut_document(f"{seed}:{'' if key is None else key}", text, ends, percent, percent_spm)
        spans = {PREFIX: (0, cut.prefix_end), MIDDLE: (cut.prefix_end, cut.middle_end), SUFFIX: (cut.middle_end, len(text))}
        chars = [None, None] if cut.form == "plain" else [len(text[slice(*spans[x])].decode()) for x in (PREFIX, MIDDLE)]
        place = 0
        for marker in ORDERS.get(cut.form, (PREFIX,)):  # a plain document is all prefix
            for number, piece in enumerate(cut_pieces(text, ends, *spans[marker])):
                described = (None, None, None, None) if place else (cut.lines, cut.form, *chars)
                yield i, place, piece if number or cut.form == "plain" else marker + piece, *described
                place += 1


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches, each with about ``BATCH_BYTES`` in the column ``piece``."""
    held, size, piece = [], 0, schema.get_field_index("piece")
    for row in rows:
        held.append(row)
        size += len(row[piece] or b"") + 64
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*held), schema.types)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, a few at a time turned into Python values."""
    for batch in batches:
        for first in range(0, len(batch), 64):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, 64).columns))


def read_outputs(rows: Iterable[tuple], with_text: bool) -> Iterator[tuple]:
    """Read every output from its pieces in order: each piece with its place in the document, then a row that sums up.

    Only the output's markers and its form say where a piece belongs.
    """
    for _, pieces in groupby(rows, itemgetter(0)):
        digest, kept, part, number = hashlib.sha256(), [], 0, 0
        for row, place, piece, *described in pieces:
            if not place:
                description = described
            digest.update(piece)
            if with_text:
                kept.append(piece)
            if description[2] != "plain" and piece[:3] in SOURCE:
                part, number, piece = SOURCE[piece[:3]], 0, piece[3:]
            yield row, part, number, piece, None, None, None, None, None, None
            number += 1
        yield row, len(SOURCE), 0, b"".join(kept) if with_text else None, *description, digest.hexdigest()


def restore_documents(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The description of every document with a digest of its text, rebuilt from pieces in their old order."""
    digest = hashlib.sha256()
    for _, part, _, piece, *described in rows:
        if part < len(SOURCE):
            digest.update(piece)
        else:
            yield *described, digest.hexdigest(), piece
            digest = hashlib.sha256()


def fill_in_middle(documents: DataFrame, percent: int = 100, percent_spm: int = 50, seed: int = 7,
                   with_text: bool = True) -> DataFrame:
    """Rearrange every whole text: ``psm`` shows prefix, suffix and middle, ``spm`` suffix, prefix and middle.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``percent`` of the documents are rearranged, and
    ``percent_spm`` of those become ``spm``; ``seed`` and ``doc_id`` decide it, and where lines are cut. Documents that
    are empty or hold a marker stay ``plain``. Returns one row per input row: ``doc_id``, ``n`` (lines), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output_sha256``, ``restored_sha256`` (of the document as
    rebuilt from its output) and, if ``with_text``, ``output``. A null text counts as empty, a null ``doc_id`` as an
    empty one. Repeated rows stay repeated.
    """
    kind = documents.schema["doc_id"].dataType
    describe = f"doc_id {kind.simpleString()}, n long, form string, prefix_chars long, middle_chars long"
    arrow = [("doc_id", to_arrow_type(kind)), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
             ("middle_chars", pa.int64())]
    piece, digests = ("piece", pa.binary()), [("output_sha256", pa.string()), ("restored_sha256", pa.string())]
    sent = pa.schema([("row", pa.int64()), ("place", pa.int32()), piece, *arrow])
    read = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), piece, *arrow, digests[0]])
    restored = pa.schema([*arrow, *digests, piece])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in slices(batch.column("text")):
                    ids, numbers = (batch.column(x).slice(part.first, part.last - part.first).to_pylist() for x in ("doc_id", "row"))
                    for i, place, text, *described in rearranged(part, ids, seed, percent, percent_spm):
                        yield numbers[i], place, text, None if place else ids[i], *described
        yield from in_batches(rows(), sent)

    pieces = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        send, f"row long, place int, piece binary, {describe}")
    in_order = pieces.repartition("row").sortWithinPartitions("row", "place")
    outputs = in_order.mapInArrow(lambda batches: in_batches(read_outputs(rows_of(batches), with_text), read),
                                  f"row long, part int, place int, piece binary, {describe}, output_sha256 string")
    # the pieces of a document are still in one partition, so sorting them back needs no further shuffle
    found = outputs.sortWithinPartitions("row", "part", "place").mapInArrow(
        lambda batches: in_batches(restore_documents(rows_of(batches)), restored),
        f"{describe}, output_sha256 string, restored_sha256 string, piece binary")
    return found.withColumn("output", F.col("piece").cast("string")).drop("piece") if with_text else found.drop("piece")
