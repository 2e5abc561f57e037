"""Scan the texts of an Arrow column with whole-array numpy operations.

Texts are handled in slices of about a megabyte, always whole documents, so that the arrays of a
slice stay small; one very long text is a slice of its own. A word's hash does not depend on where
it stands: prefix sums of byte codes times powers of an odd base give every word's polynomial at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Runs of more codes than this are hashed one by one.
LONG_RUN = 128
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at ASCII white space.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[32, *range(9, 14)]] = False
#: A random number for each byte, and the same with A-Z lower-cased.
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = CODES[LOWER]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Slice(NamedTuple):
    """Documents ``first`` to ``last`` (exclusive) of a column: their bytes and where each one starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Where words start and end in a slice, and which words (``bounds``) belong to each document."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def powers(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts in slices of about ``limit`` bytes; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, where, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: Slice, word_bytes: np.ndarray = SPACED_WORD) -> Words:
    """Runs of ``word_bytes``; none reaches from one document into the next."""
    size = len(part.data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = word_bytes[part.data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < size)]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, part.offsets))


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``codes[start:end]``, the same wherever the run stands.

    Long texts with equal polynomials modulo a power of two can be constructed, so long runs get a cryptographic hash.
    """
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_RUN):
        hashes[i] = int.from_bytes(blake2b(codes[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def hash_words(part: Slice, words: Words) -> np.ndarray:
    """Hash of each word with A-Z lower-cased."""
    return hash_runs(LOWER_CODES[part.data], words.starts, words.ends)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of many ranges one after another: ``starts[0]``, ``starts[0] + 1`` and so on."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
