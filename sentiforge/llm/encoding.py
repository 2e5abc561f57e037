"""Encode and decode texts with a SentencePiece model of the merge (BPE) type.

The encoder keeps an agenda of adjacent symbol pairs, ordered by the score of the piece that they
would form and then by position, and merges the best pair until no pair forms a piece. No piece of
such a model holds a space after another character, so a text falls into runs of spaces followed by
one word, which are encoded once and found again by a 64-bit hash. The new runs of a batch are encoded together: their agendas
are the rows of one matrix, and each round merges the best pair of every row. Long runs use a heap.
Each worker remembers frequent runs. Every new run is compared with the ``sentencepiece`` library; a
difference stops the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sentiforge.llm.text_arrays import CODES, hash_runs, ranges, slices

SPACE = "▁"
#: Runs that each worker remembers, and the characters of the longest run for the matrix.
KEPT_RUNS, LONGEST_ROW = 300_000, 64
#: Characters of text encoded together.
GROUP_CHARS = 1_000_000
_NEVER = np.float32(np.inf)


class PairAgendaEncoder:
    """Encodes texts exactly as the library does with the same model, without begin and end ids."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in range(size)
                    if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or len(self.bytes) != 256:
            raise ValueError("the model must have byte pieces, and no piece with a space after another character")
        # remembered runs: their hashes in order, where the ids of each begin in the list of all ids, and how many
        self.known = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.int32)
        self.decimals = [str(i) for i in range(size)]
        # the id of each character that is a piece, and of each ASCII character without one; -1: other characters
        self.characters = np.full(0x110000, -1, np.int32)
        for byte in range(128):
            self.characters[byte] = self.bytes[byte]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        # every pair of pieces that forms a piece, as left * size + right
        formed = sorted((self.ids[piece[:cut]] * size + self.ids[piece[cut:]], i) for piece, i in self.ids.items()
                        for cut in range(1, len(piece)) if piece[:cut] in self.ids and piece[cut:] in self.ids)
        self.size, self.pairs, self.formed = size, *(np.array(column, np.int64) for column in zip(*formed))
        self.formed_costs = np.array([-self.library.get_score(int(i)) for i in self.formed], np.float32)

    def merge_long(self, text: str) -> list[int]:
        """Ids of one run of text in which spaces are already marked."""
        symbols, costs = list(text), self.costs
        size = len(symbols)
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        agenda = [(cost, i, 2) for i in range(size - 1) if (cost := costs.get(symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            _, left, length = heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has merged with another symbol since
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = beyond = after[right]
            if beyond >= 0:
                before[beyond] = left
            for i, j in ((before[left], left), (left, beyond)):
                if i >= 0 and j >= 0 and (cost := costs.get(pair := symbols[i] + symbols[j])) is not None:
                    heappush(agenda, (cost, i, len(pair)))
        found: list[int] = []
        for symbol in filter(None, symbols):
            piece = self.ids.get(symbol)
            found.extend([self.bytes[b] for b in symbol.encode()] if piece is None else [piece])
        return found

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost and the id of the piece that each pair of symbols forms."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.formed_costs[at], _NEVER), self.formed[at]

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of symbols (filled up with -1) until no adjacent pair forms a piece."""
        done = np.empty_like(symbols)
        rows = np.arange(len(symbols))
        costs, pieces = self.look_up(symbols[:, :-1], symbols[:, 1:])
        columns = np.arange(symbols.shape[1])
        while len(rows):
            each = np.arange(len(rows))
            best = costs.argmin(axis=1)
            open_ = costs[each, best] < _NEVER
            done[rows[~open_]] = symbols[~open_]
            rows, symbols, costs, pieces, best = (x[open_] for x in (rows, symbols, costs, pieces, best))
            if not len(rows):
                break
            each = np.arange(len(rows))
            symbols[each, best] = pieces[each, best]
            moved = columns[None, :-1] > best[:, None]  # the merged pair's right symbol goes, the rest moves up
            symbols[:, :-1] = np.where(moved, symbols[:, 1:], symbols[:, :-1])
            symbols[:, -1] = -1
            costs[:, :-1] = np.where(moved[:, :-1], costs[:, 1:], costs[:, :-1])
            pieces[:, :-1] = np.where(moved[:, :-1], pieces[:, 1:], pieces[:, :-1])
            costs[:, -1] = _NEVER
            for at in (np.maximum(best - 1, 0), np.minimum(best, symbols.shape[1] - 2)):
                costs[each, at], pieces[each, at] = self.look_up(symbols[each, at], symbols[each, at + 1])
        return done

    def encode_runs(self, text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of runs that follow each other in ``text``, ``sizes`` bytes each, and how many each run has."""
        raw = np.frombuffer(text, np.uint8)
        byte_starts = np.cumsum(sizes) - sizes
        points = np.frombuffer(text.decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols = self.characters[points]
        lengths = np.add.reduceat((raw & 0xC0) != 0x80, byte_starts, dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        alone = (np.add.reduceat(symbols < 0, starts) > 0) | (lengths > LONGEST_ROW)
        counts = np.zeros(len(sizes), np.int64)
        groups = []
        for width in (4, 8, 16, 32, LONGEST_ROW):
            group = np.flatnonzero(~alone & (lengths <= width) & (lengths > (width // 2 if width > 4 else 0)))
            if len(group):
                columns = np.arange(width)
                inside = columns < lengths[group, None]
                merged = self.merge_rows(np.where(inside, symbols[np.where(inside, starts[group, None] + columns, 0)], -1))
                counts[group] = (merged >= 0).sum(axis=1)
                groups.append((group, merged[merged >= 0]))
        for i in np.flatnonzero(alone):
            run = text[byte_starts[i]:byte_starts[i] + sizes[i]].decode().replace(" ", SPACE)
            ids = np.array(self.merge_long(run), np.int32)
            counts[i] = len(ids)
            groups.append((np.array([i]), ids))
        found = np.empty(int(counts.sum()), np.int32)
        first = np.cumsum(counts) - counts
        for group, ids in groups:
            found[ranges(first[group], counts[group])] = ids
        return found, counts

    def check(self, text: bytes, sizes: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
        """Compare with the library, many runs in one text; the first space of a text is not written."""
        ends, last = np.cumsum(sizes), np.cumsum(counts)
        cuts = [*range(63, len(sizes) - 1, 64), len(sizes) - 1]
        texts = np.split(np.frombuffer(text, np.uint8), ends[cuts[:-1]])
        own = np.split(found, last[cuts[:-1]])
        for part, ids, expected in zip(texts, own, self.library.encode([x.tobytes()[1:].decode() for x in texts], num_threads=1)):
            if ids.tolist() != expected:
                raise ValueError(f"the library encodes {part.tobytes().decode()!r} differently")

    def remember(self, hashes: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
        """Add runs to those that this worker knows."""
        first = np.cumsum(counts) - counts + len(self.known_ids)
        joined = [np.concatenate(pair) for pair in zip(self.known, (hashes, first, counts))]
        order = np.argsort(joined[0])
        self.known = tuple(column[order] for column in joined)
        self.known_ids = np.concatenate([self.known_ids, found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin and end."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
        (part,) = slices(texts, 1 << 62)
        if not len(part.data):
            return np.empty(0, np.int32), np.zeros(len(part.offsets), np.int64)
        space = part.data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(part.data))
        hashes, example, which = np.unique(hash_runs(CODES[part.data], starts, ends), return_index=True, return_inverse=True)
        known, known_first, known_counts = self.known
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        old = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        begin, counts = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        begin[old], counts[old] = known_first[at[old]], known_counts[at[old]]
        ids = self.known_ids
        if not old.all():
            example = example[~old]
            sizes = (ends - starts)[example]
            text = part.data[ranges(starts[example], sizes)].tobytes()
            found, new_counts = self.encode_runs(text, sizes)
            blank = space[ends[example] - 1]  # spaces at the end of a text would join the next run's
            keep = np.repeat(~blank, sizes), np.repeat(~blank, new_counts)
            if not blank.all():
                self.check(np.frombuffer(text, np.uint8)[keep[0]].tobytes(), sizes[~blank], found[keep[1]], new_counts[~blank])
            begin[~old] = len(ids) + np.cumsum(new_counts) - new_counts
            counts[~old] = new_counts
            ids = np.concatenate([ids, found])
            if len(known) < KEPT_RUNS:
                self.remember(hashes[~old], found, new_counts)
        ends = np.append(0, np.cumsum(counts[which]))
        return ids[ranges(begin[which], counts[which])], ends[np.searchsorted(starts, part.offsets)]


_encoders: dict[str, PairAgendaEncoder] = {}


def encoder_for(model: bytes) -> PairAgendaEncoder:
    """This worker's encoder for the model; it stays for later tasks."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _encoders:
        _encoders[name] = PairAgendaEncoder(model)
    return _encoders[name]


def grouped(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in groups of whole texts, each of about ``GROUP_CHARS`` bytes."""
    for part in slices(batch.column("text"), GROUP_CHARS):
        yield batch.slice(part.first, part.last - part.first)


def encode_texts(documents: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again and describe both.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` (of the decoded
    text in UTF-8) and, if ``with_ids``, ``ids`` and ``decoded``. A null text counts as empty and has no
    ids. Repeated rows stay repeated. The driver reads the model file and sends it to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model)
        for batch in batches:
            for part in grouped(batch):
                numbers, bounds = encoder.encode(part.column("text"))
                ids = [numbers[start:end].tolist() for start, end in zip(bounds[:-1], bounds[1:])]
                joined = [hashlib.sha256(",".join([encoder.decimals[i] for i in own]).encode()).hexdigest() for own in ids]
                decoded = encoder.library.decode(ids)
                columns = [part.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(joined, pa.string()),
                           pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string())]
                if with_ids:
                    columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(
        encode, schema + (", ids array<int>, decoded string" if with_ids else ""))
