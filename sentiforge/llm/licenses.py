"""Find licence notices in texts, also when a few letters differ.

A notice with up to k wrong letters, cut into k + 1 pieces, holds at least one piece unchanged. All
pieces of all notices are searched for in one pass; around each hit the ``regex`` library looks for
the whole notice with at most k errors and tells where it lies. Fixed phrases are found word by word.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Fixed phrases and their labels; they count only when spelled exactly.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: The wording of common short notices, as lower-case words, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under the creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
#: Letters of a notice for each error that it may have.
LETTERS_PER_ERROR = 12
#: A-Z become lower-case; every other ASCII character that isn't a letter or digit becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class NoticeFinder:
    """Searches texts of lower-case words with single spaces between them and at both ends."""

    def __init__(self, notices: dict[str, str]):
        self.patterns = []
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (wording, label) in enumerate(notices.items()):
            errors = len(wording) // LETTERS_PER_ERROR
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(wording, literal_spaces=True)}){{e<={errors}}}(?= )")
            self.patterns.append((pattern, label, len(wording), errors))
            cuts = [i * len(wording) // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(wording[start:end], []).append((number, end))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, int, int]]:
        """(start, end, label, errors, length of the wording) of every notice, in order of place."""
        windows = {(last + 1 - end, number) for last, where in self.pieces.iter(text) for number, end in where}
        found: dict[int, list[tuple[int, int, int]]] = {}
        for begin, number in windows:
            pattern, _, size, errors = self.patterns[number]
            start = max(begin - errors - 1, 0)
            match = pattern.search(text, start, min(start + size + 2 * errors + 3, len(text)))
            if match:
                found.setdefault(number, []).append((sum(match.fuzzy_counts), match.start(), match.end()))
        notices = []
        for number, matches in found.items():
            _, label, size, _ = self.patterns[number]
            taken = []  # in order of place; of matches that overlap, the one with fewest errors stays
            for errors, start, end in sorted(set(matches)):
                at = bisect(taken, (start, end))
                if (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                    taken.insert(at, (start, end))
                    notices.append((start, end, label, errors, size))
        return sorted(set(notices))


def words_before(text: str, places: list[int]) -> dict[int, int]:
    """How many words of ``text`` end before each place, counting from the space at its start."""
    found, count, last = {}, -1, 0
    for place in sorted(places):
        count, last = count + text.count(" ", last, place), place
        found[place] = count
    return found


@cache
def finder_for(notices: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(dict(notices))


def find_licenses(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices of every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored, and a null text counts as empty. Words are runs
    of letters, digits and characters beyond ASCII, in lower case. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and ``last_word`` (the smallest and
    largest start of these, counted in words from 0; null if there are none), ``base_labels`` and ``labels``
    (distinct, sorted, joined by commas; the latter with those of the notices), ``score`` (1 for a fixed
    phrase, else the largest share of right letters of a notice, else 0) and ``notices``: the first and last
    word, label and number of wrong letters of each notice.
    """
    listed = tuple((notices or NOTICES).items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = finder_for(listed)
        phrases = [(re.compile(f"(?<= ){phrase}(?= )"), label) for phrase, label in PHRASES.items()]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = (text.as_buffer() if text.is_valid else pa.py_buffer(b"")).to_pybytes().translate(_PLAIN).split()
                plain = f" {b' '.join(words).decode()} "
                hits = [(match.start(), label) for pattern, label in phrases for match in pattern.finditer(plain)]
                spans = finder.find(plain)
                number = words_before(plain, [start for start, _ in hits] + [place for span in spans for place in span[:2]])
                places = [(number[start], label) for start, label in hits]
                base = {label for _, label in places}
                starts = [place for place, _ in places]
                rows.append((
                    len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {span[2] for span in spans})),
                    1.0 if base else max((1 - errors / size for *_, errors, size in spans), default=0.0),
                    [{"first_word": number[start], "last_word": number[end], "label": label, "errors": errors} for start, end, label, errors, _ in spans]))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [
                pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    span = pa.struct({"first_word": pa.int64(), "last_word": pa.int64(), "label": pa.string(), "errors": pa.int64()})
    kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(span)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, (
        f"doc_id {key}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<first_word: long, last_word: long, label: string, errors: long>>"))
