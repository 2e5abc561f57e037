"""Tokenizers and stop-word filters as Spark column expressions.

All of them run inside the JVM (no Python per row) and work the same in
batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the training tokenizer: every character that is not an
#: ASCII letter, ASCII digit or underscore separates tokens. Java matches its
#: predefined class about eight times as fast as the same class spelled out.
TOKEN_SEPARATOR = r"\W+"

#: Word pattern of the ingestion step: maximal runs of ASCII letters.
WORD_PATTERN = "[a-zA-Z]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(text) -> Column:
    """NULL text counts as the empty document."""
    return F.coalesce(_col(text), F.lit(""))


def tokenize(text) -> Column:
    """Lower-case (language-independent mapping), split on non-word characters, drop empties.

    Equivalent to MLlib's ``RegexTokenizer(pattern="\\\\W")`` but NULL-safe:
    NULL text gives an empty array. Non-ASCII letters separate tokens, so
    'café' gives 'caf'; order and repeats are kept.
    """
    return F.array_remove(F.split(F.lower(text_or_empty(text)), TOKEN_SEPARATOR), "")


def extract_words(text) -> Column:
    """Maximal runs of ASCII letters, case kept, in reading order (empty array for none)."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def default_stop_words(language: str = "english") -> list[str]:
    """MLlib's default stop-word list for ``language`` (181 English entries)."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords(language))


def remove_words(tokens, words: Iterable[str]) -> Column:
    """Drop every token equal (ignoring case) to one of ``words``; order and repeats kept.

    Removal is per occurrence, never a set difference. ``words`` must be
    lower-case already; the membership test compiles to a hash-set lookup.
    """
    stop = sorted(set(words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def remove_stop_words(tokens, language: str = "english") -> Column:
    """Drop MLlib's default stop words (matched ignoring case)."""
    return remove_words(tokens, [w.lower() for w in default_stop_words(language)])
