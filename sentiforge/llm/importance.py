"""Draw the documents that are most like a target set, by importance weights over hashed runs of words.

Features are all runs of one to three words, hashed into a fixed number of buckets. A bucket's gain compares its
share of the target's features with its share of the documents' own. A document's weight is the sum of its gains;
with Gumbel noise added, the highest scores are a draw without replacement in proportion to the weights' exponentials.

A batch is scanned as one text: its documents are joined with a separator that no lower-cased text can hold, one
regular expression finds all words and separators, and runs that reach into the next document are masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.text_arrays import Slice, slices
from sentiforge.operators.ranking import global_rank
from sentiforge.sources.outputs import checkpointed

#: Stands before each document; texts are lower-cased, so they hold no A.
SEPARATOR = b"A"
#: Letters and digits of ASCII and all other characters, or a separator.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|A")


class Features(NamedTuple):
    """Bucket and document of every feature of a slice, and the words of each document."""

    buckets: np.ndarray
    documents: np.ndarray
    words: np.ndarray


def hash_features(part: Slice, longest: int, buckets: int) -> Features:
    """All runs of 1 to ``longest`` words; the CRC of a run continues that of the run without its last word."""
    text, offsets = part.data.tobytes().lower(), part.offsets.tolist()
    joined = SEPARATOR + SEPARATOR.join([text[start:end] for start, end in zip(offsets, offsets[1:])])
    found = WORD.findall(joined)
    edges = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, found), bool, len(found)))
    document = np.searchsorted(edges, np.arange(len(found)), "right") - 1
    is_word = np.ones(len(found), bool)
    is_word[edges] = False

    spaced = [b" " + word for word in found]
    hashes, kept = list(map(crc32, found)), []
    for size in range(1, longest + 1):
        if size > 1:
            hashes = list(map(crc32, spaced[size - 1:], hashes))
        first = slice(len(hashes))
        inside = np.flatnonzero(is_word[first] & (document[first] == document[size - 1:]))
        kept.append((np.array(hashes, np.int64)[inside] % buckets, document[inside]))
    return Features(*(np.concatenate(column) for column in zip(*kept)), np.diff(np.append(edges, len(found))) - 1)


def count_features(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; one row for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(hash_features(part, longest, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, with one added to each count."""
    return np.floor(1000 * np.log((target + 1) * (own.sum() + len(own)) / ((own + 1) * (target.sum() + len(own)))))


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found, size = hash_features(part, longest, len(sent.value)), part.last - part.first
                columns = [found.words, np.bincount(found.documents, minlength=size),
                           np.bincount(found.documents, sent.value[found.buckets], minlength=size).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, size), *map(pa.array, columns)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` counts the drawn ones from 1.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down, ties going to the
    smaller ``doc_id``; the others have no rank. Takes ``doc_id`` and ``text`` of the documents and ``text`` of the
    target; other columns are ignored. A null text has no words, and a text without words has weight 0. Repeated
    rows count and are drawn as often as they occur. The noise of a document depends on ``seed`` and ``doc_id`` only;
    a null ``doc_id`` counts as an empty one. Without any target text, rare features weigh more.
    """
    gains = bucket_gains(count_features(documents, longest, buckets), count_features(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpointed(weigh_documents(documents, gains, longest).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = global_rank(scored, [long_enough.desc(), F.desc("score"), F.asc("doc_id")], kind="long")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
