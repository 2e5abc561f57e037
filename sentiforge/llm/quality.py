"""Score texts for quality with supervised subword embeddings.

Each word, pair of neighbouring words and run of three or four characters of a word has a learned
vector, found by a hash. The vectors of a text are averaged, each kind weighing the same, and a softmax
layer gives its class. As that layer is linear, a task needs only each vector's product with it: one
number per hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.sampling import held_out, sample_per_class
from sentiforge.llm.text_arrays import CODES, SPACED_WORD, Slice, find_words, hash_runs, mixed, slices

BUCKET_BITS = 18
#: Words, pairs of words, runs of three and of four characters.
KINDS = 4
#: Labelled rows of each class that the model learns from, at most.
ROWS_PER_CLASS = 3000


def text_features(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash buckets of each kind of feature, and where each document's begin and end."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = find_words(part)
    hashes = hash_runs(CODES[part.data], words.starts, words.ends)
    yield (hashes >> shift).astype(np.int32), words.bounds
    if len(hashes) > 1:
        # a word repeated at once has the difference 0, whatever the word
        inside = np.ones(len(hashes), bool)
        inside[words.bounds[words.bounds < len(hashes)]] = False
        pairs = np.flatnonzero(inside)
        yield ((mixed(hashes[pairs] - hashes[pairs - 1]) >> shift).astype(np.int32),
               np.searchsorted(pairs, words.bounds))
    data = part.data.astype(np.uint32)
    gaps = ~SPACED_WORD[part.data]
    for size in (3, 4):
        if len(data) < size:
            continue
        last = len(data) - size + 1
        grams, whole = data[:last] * np.uint32(0x01000193), ~gaps[1:last + 1]
        for step in range(1, size):
            grams = (grams ^ data[step:last + step]) * np.uint32(0x9E3779B1 if step == size - 1 else 0x01000193)
            if 1 < step < size - 1:
                whole &= ~gaps[step:last + step]
        for back in range(1, size):  # runs that would reach into the next document
            edges = part.offsets[1:-1] - back
            whole[edges[(edges >= 0) & (edges < last)]] = False
        places = np.flatnonzero(whole)
        buckets = (grams[places] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        yield buckets, np.searchsorted(places, part.offsets)


def text_shares(text: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a single document and the share of each in the average."""
    kinds = [buckets for buckets, _ in text_features(text) if len(buckets)]
    if not kinds:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    buckets, which = np.unique(np.concatenate(kinds), return_inverse=True)
    weights = np.concatenate([np.full(len(kind), 1 / len(kind) / KINDS) for kind in kinds])
    return buckets, np.bincount(which, weights).astype(np.float32)


@dataclass
class SubwordClassifier:
    """A vector for each bucket, and the softmax layer over two classes."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, examples: list[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, passes: int = 6,
              rate: float = 0.1, seed: int = 0) -> SubwordClassifier:
        """Stochastic gradient descent, one text at a time; each bucket's steps shrink as it is used.

        ``examples``: class (0 or 1), distinct buckets and the share of each.
        """
        random = np.random.default_rng(seed)
        vectors = random.uniform(-0.1, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
        layer = random.uniform(-0.5, 0.5, (dimensions, 2)).astype(np.float32)
        bias, used = np.zeros(2, np.float32), np.full(1 << BUCKET_BITS, 1e-8, np.float32)
        layer_used = np.full(layer.shape, 1e-2, np.float32)
        for _ in range(passes):
            for i in random.permutation(len(examples)):
                label, buckets, share = examples[i]
                mean = share @ vectors[buckets]
                error = softmax(mean @ layer + bias)
                error[label] -= 1
                slope = layer @ error
                steps = share * share * float(slope @ slope)
                used[buckets] += steps
                vectors[buckets] -= rate * (share / np.sqrt(used[buckets]))[:, None] * slope
                change = np.outer(mean, error)
                layer_used += change * change
                layer -= rate * change / np.sqrt(layer_used)
                bias -= 0.01 * error
        return cls(vectors, layer, bias)

    def bucket_weights(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to class 1 against class 0, and the bias."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), float(self.bias[1] - self.bias[0])


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max())
    return values / values.sum()


def training_features(rows: DataFrame) -> DataFrame:
    """(label, buckets, shares) of each row's text: at most one entry for each bucket, however long the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_shares(part) for row in range(batch.num_rows)
                     for part in slices(batch.column("text").slice(row, 1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([x for x, _ in found], pa.list_(pa.int32())),
                 pa.array([x for _, x in found], pa.list_(pa.float32()))], ["label", "buckets", "shares"])

    return rows.select("label", "text").mapInArrow(count, "label int, buckets array<int>, shares array<float>")


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> SubwordClassifier | None:
    """Learn ``labels.quality`` from the rows that are not held out; None if both classes aren't there.

    A hash of the document's key chooses at most ``rows_per_class`` labelled rows of each class; each
    class then weighs as much as it does among all labelled rows.
    """
    known = (labels.filter(F.col("quality").isin(0, 1) & ~held_out("doc_id", 5, 0))
             .select("doc_id", F.col("quality").cast("int").alias("label")))
    shares = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(shares) < 2:
        return None
    chosen = F.broadcast(sample_per_class(known, "label", "doc_id", rows_per_class))  # bounded by rows_per_class
    rows = training_features(documents.select("doc_id", "text").join(chosen, "doc_id")).toArrow()
    examples = [(label, np.array(buckets.values), np.array(share.values)) for label, buckets, share in zip(
        rows["label"].to_pylist(), rows["buckets"], rows["shares"])]
    seen = np.bincount([label for label, _, _ in examples], minlength=2)
    if not seen.all():
        return None
    model = SubwordClassifier.train(examples)
    sampled = seen[1] / seen[0]
    model.bias[1] += np.log(shares[1] / shares[0] / sampled)
    return model


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Probability that a text is good, for every whole text.

    Takes ``doc_id`` and ``text`` of ``documents``, ``doc_id`` and ``quality`` of ``labels``; other columns
    are ignored. Returns one row per document: ``doc_id``, ``held_out`` (the row was kept out of training),
    ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on). Null and empty texts get the score of a
    text without features. Without labels of both classes every score is 0.5.
    """
    model = fit_quality(documents, labels)
    weights, bias = model.bucket_weights() if model else (np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for part in slices(batch.column("text")):
                total = np.zeros(part.last - part.first)
                for buckets, bounds in text_features(part):
                    sums = np.append(0.0, np.cumsum(weights[buckets], dtype=np.float64))
                    total += np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1) / KINDS
                scores[part.first:part.last] = 1 / (1 + np.exp(-np.clip(total + bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             ["doc_id", "held_out", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = (documents.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out"))
              .mapInArrow(score, f"doc_id {kind}, held_out boolean, score double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
