"""Score texts with a log-bilinear language model over word classes.

Frequent words are classes of their own; other words share classes by their last letters. The number of
both grows with the training text. Each of the two words before gives a probability of the next word's class:
the product of two learned vectors plus a bias, normalized over all classes. Both are mixed. Within its class a
word has its smoothed share.

All training texts count: Spark adds up how often each word occurs and how often each class follows each
other one. Noise-contrastive estimation with the expected noise fits the vectors to these counts. With the
target vectors given, every context vector is a small problem of its own, and the other way round; so Spark
deals out blocks of rows, in turns, and only the vectors themselves pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.sampling import held_out
from sentiforge.llm.text_arrays import LOWER, Slice, find_words, hash_words, mixed, slices
from sentiforge.sources.outputs import checkpointed

#: With N training tokens, a word with a share of 1 / (40 * cube root of N) is a class of its own,
#: and 4 * cube root of N classes are shared by the other words.
OWN_GROWTH, SHARED_GROWTH = 40, 4
#: A word with at least one in so many tokens is looked up in the task, any other by a join.
FREQUENT_WORDS = 1 << 20
#: Weights of the probabilities given by the word before, and by the word before that.
WEIGHTS = (0.8, 0.2)
#: Cells of a block of rows that is fitted at once.
BLOCK_CELLS = 1 << 21
#: The end of a text, counted as a word.
END = np.uint64(1)


class Tokens(NamedTuple):
    """Word hashes of a slice, each text followed by ``END``; hashes of their last letters; where each text begins."""

    words: np.ndarray
    shared: np.ndarray
    bounds: np.ndarray


def read_tokens(part: Slice) -> Tokens:
    found = find_words(part)
    texts = len(part.offsets) - 1
    bounds = found.bounds + np.arange(texts + 1)
    words, shared = np.full(bounds[-1], END, np.uint64), np.zeros(bounds[-1], np.int32)
    inside = np.ones(len(words), bool)
    inside[bounds[1:] - 1] = False
    words[inside] = hash_words(part, found)
    ending = np.zeros(len(found.starts), np.uint64)
    for back in (1, 2, 3):
        at = found.ends - back
        ending = ending * np.uint64(257) + np.where(at >= found.starts, LOWER[part.data[np.maximum(at, 0)]], 0).astype(np.uint64)
    shared[inside] = (mixed(ending) >> np.uint64(33)).astype(np.int32)
    return Tokens(words, shared, bounds)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, shared, n): how often each word hash occurs, and the hash of its last letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch.column("text")):
                tokens = read_tokens(part)
                words, first, counts = np.unique(tokens.words, return_index=True, return_counts=True)
                found.append((words, tokens.shared[first], counts))
            if found:
                all_words, shared, counts = (np.concatenate(column) for column in zip(*found))
                words, first, which = np.unique(all_words, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(shared[first]),
                     pa.array(np.bincount(which, counts).astype(np.int64))], ["word", "shared", "n"])

    return (documents.select("text").mapInArrow(count, "word long, shared int, n long")
            .groupBy("word").agg(F.min("shared").alias("shared"), F.sum("n").alias("n")))


class Vocabulary:
    """Frequent words with their counts, and the class of every word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.shared, self.least = shared_classes(total), least_own_count(total)
        own = (self.counts >= self.least) | (self.words == END)
        self.classes = np.where(own, self.shared + np.cumsum(own) - 1, -1).astype(np.int32)
        self.size = self.shared + int(own.sum())

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its count; 0 if it isn't among the frequent words."""
        at = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        known = self.words[at] == tokens.words
        own = np.where(known, self.classes[at], -1)
        return np.where(own >= 0, own, tokens.shared % self.shared), np.where(known, self.counts[at], 0)

    def contexts(self, classes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The contexts of each token: the class of the word before it, and ``size`` plus that of the one before that.

        Before a text stands ``END``.
        """
        found = []
        for back in range(len(WEIGHTS)):
            classes = np.roll(classes, 1)
            classes[bounds[:-1]] = self.classes[np.searchsorted(self.words, END)]
            found.append(classes.astype(np.int64) + back * self.size)
        return found


def shared_classes(total: int) -> int:
    return int(np.ceil(SHARED_GROWTH * np.cbrt(total)))


def least_own_count(total: int) -> float:
    return float(max(total / (OWN_GROWTH * np.cbrt(total)), total / FREQUENT_WORDS))


def count_followers(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """(left, right, n): how often a word of class ``right`` has the context ``left``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            codes = []
            for part in slices(batch.column("text")):
                tokens = read_tokens(part)
                classes, _ = vocabulary.look_up(tokens)
                codes += [before * vocabulary.size + classes for before in vocabulary.contexts(classes, tokens.bounds)]
            if codes:
                pairs, times = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    size = shared.value.size
    return (documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .select(F.expr(f"int(pair div {size})").alias("left"), F.expr(f"int(pair % {size})").alias("right"), "n"))


def fit_rows(seen: np.ndarray, drawn: np.ndarray, offset: np.ndarray, features: np.ndarray, start: np.ndarray,
             steps: int = 8) -> np.ndarray:
    """The vector of each row that best tells its ``seen`` counts from the ``drawn`` noise in every column.

    The logarithm of the odds is ``offset`` plus the product of the vector and the column's ``features``. Newton
    steps, with a normal prior on the vectors; no step changes a cell by more than 2.
    """
    weights = start.copy()
    width = features.shape[1]
    parts = np.array_split(np.arange(len(features)), len(features) // 4096 + 1)
    for _ in range(steps):
        real = 1 / (1 + np.exp(-np.clip(offset + weights @ features.T, -40, 40)))
        slope = (seen - (seen + drawn) * real) @ features - weights
        curve = (seen + drawn) * real * (1 - real)
        curves = sum(curve[:, part] @ np.einsum("ij,ik->ijk", features[part], features[part]).reshape(len(part), -1) for part in parts)
        change = np.linalg.solve(curves.reshape(-1, width, width) + np.eye(width), slope[:, :, None])[:, :, 0]
        weights += change * (2 / np.maximum(np.abs(change @ features.T).max(axis=1), 2))[:, None]
    return weights


class LogBilinearModel:
    """A vector for each context, and a vector and a bias for each target class."""

    def __init__(self, contexts: int, size: int, dimensions: int = 16, seed: int = 0):
        self.context = np.zeros((contexts, dimensions))
        self.target = 0.5 * np.random.default_rng(seed).standard_normal((size, dimensions))
        self.bias = np.zeros(size)  # beyond the logarithm of the target's frequency

    def train(self, followers: DataFrame, noise_words: int = 10, rounds: int = 2) -> None:
        """Noise-contrastive estimation on ``followers`` (left, right, n), by turns of contexts and targets.

        The model learns to tell each seen pair from ``noise_words`` words drawn by their frequency.
        """
        size, totals = len(self.bias), []
        for side, rows in (("left", len(self.context)), ("right", size)):
            found = followers.groupBy(side).agg(F.sum("n").alias("n")).toArrow()  # one row for each context or class
            totals.append(np.bincount(found[side].to_numpy(), found["n"].to_numpy(), rows))
        self.noise = (totals[1] + 1) / (totals[1].sum() + size)
        for turn in range(2 * rounds + 1):
            if turn % 2 == 0:
                offset = self.bias - np.log(noise_words)
                self.context = self._fit(followers, "left", "right", noise_words * totals[0], self.noise, offset,
                                         self.target, self.context)
            else:
                features = np.column_stack([self.context, np.ones(len(self.context))])
                start = np.column_stack([self.target, self.bias])
                found = self._fit(followers, "right", "left", self.noise, noise_words * totals[0],
                                  np.full(len(self.context), -np.log(noise_words)), features, start)
                self.target, self.bias = found[:, :-1], found[:, -1]
        blocks = np.array_split(self.context, len(self.context) * size // BLOCK_CELLS + 1)
        self.normalizer = np.concatenate([np.log(np.exp(block @ self.target.T + self.bias) @ self.noise) for block in blocks])

    @staticmethod
    def _fit(followers: DataFrame, side: str, other: str, row_noise: np.ndarray, column_noise: np.ndarray, offset: np.ndarray,
             features: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Vectors of all rows on one ``side``; those without any pair are 0."""
        size = len(features)
        height = min(max(BLOCK_CELLS // size, 1), -(-len(start) // 64))  # at least 64 blocks, so that all cores take part
        sent = followers.sparkSession.sparkContext.broadcast((row_noise, column_noise, offset, features, start))

        def fit(pairs: pa.Table) -> pa.Table:
            row_noise, column_noise, offset, features, start = sent.value
            which, row = np.unique(pairs[side].to_numpy(), return_inverse=True)
            seen = np.zeros((len(which), size))
            seen[row, pairs[other].to_numpy()] = pairs["n"].to_numpy()
            found = fit_rows(seen, np.outer(row_noise[which], column_noise), offset, features, start[which])
            return pa.table({"row": pa.array(which.astype(np.int32)), "vector": pa.array(list(found), pa.list_(pa.float64()))})

        fitted = followers.groupBy((F.col(side) / height).cast("int")).applyInArrow(
            fit, "row int, vector array<double>").toArrow()
        result = np.zeros_like(start)
        if fitted.num_rows:
            result[fitted["row"].to_numpy()] = np.array(fitted["vector"].to_pylist())
        return result

    def probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Probability of each of ``classes`` in the context ``before``; over all classes they add up to 1."""
        products = np.einsum("ij,ij->i", self.context[before], self.target[classes])
        return self.noise[classes] * np.exp(products + self.bias[classes] - self.normalizer[before])


def class_sizes(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens and words of each shared class, and one more word that was never seen; 1 for a word of its own."""
    sizes = np.ones(vocabulary.size)
    alone = (F.col("n") >= vocabulary.least) | (F.col("word") == int(END))
    found = counts.filter(~alone).groupBy((F.col("shared") % vocabulary.shared).alias("class")).agg(
        (F.sum("n") + F.count("*")).alias("size")).toArrow()
    sizes[found["class"].to_numpy()] += found["size"].to_numpy()
    return sizes


def is_frequent(total: int) -> Column:
    return (F.col("n") >= total / FREQUENT_WORDS) | (F.col("word") == int(END))


def learn(learned: DataFrame, counts: DataFrame, total: int) -> tuple[Broadcast, LogBilinearModel, np.ndarray]:
    """The vocabulary, the model and the class sizes of the ``learned`` texts with these word ``counts``."""
    frequent = counts.filter(is_frequent(total)).select("word", "n").toArrow()  # at most FREQUENT_WORDS + 1 rows
    vocabulary = Vocabulary(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), total)
    shared = learned.sparkSession.sparkContext.broadcast(vocabulary)
    model = LogBilinearModel(len(WEIGHTS) * vocabulary.size, vocabulary.size)
    model.train(checkpointed(count_followers(learned, shared)))
    return shared, model, class_sizes(counts, vocabulary)


def score_texts(documents: DataFrame) -> DataFrame:
    """Log-probability of every whole text under the model and under single-word frequencies.

    Takes ``doc_id`` and ``text``; other columns are ignored. Learns from the documents that aren't held out.
    A text's tokens are its lower-cased words and one end; a null text counts as empty. Returns one row per
    document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score`` (the model), both as log10. If
    nothing is left to learn from, both are 0.
    """
    spark = documents.sparkSession
    learned = documents.filter(~held_out("doc_id", 7, 2))
    counts = checkpointed(count_words(learned))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:
        return documents.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), (F.regexp_count(
            F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long").alias("n_tokens"),
            *[F.lit(0).cast("long").alias(name) for name in ("n_known", "train_tokens")], F.lit(0.0).alias("base_score"),
            F.lit(0.0).alias("score"))
    shared, model, sizes = learn(learned, counts, total)
    tables = spark.sparkContext.broadcast((model, np.log10(sizes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (model, sizes) = shared.value, tables.value
        for batch in batches:
            columns, rare_words, rare_counts = [], [], []
            for part in slices(batch.column("text")):
                tokens = read_tokens(part)
                classes, counts = vocabulary.look_up(tokens)
                seen = np.log10(counts + 1.0)
                contexts = vocabulary.contexts(classes, tokens.bounds)
                in_model = np.log10(sum(weight * model.probabilities(before, classes)
                                        for weight, before in zip(WEIGHTS, contexts))) - sizes[classes]
                in_model += np.where(classes < vocabulary.shared, seen, 0)
                sums = [np.add.reduceat(x, tokens.bounds[:-1]) for x in (counts > 0, seen, in_model)]
                columns.append([np.diff(tokens.bounds), sums[0].astype(np.int64), *sums[1:]])
                rare = np.flatnonzero(counts == 0)
                edges = np.searchsorted(rare, tokens.bounds)
                for first, last in zip(edges[:-1], edges[1:]):
                    words, times = np.unique(tokens.words[rare[first:last]], return_counts=True)
                    rare_words.append(words.view(np.int64))
                    rare_counts.append(times)
            found = [np.concatenate(column) for column in zip(*columns)] if columns else [np.empty(0)] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("row", "doc_id", "held_out")]
                + [pa.array(column, kind) for column, kind in zip(found, kinds)]
                + [pa.array(rare_words, pa.list_(pa.int64())), pa.array(rare_counts, pa.list_(pa.int64()))], names)

    key = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "held_out", "n_tokens", "known", "seen", "in_model", "rare", "times"]
    rows = documents.select("text", F.monotonically_increasing_id().alias("row"), "doc_id", held_out("doc_id", 7, 2).alias("held_out"))
    scored = checkpointed(rows.mapInArrow(score, (
        f"row long, doc_id {key}, held_out boolean, n_tokens long, known long, seen double, in_model double, "
        "rare array<long>, times array<long>")))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("rare"))
            .select("row", F.col("rare.rare").alias("word"), F.col("rare.times").alias("times"))
            .join(counts.filter(~is_frequent(total)).select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_seen")))
    return scored.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("seen") + F.coalesce("rare_seen", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("in_model") + F.coalesce("rare_seen", F.lit(0.0))).alias("score"))
