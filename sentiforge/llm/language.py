"""Tell the language of texts with a bidirectional gated recurrent network over bytes.

A text is cut into stretches of ``STEPS`` bytes that together cover all of it. Two gated recurrent
layers read each stretch, one forwards and one backwards; from their states the network labels every
byte with probabilities of the languages, and the mean over a text's bytes gives its language. The
network is trained here, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.sampling import held_out, sample_per_class
from sentiforge.llm.text_arrays import LOWER, Slice, slices

STEPS, STATES = 64, 8
#: Texts of each language that the network learns from at most.
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def cut_stretches(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of the texts one after another, filled up with zeros, and where those of each text end."""
    sizes = np.diff(part.offsets)
    rows = -(-sizes // STEPS)
    ends = np.cumsum(rows)
    codes = np.zeros((int(ends[-1]), STEPS), np.uint8)
    codes.ravel()[np.arange(len(part.data)) + np.repeat((ends - rows) * STEPS - part.offsets[:-1], sizes)] = LOWER[part.data]
    return codes, ends


class RecurrentLayer:
    """One gated recurrent layer; arrays have a column for each stretch.

    Rows of ``inputs`` and ``states`` belong to the update gate, the reset gate and the new state.
    """

    def __init__(self, random: np.random.Generator):
        self.inputs = (0.1 * random.standard_normal((3 * STATES, 256))).astype(np.float32)
        self.states = (random.standard_normal((3 * STATES, STATES)) / STATES**0.5).astype(np.float32)

    def run(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte of ``codes`` (steps x stretches), and what training needs."""
        n = STATES
        out = np.zeros((len(codes) + 1, n, codes.shape[1]), np.float32)
        gates, recurrent = (np.empty((3 * n, codes.shape[1]), np.float32) for _ in "ab")
        steps = []
        for t, column in enumerate(codes):
            before = out[t]
            np.take(self.inputs, column, axis=1, out=gates, mode="clip")
            np.matmul(self.states, before, out=recurrent)
            both = gates[:2 * n]
            both += recurrent[:2 * n]
            both *= 0.5
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            update, reset, new = gates[:n], gates[n:2 * n], gates[2 * n:]
            new += reset * recurrent[2 * n:]
            np.tanh(new, out=new)
            np.subtract(before, new, out=out[t + 1])
            out[t + 1] *= update
            out[t + 1] += new
            if keep:
                steps.append((gates.copy(), recurrent[2 * n:].copy()))
        return out, steps

    def slopes(self, codes: np.ndarray, out: np.ndarray, steps: list, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagate ``errors`` of the states through time; slopes of ``inputs`` and ``states``."""
        n = STATES
        by_gate = np.empty((len(codes), 3 * n, codes.shape[1]), np.float32)
        states, later = np.zeros_like(self.states), np.zeros_like(errors[0])
        for t in range(len(codes) - 1, -1, -1):
            gates, recurrent = steps[t]
            update, reset, new = gates[:n], gates[n:2 * n], gates[2 * n:]
            before, error = out[t], errors[t] + later
            to_new = error * (1 - update) * (1 - new * new)
            by_gate[t, :n] = error * (before - new) * update * (1 - update)
            by_gate[t, n:2 * n] = to_new * recurrent * reset * (1 - reset)
            by_gate[t, 2 * n:] = to_new
            through = by_gate[t].copy()
            through[2 * n:] *= reset
            states += through @ before.T
            later = error * update + self.states.T @ through
        one_hot = np.zeros((codes.size, 256), np.float32)
        one_hot[np.arange(codes.size), codes.ravel()] = 1
        return [by_gate.transpose(1, 0, 2).reshape(3 * n, -1) @ one_hot, states]


class ByteNetwork:
    """Both layers and the softmax layer that labels each byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forwards, self.backwards = RecurrentLayer(random), RecurrentLayer(random)
        self.layer = (0.3 * random.standard_normal((len(languages), 2 * STATES))).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def read(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple, tuple]:
        """Language probabilities at every byte (steps x languages x stretches)."""
        ahead, back = self.forwards.run(codes, keep), self.backwards.run(codes[::-1], keep)
        n = STATES
        scores = np.matmul(self.layer[:, :n], ahead[0][1:])
        scores += np.matmul(self.layer[:, n:], back[0][:0:-1])
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back

    def train(self, codes: np.ndarray, ends: np.ndarray, labels: np.ndarray, rounds: int = 300, batch: int = 256, rate: float = 0.01,
              seed: int = 0) -> None:
        """Fit to texts of known language; steps follow Adam.

        ``codes`` and ``ends`` are those of :func:`cut_stretches`. Each step draws texts, and a stretch of each.
        """
        random, counts = np.random.default_rng(seed), np.diff(np.append(0, ends))
        weights = [self.forwards.inputs, self.forwards.states, self.backwards.inputs, self.backwards.states,
                   self.layer, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        n = STATES
        for step in range(1, rounds + 1):
            chosen = random.integers(0, len(ends), batch)
            part = np.ascontiguousarray(codes[ends[chosen] - 1 - random.integers(0, counts[chosen])].T)
            errors, ahead, back = self.read(part, keep=True)
            errors[:, labels[chosen], np.arange(len(chosen))] -= 1
            errors *= (part > 0)[:, None, :] / np.float32(part.size)
            down = np.matmul(self.layer.T, errors)
            slopes = [*self.forwards.slopes(part, *ahead, down[:, :n]),
                      *self.backwards.slopes(part[::-1], *back, down[::-1, n:]),
                      np.concatenate([np.einsum("tlb,tsb->ls", errors, ahead[0][1:]),
                                      np.einsum("tlb,tsb->ls", errors, back[0][:0:-1])], axis=1),
                      errors.sum(axis=(0, 2))[:, None]]
            now = rate * min(1, 3 * (1 - step / (rounds + 1)))
            for weight, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def pooled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language of each text and its mean probability over the text's bytes."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for part in slices(texts, 1 << 18):
            codes, ends = cut_stretches(part)
            if not len(codes):
                continue
            total = np.zeros((int(ends[-1]) + 1, len(self.languages)))
            for at in range(0, len(codes), 4096):
                block = np.ascontiguousarray(codes[at:at + 4096].T)
                labelled = self.read(block)[0]
                last = np.flatnonzero(block[-1] == 0)  # the last stretch of a text may hold fewer bytes
                labelled[:, :, last] *= (block[:, last] > 0)[:, None, :]
                total[at + 1:at + 1 + block.shape[1]] = labelled.sum(axis=0).T
            pooled = np.diff(np.cumsum(total, axis=0)[np.append(0, ends)], axis=0)
            best[part.first:part.last] = pooled.argmax(axis=1)
            score[part.first:part.last] = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        return best, np.minimum(score, 1.0)


def fit_languages(documents: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn every language from at most ``texts`` of its rows that aren't held out; None if there are none.

    The sampled rows are read whole on the driver.
    """
    known = documents.filter(F.col("lang").isNotNull() & (F.col("text") != "") & ~held_out("doc_id", 5, 0))
    rows = sample_per_class(known.select("doc_id", "lang", "text"), "lang", "doc_id", texts).select("lang", "text").toArrow()
    if not len(rows):
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    places = {lang: i for i, lang in enumerate(languages)}
    (part,) = slices(rows["text"].combine_chunks(), 1 << 62)
    network = ByteNetwork(languages)
    network.train(*cut_stretches(part), np.array([places[lang] for lang in rows["lang"].to_pylist()]))
    return network


def predict_language(documents: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The language of every whole text.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``held_out`` (the row was kept out of training), ``lang_pred`` and ``score`` (0 to 1), and
    with ``whole_rows`` also ``document``, a struct of all columns of the input row. A null text, or one
    without any letter, is ``und`` with score 0, and so is every text if no row has a language to learn from.
    """
    network = fit_languages(documents)
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            texts = batch.column("document").field("text") if whole_rows else batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = network.pooled(texts) if network else (None, np.zeros(len(texts)))
            names = np.array(network.languages, object)[best] if network else np.full(len(texts), UNKNOWN, object)
            found = [pa.array(np.where(letters, names, UNKNOWN), pa.string()), pa.array(np.where(letters, score, 0.0))]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + found, [*kept, "lang_pred", "score"])

    rows = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                            F.struct("*").alias("document") if whole_rows else "text")
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "text")
    return rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double")
