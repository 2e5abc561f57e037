"""Language-model scores against plain counting, and on texts that the model hasn't seen."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from sentiforge.llm.language_model import (END, WEIGHTS, LogBilinearModel, Vocabulary, count_words, learn, read_tokens,
                                           score_texts)
from sentiforge.llm.sampling import held_out
from sentiforge.llm.text_arrays import slices
from sentiforge.sources.tables import read_table


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def check(rows, found):
    counts = Counter()
    for key, text in rows:
        if zlib.crc32(str(key).encode()) % 7 != 2:
            counts.update(words_of(text))
    total = sum(counts.values())
    expected = sorted(
        (str(key), len(words), sum(counts[word] > 0 for word in words), total,
         round(sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words), 5))
        for key, words in ((key, words_of(text)) for key, text in rows))
    assert sorted((str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 5)) for row in found) == expected


def test_counts_and_base_scores(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    found = score_texts(documents).collect()
    check([(row.doc_id, row.text) for row in documents.collect()], found)
    unseen = [row for row in found if row.held_out]
    assert sum(row.score for row in unseen) > 0.96 * sum(row.base_score for row in unseen)
    assert all(row.score < 0 for row in found)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "A a"), (3, "A a"), (4, "x " * 40_000), (5, "y" * 200_000), (9, "never seen")]
    documents = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id long, text string, score double")
    check(rows, score_texts(documents).collect())
    assert score_texts(documents.limit(0)).count() == 0


def test_model_learns_what_follows(spark):
    followers = np.array([[5.0, 900, 5], [5, 5, 900], [900, 5, 5]])
    model = LogBilinearModel(3, 3)
    model.train(spark.createDataFrame([(i, j, int(followers[i, j])) for i in range(3) for j in range(3)], "left int, right int, n long"))
    before, classes = np.divmod(np.arange(9), 3)
    found = model.probabilities(before, classes).reshape(3, 3)
    assert np.allclose(found.sum(axis=1), 1)
    assert np.allclose(found, followers / followers.sum(axis=1, keepdims=True), atol=0.03)


def test_scores_equal_a_computation_word_by_word(spark, sf0001):
    documents = read_table(spark, sf0001, "documents").select("doc_id", "text")
    texts = {row.doc_id: row.text for row in documents.collect()}
    training = Counter(word for key, text in texts.items() if zlib.crc32(str(key).encode()) % 7 != 2 for word in words_of(text))
    total = sum(training.values())
    learned = documents.filter(~held_out("doc_id", 7, 2))
    shared, model, _ = learn(learned, count_words(learned), total)
    vocabulary = shared.value

    def class_of(word):
        if not word:
            return int(vocabulary.classes[vocabulary.words == END][0])
        return int(vocabulary.look_up(read_tokens(next(slices(pa.array([word])))))[0][0])

    classes = {word: class_of(word) for word in {word for text in texts.values() for word in words_of(text)}}
    sizes = Counter({number: 1 for number in range(vocabulary.shared)})
    for word, n in training.items():
        sizes[classes[word]] += n + 1
    odds = model.noise * np.exp(model.context @ model.target.T + model.bias)
    table = odds / odds.sum(axis=1, keepdims=True)
    for row in score_texts(documents).collect():
        words = words_of(texts[row.doc_id])
        expected = 0
        for i, word in enumerate(words):
            one, two = (classes[words[i - back] if i >= back else ""] for back in (1, 2))
            chance = WEIGHTS[0] * table[one, classes[word]] + WEIGHTS[1] * table[vocabulary.size + two, classes[word]]
            share = (training[word] + 1) / sizes[classes[word]] if classes[word] < vocabulary.shared else 1
            expected += math.log10(chance * share)
        assert math.isclose(row.score, expected, rel_tol=1e-6)


def test_classes_grow_with_the_training_text():
    words, counts = np.arange(1, 20_001, dtype=np.uint64), 10_000_000 // np.arange(1, 20_001)
    sizes = [Vocabulary(words, counts * times, int(counts.sum()) * times).size for times in (1, 10, 1000)]
    assert sizes[0] * 2 < sizes[1] and sizes[1] * 4 < sizes[2]
