"""Importance weights and draws against a plain count of every run of words."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from sentiforge.llm.importance import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_version(rows: list[tuple], target: list[str]) -> list[tuple]:
    own, wanted = (Counter(x for text in texts for x in features(text)) for texts in ([text for _, text in rows], target))
    total, target_total = own.total(), wanted.total()
    found = []
    for key, text in rows:
        buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[x] + 1) * (total + 10_000) / ((own[x] + 1) * (target_total + 10_000)))) for x in buckets)
        draw = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        found.append((key, len(buckets), weight, weight + noise))
    return found


def check(spark, rows: list[tuple], target: list[str]) -> None:
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    expected = plain_version(rows, target)
    # a text of n > 1 words has 3 n - 3 features
    long_enough = sorted((-score, key) for key, n, _, score in expected if n >= 57)
    ranks = {key: i for i, (_, key) in enumerate(long_enough[:len(long_enough) * 5 // 100], 1)}
    found = resample(documents, wanted).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*row, ranks.get(row[0]))) for row in expected)


def test_against_plain_counts(spark):
    random.seed(5)
    words = ["the", "The", "Éa", "éa", "x1", "don't", "a-b", "naïve", "İ", "K", "漢字", "end."]
    texts = [" ".join(random.choices(words, k=random.randint(0, 60))) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts + [None, "", " \n!", "A", "A B", "\x00A\x7f", "word " * 20, "WORD " * 300_000])]
    check(spark, rows, texts[:5] + [None, "the x1 the"])
    check(spark, rows, [])


def test_runs_do_not_cross_documents(spark):
    rows = [(i, "alpha" if i % 2 else "beta") for i in range(50)]
    assert {row.n_features for row in resample(*(spark.createDataFrame(rows, "doc_id long, text string"),) * 2).collect()} == {1}


def test_repeated_rows_ties_and_empty_tables(spark):
    documents = spark.createDataFrame([(key, "one two three " * 9) for key in [1, 1, None, *range(2, 60)]], "doc_id long, text string")
    target = documents.select("text").limit(0)
    found = resample(documents, target).collect()
    assert len(found) == 61
    assert sorted(row.rank for row in found if row.rank) == [1, 2, 3]
    assert resample(documents.limit(0), target).collect() == []
