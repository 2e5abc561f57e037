"""Both vector searches against a comparison of all pairs."""

import math

import numpy as np
import pytest

from sentiforge.llm import vector_blocks
from sentiforge.llm.exact_search import exact_top_k
from sentiforge.llm.near_search import near_neighbours
from sentiforge.sources.tables import read_table


def brute(rows, every, k, scale=None):
    rows = [(key, np.array(v, float)) for key, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    ids, matrix = np.array([key for key, _ in rows]), np.array([v for _, v in rows])
    matrix = np.floor(matrix * scale) if scale else matrix
    found = {}
    for key, vector in zip(ids, matrix):
        if key % every == 0:
            scores = [(-float((vector * other).sum()), int(i)) for i, other in zip(ids, matrix) if i != key]
            found[int(key)] = [(i, -score) for score, i in sorted(scores)[:k]]
    return found


def grouped(result):
    found = {}
    for row in sorted(result.collect(), key=lambda row: (row.query_id, row.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


@pytest.fixture(scope="module")
def clustered(spark):
    """Made up: tight clusters, a thousand equal vectors, and vectors that can't be compared."""
    random = np.random.default_rng(5)
    centers = random.standard_normal((12, 8))
    rows = [(i, (centers[i % 12] + 0.01 * random.standard_normal(8)).tolist()) for i in range(3000)]
    rows += [(i, centers[0].tolist()) for i in range(3000, 4000)]
    rows += [(5000, None), (5050, []), (5100, [None] * 8), (5150, [float("nan")] * 8), (5200, [float("inf")] * 8)]
    return rows, spark.createDataFrame([(*row, 0.5) for row in rows], "vec_id long, embedding array<float>, score double")


def as_floats(rows):
    return [(key, v and [x if x is None else float(np.float32(x)) for x in v]) for key, v in rows]


def test_exact_search_equals_all_pairs(spark, clustered, sf001):
    rows, table = clustered
    assert grouped(exact_top_k(table)) == brute(as_floats(rows), 50, 5, 256)
    stored = read_table(spark, sf001, "embeddings")
    assert grouped(exact_top_k(stored)) == brute([(row.vec_id, row.embedding) for row in stored.collect()], 50, 5, 256)


def test_near_search_finds_nine_in_ten(spark, clustered, sf001):
    stored = read_table(spark, sf001, "embeddings")
    for rows, table in ((as_floats(clustered[0]), clustered[1]), ([(r.vec_id, r.embedding) for r in stored.collect()], stored)):
        expected, found = brute(rows, 20, 20), grouped(near_neighbours(table))
        assert found.keys() == expected.keys() and all(len(found[key]) == 20 for key in found)
        hits = sum(len(dict(found[key]).keys() & dict(expected[key]).keys()) for key in found)
        assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert grouped(near_neighbours(table)) == {0: [(1, 0.5)]}
    assert grouped(exact_top_k(table, scale=None)) == {0: [(1, 0.5), (2, 0.0)]}
    assert near_neighbours(table.limit(0)).count() == exact_top_k(table.limit(0)).count() == 0


def test_repeated_ids_count_once(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.standard_normal(4).tolist()) for i in range(120)]
    again = rows + rows[:1] + rows[7:9] + [(11, [-9.0] * 4)]  # made up: equal rows, and another vector of one id
    table = spark.createDataFrame(again, "vec_id long, embedding array<double>")
    assert grouped(exact_top_k(table)) == brute(rows, 50, 5, 256)
    assert grouped(near_neighbours(table)).keys() == {0, 20, 40, 60, 80, 100}


def test_searches_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)
    random = np.random.default_rng(3)
    rows = [(i, random.standard_normal(8).tolist()) for i in range(4000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert grouped(exact_top_k(table, 10)) == brute(rows, 10, 5, 256)
    expected, found = brute(rows, 20, 20), grouped(near_neighbours(table))
    hits = sum(len(dict(found[key]).keys() & dict(expected[key]).keys()) for key in expected)
    assert hits >= 0.9 * 20 * len(expected)
