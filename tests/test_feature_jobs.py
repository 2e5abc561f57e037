"""Hashed features against a plain-Python MurmurHash3 over the prepared tokens."""

import math
import struct
import time

import pytest
from pyspark.sql import functions as F

from sentiforge.functions.text import tokenize
from sentiforge.operators.features import term_buckets
from sentiforge.plans import reviews as jobs
from sentiforge.plans import reviews_sql
from tests.oracle import duck_rows

BUCKETS = 3000


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3, x86 32-bit variant, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed & mask
    n_blocks = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[:4 * n_blocks]):
        h ^= mix(k)
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n_blocks:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str) -> int:
    return murmur3_32(term.encode("utf-8")) % BUCKETS


def prepared(data_dir):
    _, rows = duck_rows(data_dir, reviews_sql.PREPARED_REVIEWS_SQL)
    return {rid: list(filtered) for rid, _, filtered, _ in rows}


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_known_buckets(spark):
    known = {"good": 2168, "plot": 1106, "bad": 956, "cast": 2832}
    df = spark.createDataFrame([(t,) for t in known], "term string")
    got = {r.term: r.bucket for r in term_buckets(df, BUCKETS).collect()}
    assert got == known == {t: bucket(t) for t in known}


def test_hashed_counts_idf_and_products(spark, data_dir):
    docs = prepared(data_dir)
    counts = {}
    for rid, toks in docs.items():
        for t in toks:
            counts[(rid, bucket(t))] = counts.get((rid, bucket(t)), 0) + 1
    got = {(r.review_id, r.bucket): r["count"] for r in jobs.hashed_tf(spark, data_dir).collect()}
    assert got == counts

    n = len(docs)
    doc_freq = [0] * BUCKETS
    for rid, toks in docs.items():
        for b in {bucket(t) for t in toks}:
            doc_freq[b] += 1
    idf = [math.log((n + 1) / (d + 1)) if d >= 2 else 0.0 for d in doc_freq]
    rows = jobs.fit_idf(spark, data_dir).collect()
    assert sorted(r.bucket for r in rows) == list(range(BUCKETS))
    for r in rows:
        assert r.doc_freq == doc_freq[r.bucket]
        assert r.idf == pytest.approx(idf[r.bucket], abs=1e-12)

    values = {(r.review_id, r.bucket): r.value for r in jobs.tfidf_vectors(spark, data_dir).collect()}
    assert set(values) == set(counts)
    for k, c in counts.items():
        assert values[k] == pytest.approx(c * idf[k[1]], abs=1e-9)


def test_bucket_collisions(spark, data_dir):
    occ = {}
    for toks in prepared(data_dir).values():
        for t in toks:
            occ[t] = occ.get(t, 0) + 1
    by_bucket = {}
    for t in occ:
        by_bucket.setdefault(bucket(t), []).append(t)
    expected = {b: (len(ts), sorted(ts), sum(occ[t] for t in ts)) for b, ts in by_bucket.items() if len(ts) > 1}
    got = {r.bucket: (r.n_terms, list(r.terms), r.n_occurrences)
           for r in jobs.hashed_bucket_collisions(spark, data_dir).collect()}
    assert got == expected


def test_tokenizing_costs_little_more_than_splitting(spark):
    """Seconds against those of a plain split in the same session, the best of three runs each."""
    text = "Some made-up words, don't they fill 42 lines? " * 200
    rows = spark.range(0, 2000, 1, 4).select(F.concat(F.col("id").cast("string"), F.lit(text)).alias("text"))

    def seconds(column):
        took = []
        for _ in range(3):
            began = time.perf_counter()
            rows.select(column).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - began)
        return min(took)

    assert seconds(tokenize("text")) < 4 * seconds(F.split("text", r"\W+"))
