import random
import re
from pathlib import Path

import pytest

from sentiforge.operators.duplicates import near_duplicate_pairs
from sentiforge.plans import profiles as jobs
from sentiforge.session import shared_root
from tests.oracle import duck_rows

CURRENT_COMMENTS_SQL = """
SELECT review_id, comments FROM (
  SELECT review_id, comments,
         row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn
  FROM reviews) WHERE rn = 1
"""


def _tokens(text):
    return [t for t in re.split(r"[^a-z0-9_]+", (text or "").lower()) if t]


def brute_force_pairs(token_lists: dict, floor: float = 0.8) -> dict:
    """Every pair's exact Jaccard of token-triple sets, compared one pair at a time."""
    sets = {k: frozenset(" ".join(t[i:i + 3]) for i in range(len(t) - 2))
            for k, t in token_lists.items() if len(t) >= 3}
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            jac = inter / (len(sets[a]) + len(sets[b]) - inter)
            if jac >= floor:
                out[(a, b)] = jac
    return out


def _as_dict(df):
    rows = df.collect()
    pairs = {(r[0], r[1]): r[2] for r in rows}
    assert len(pairs) == len(rows), "a pair is listed twice"
    return pairs


def test_pairs_on_hand_made_documents(spark):
    base = [f"w{i}" for i in range(40)]
    docs = {
        1: base,
        2: list(base),                          # exact copy
        3: list(base),                          # a third copy
        4: ["repost", "from"] + base,           # copy behind a short prefix
        5: base[:32] + ["x"] * 8,               # about 0.7 alike: not a pair
        6: base[:36] + ["y"],                   # just above 0.8 against 1
        7: ["a", "b"],                          # too short to take part
        8: [],                                  # empty document
        9: None,                                # NULL tokens
        10: ["p", "q", "r", "p", "q", "r", "p", "q", "r"],   # repeated triples count once
        11: ["p", "q", "r", "p", "q", "r"],
        12: ["the", "the", "the", "the"],       # one shingle
        13: ["the", "the", "the"],
    }
    df = spark.createDataFrame([(k, v) for k, v in docs.items()], "review_id bigint, tokens array<string>")
    got = _as_dict(near_duplicate_pairs(df, "review_id", "tokens"))
    expected = brute_force_pairs({k: v for k, v in docs.items() if v is not None})
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    assert got[(1, 2)] == got[(2, 3)] == 1.0
    assert (1, 5) not in got and (7, 8) not in got


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck_rows(data_dir, CURRENT_COMMENTS_SQL)
    expected = brute_force_pairs({rid: _tokens(c) for rid, c in rows})
    df = jobs.near_duplicate_reviews(spark, data_dir)
    assert df.columns == ["review_id_a", "review_id_b", "jaccard"]
    got = _as_dict(df)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_large_copy_groups_are_listed_in_slices(spark, monkeypatch):
    import sentiforge.operators.duplicates as dup
    monkeypatch.setattr(dup, "PAIR_CHUNK", 2)
    base = [f"w{i}" for i in range(20)]
    docs = {k: list(base) for k in range(1, 8)}               # seven copies: three or four slices
    docs.update({k: ["lead"] + base for k in range(10, 15)})  # five near copies of them
    docs[20] = ["other", "text", "here", "again"]
    df = spark.createDataFrame(list(docs.items()), "review_id bigint, tokens array<string>")
    got = _as_dict(dup.near_duplicate_pairs(df, "review_id", "tokens"))
    expected = brute_force_pairs(docs)
    assert len(expected) == 66
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def stored_bytes(spark) -> int:
    """Size of everything that jobs of this session have written to its shared folders."""
    roots = [shared_root(spark), spark.sparkContext.getCheckpointDir().removeprefix("file:")]
    return sum(path.stat().st_size for root in roots for path in Path(root).rglob("*") if path.is_file())


def random_texts(spark):
    """2,000 made-up texts of 100 words, 1.8 MB in all."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(5000)]
    return spark.createDataFrame([(i, draw.choices(words, k=100), True) for i in range(2000)],
                                 "review_id long, tokens array<string>, preferred boolean")


def test_finding_pairs_writes_little_more_than_the_texts(spark):
    docs, before = random_texts(spark), stored_bytes(spark)
    assert near_duplicate_pairs(docs).count() == 0
    assert stored_bytes(spark) - before < 1.8e6 * 1.8
