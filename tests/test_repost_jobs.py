"""Groups of reposted reviews and reposts by film, against all-pairs comparison."""

import pytest

from sentiforge.operators.copy_groups import group_copies
from sentiforge.plans import reposts
from tests.oracle import duck_rows
from tests.test_near_duplicates import CURRENT_COMMENTS_SQL, _tokens, brute_force_pairs, random_texts, stored_bytes


def check_groups(found: dict, tokens: dict) -> None:
    """Groups follow links only, and nearly every review that is 0.9 like another shares a group with one."""
    pairs = brute_force_pairs(tokens)
    parent = {key: key for key in tokens}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in pairs:
        parent[root(a)] = root(b)
    assert all(root(key) == root(row.representative_id) for key, row in found.items())
    partners = {}
    for (a, b), jaccard in pairs.items():
        if jaccard >= 0.9:
            partners.setdefault(a, []).append(b)
            partners.setdefault(b, []).append(a)
        if jaccard == 1:
            assert found[a].representative_id == found[b].representative_id
    met = [any(found[a].representative_id == found[b].representative_id for b in others) for a, others in partners.items()]
    assert sum(met) >= 0.9 * len(met)


def test_large_groups_and_a_shared_template(spark):
    base, template = [f"w{i}" for i in range(60)], [f"t{i}" for i in range(12)]
    docs = {i: list(base) for i in range(1, 200)}                                        # exact copies
    docs |= {i: base[:i % 58] + [f"x{i}"] + base[i % 58 + 1:] for i in range(200, 400)}  # each differs in one word
    docs |= {i: template + [f"y{i}_{j}" for j in range(9)] for i in range(400, 600)}     # one template, different texts
    docs |= {600: ["too", "short"], 601: [], 602: None}
    rows = spark.createDataFrame([(k, v, k in (150, 600)) for k, v in docs.items()],
                                 "review_id long, tokens array<string>, preferred boolean")
    found = {row.review_id: row for row in group_copies(rows).collect()}
    assert set(found) == set(docs)
    check_groups(found, {k: v or [] for k, v in docs.items()})
    assert {found[i].representative_id for i in range(1, 200)} == {150}
    assert all(found[i].representative_id == i and found[i].jaccard == 1 for i in range(400, 603))
    # one changed word in the middle changes three of 58 triples
    assert found[230].representative_id == 150 and found[230].jaccard == pytest.approx(55 / 61)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_current_reviews_are_grouped(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tokens = {key: _tokens(text) for key, text in duck_rows(data_dir, CURRENT_COMMENTS_SQL)[1]}
    rows = reposts.deduplicate_reviews(spark, data_dir).collect()
    found = {row.review_id: row for row in rows}
    assert len(rows) == len(found) == len(tokens)
    assert all(found[row.representative_id].representative_id == row.representative_id for row in rows)
    check_groups(found, tokens)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reposts_of_a_film(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = {}
    films = {}
    reviews = f"SELECT DISTINCT film_id, review_id, comments FROM '{data_dir}/site_reviews.parquet' WHERE film_id IS NOT NULL"
    for film, key, text in duck_rows(data_dir, reviews)[1]:
        films.setdefault(film, {})[key] = _tokens(text)
    for film, tokens in films.items():
        pairs = brute_force_pairs(tokens)
        copies = {b for (_, b), jaccard in pairs.items() if jaccard == 1}
        for (a, b), jaccard in pairs.items():
            if a not in copies and (b not in copies or jaccard == 1):
                expected[film, a, b] = pytest.approx(jaccard)
    rows = reposts.near_duplicate_reviews_by_film(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(row)[:3]: row.jaccard for row in rows} == expected


def test_grouping_writes_little_more_than_the_texts(spark):
    docs, before = random_texts(spark), stored_bytes(spark)
    assert group_copies(docs).filter("review_id = representative_id").count() == 2000
    assert stored_bytes(spark) - before < 1.8e6 * 2.5
