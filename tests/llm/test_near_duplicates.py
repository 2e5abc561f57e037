"""Near-duplicate groups against a comparison of all pairs."""

import re

import pytest

from sentiforge.operators.components import connected_components
from sentiforge.llm.near_duplicates import group_near_duplicates
from sentiforge.sources.tables import read_table


def brute_groups(texts, size, percent):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    where = {}
    for key, shingles in sets.items():
        for shingle in shingles:
            where.setdefault(shingle, []).append(key)
    for keys in where.values():
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                if find(a) != find(b):
                    both = len(sets[a] & sets[b])
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        low, high = sorted((find(a), find(b)))
                        root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, sf001, size, percent):
    documents = read_table(spark, sf001, "documents")
    expected = brute_groups({row.doc_id: row.text for row in documents.collect()}, size, percent)
    rows = group_near_duplicates(documents, size, percent / 100).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert len(rows) == len(expected) and all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_odd_texts_and_chains_of_copies(spark):
    words = [f"w{i}" for i in range(120)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "long " * 50_000}  # made up for the test
    for step in range(40):  # each differs a little from the next, so that the ends have little in common
        texts[100 + step] = " ".join([f"new{i}" for i in range(3 * step)] + words[3 * step:])
    for copy in range(60):
        texts[200 + copy] = " ".join(words[:60] + [f"x{copy}"] + words[61:])
    rows = [*texts.items(), (3, "one"), (None, "one")]
    documents = spark.createDataFrame([(key, text, True) for key, text in rows], "doc_id long, text string, kept boolean")
    found = group_near_duplicates(documents, 3, 0.85).collect()
    assert len(found) == len(rows)
    expected = brute_groups(texts, 3, 85)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found if row.doc_id is not None} == expected
    assert group_near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (3, 2)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == {**{i: 1 for i in range(1, 61)}, **{1000 + i: 1000 for i in range(200)}}
    assert len(rows) == 260
