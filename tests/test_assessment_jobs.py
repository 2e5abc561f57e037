"""Calibration, comparison, phrases and what to label next, against plain versions."""

import numpy as np
import pytest

from sentiforge.operators.intervals import compare_predictions
from sentiforge.operators.selection import pick_diverse
from sentiforge.plans import assessment, insights
from sentiforge.plans.insights_sql import LABEL_CANDIDATES_SQL, PHRASES_SQL
from sentiforge.plans.reviews_sql import SPLIT_SIDES_SQL
from sentiforge.plans.training import TrainingRun
from tests.oracle import assert_same_rows, duck_rows


def closest_never_decreasing(scores, labels):
    """Pool neighbouring scores until their mean labels never decrease; returns score -> value."""
    pools = []
    for score in np.unique(scores):
        pools.append([labels[scores == score].sum(), (scores == score).sum(), [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, members = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + members]
    return {score: total / n for total, n, members in pools for score in members}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_calibration_is_the_closest_one(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = assessment.calibrate_predictions(spark, data_dir).collect()
    assert {(row.review_id, row.split) for row in rows} == set(duck_rows(data_dir, SPLIT_SIDES_SQL)[1])
    train = [row for row in rows if row.split == "train"]
    expected = closest_never_decreasing(np.array([row.p1 for row in train]), np.array([row.label for row in train]))
    assert all(row.calibrated == pytest.approx(expected[row.p1], abs=1e-9) for row in train)
    ordered = [row.calibrated for row in sorted(rows, key=lambda row: row.p1)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:]))
    table = spark.read.parquet(TrainingRun(spark, data_dir).path("reliability")).collect()
    for name in ("p1", "calibrated"):
        assert sum(row.n for row in table if row.score == name) == len(rows) - len(train)


def test_intervals_follow_from_the_counts(spark):
    labels = [1.0] * 60 + [0.0] * 40
    first = [1.0] * 50 + [0.0] * 10 + [0.0] * 30 + [1.0] * 10
    second = [1.0] * 45 + [0.0] * 5 + [1.0] * 8 + [0.0] * 2 + [0.0] * 40
    frames = {name: spark.createDataFrame(list(enumerate(zip(labels, guessed))), "id long, x struct<label: double, prediction: double>")
              .select("id", "x.*") for name, guessed in (("old", first), ("new", second))}
    old, new = compare_predictions(frames, "id").collect()
    assert (old.changed1, old.changed0, old.difference, old.low, old.high) == (0, 0, 0.0, 0.0, 0.0)
    assert (new.n1, new.n0, new.right1, new.right0, new.changed1, new.changed0) == (60, 40, 53, 40, 13, 10)
    spread = 1.96 * np.sqrt(((13 / 60 - (3 / 60) ** 2) / 60 + (10 / 40 - (10 / 40) ** 2) / 40) / 4)
    assert new.difference == pytest.approx((3 / 60 + 10 / 40) / 2)
    assert (new.low, new.high) == (pytest.approx(new.difference - spread), pytest.approx(new.difference + spread))
    one_label = {name: frame.filter("label = 1") for name, frame in frames.items()}
    assert all(row[-4:] == (None,) * 4 for row in compare_predictions(one_label, "id").collect())
    assert [row.n1 for row in compare_predictions({name: frame.limit(0) for name, frame in frames.items()}, "id").collect()] == [0, 0]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_phrases(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = insights.learn_phrases(spark, data_dir)
    assert_same_rows(found, data_dir, PHRASES_SQL, digits=6)
    run = TrainingRun(spark, data_dir)
    stored = {row.review_id: row.comments for row in spark.read.parquet(run.path("phrase_corpus")).collect()}
    phrases = {(row.first, row.second) for row in found.collect()}
    for row in run.prepared.select("review_id", "tokens").collect():
        read, i = [], 0
        while i < len(row.tokens):
            pair = tuple(row.tokens[i:i + 2])
            read.append("_".join(pair) if pair in phrases else pair[0])
            i += 2 if pair in phrases else 1
        assert stored[row.review_id] == " ".join(read)


def pick_plainly(rows, count):
    """Greedy picks from (key, p1, tokens) rows by comparing every row with every pick."""
    picks = []
    while len(picks) < count:
        best = None
        for key, p1, tokens in rows:
            similarity = max((len(tokens & other) / len(tokens | other) for _, _, other in picks), default=0.0)
            gain = round((1 - abs(2 * p1 - 1)) * (1 - similarity), 9)
            if gain > 0 and (best is None or (-gain, key) < best[:2]):
                best = (-gain, key, p1, tokens)
        if best is None:
            break
        picks.append(best[1:])
    return [key for key, _, _ in picks]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reviews_to_label(spark, request, which):
    data_dir = request.getfixturevalue(which)
    candidates = [(key, p1, frozenset(tokens)) for key, p1, tokens in duck_rows(data_dir, LABEL_CANDIDATES_SQL)[1]]
    found = sorted(insights.choose_reviews_to_label(spark, data_dir).collect())
    assert [row.review_id for row in found] == pick_plainly(candidates, 100)
    assert [row.rank for row in found] == list(range(1, len(found) + 1))


def test_picks_go_on_beyond_one_block(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(12)]
    rows = [(i, float(rng.choice([0.5, 0.45, 0.6, 0.9, rng.random()])), sorted(set(rng.choice(words, rng.integers(1, 7))))) for i in range(150)]
    candidates = spark.createDataFrame(rows, "review_id long, p1 double, tokens array<string>")
    expected = pick_plainly([(key, p1, frozenset(tokens)) for key, p1, tokens in rows], 40)
    assert [pick[0] for pick in pick_diverse(candidates, 40, block=7)] == expected
    assert pick_diverse(candidates.limit(0), 5) == []
