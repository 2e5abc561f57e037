"""Model jobs: an independent Newton solve of the regularized objective, held-out accuracy, round trips."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from sentiforge.operators import model as mdl
from sentiforge.operators.model import fit_logistic, score_with_model
from sentiforge.plans import handoff, reports, training
from sentiforge.plans import reports_sql, reviews_sql
from sentiforge.plans.handoff_sql import LABELLED_PAIRS_SQL
from tests.oracle import assert_same_rows, duck_rows


def training_matrix(data_dir):
    """(X, y, terms) of the training rows: term counts over the vocabulary, labels 0/1."""
    _, vocab = duck_rows(data_dir, reviews_sql.VOCABULARY_SQL)
    _, counts = duck_rows(data_dir, reviews_sql.TERM_COUNT_VECTORS_SQL)
    _, sides = duck_rows(data_dir, reviews_sql.SPLIT_SIDES_SQL)
    _, prepared = duck_rows(data_dir, reviews_sql.PREPARED_REVIEWS_SQL)
    train = sorted(rid for rid, side in sides if side == "train")
    row = {rid: i for i, rid in enumerate(train)}
    x = np.zeros((len(train), len(vocab)))
    for rid, j, c in counts:
        if rid in row:
            x[row[rid], j] = c
    label = {rid: lab for rid, _, _, lab in prepared}
    y = np.array([label[rid] for rid in train])
    return x, y, {i: t for i, t, _, _ in vocab}


def objective(x, y, w, b, reg):
    sigma = x.std(axis=0, ddof=1)
    margin = x @ w + b
    ys = 2 * y - 1
    return np.mean(np.logaddexp(0.0, -ys * margin)) + reg / 2 * np.sum((sigma * w) ** 2)


def newton_optimum(x, y, reg, iters=100):
    """Minimize the objective by Newton's method on the standardized features (constant ones dropped)."""
    sigma = x.std(axis=0, ddof=1)
    keep = sigma > 0
    z = np.hstack([x[:, keep] / sigma[keep], np.ones((len(x), 1))])
    theta = np.zeros(z.shape[1])
    m = len(x)
    pen = np.full(z.shape[1], reg)
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(z @ theta)))
        grad = z.T @ (p - y) / m + pen * theta
        hess = (z.T * (p * (1 - p))) @ z / m + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    w = np.zeros(x.shape[1])
    w[keep] = theta[:-1] / sigma[keep]
    return w, theta[-1]


@pytest.fixture(scope="module")
def matrix(sf001):
    return training_matrix(sf001)


def test_converged_weights_are_the_optimum(spark, sf001, matrix):
    x, y, terms = matrix
    w, b = newton_optimum(x, y, 0.3)
    rows = {r.term_index: r for r in training.fit_logistic_converged(spark, sf001).collect()}
    assert set(rows) == set(terms) | {-1}
    assert rows[-1].term is None
    assert rows[-1].weight == pytest.approx(b, rel=1e-3, abs=1e-6)
    for j, t in terms.items():
        assert rows[j].term == t
        assert rows[j].weight == pytest.approx(w[j], rel=1e-3, abs=1e-6)


def test_regularization_path(spark, sf001, matrix):
    x, y, _ = matrix
    rows = sorted(training.regularization_path(spark, sf001).collect(), key=lambda r: r.reg_param)
    assert [r.reg_param for r in rows] == [0.01, 0.1, 0.3, 1.0, 3.0]
    for r in rows:
        w, b = newton_optimum(x, y, r.reg_param)
        assert r.objective == pytest.approx(objective(x, y, w, b, r.reg_param), rel=1e-6)
        assert r.intercept == pytest.approx(b, rel=1e-3, abs=1e-6)
        assert r.weight_norm == pytest.approx(np.linalg.norm(w), rel=1e-3)
    assert all(a.objective <= b.objective + 1e-12 for a, b in zip(rows, rows[1:]))


def test_ten_iteration_model_separates_held_out_rows(spark, sf001, matrix):
    x, _, terms = matrix
    weights = {r.term_index: r.weight for r in training.train_logistic(spark, sf001).collect()}
    assert set(weights) == set(terms) | {-1}
    for j in np.flatnonzero(x.std(axis=0) == 0):
        assert weights[int(j)] == 0.0
    scored = training.classify_corpus(spark, sf001).collect()
    assert len(scored) >= 100
    pos = [r for r in scored if r.label == 1.0]
    neg = [r for r in scored if r.label == 0.0]
    tpr = sum(r.prediction == 1.0 for r in pos) / len(pos)
    tnr = sum(r.prediction == 0.0 for r in neg) / len(neg)
    assert (tpr + tnr) / 2 > 0.5
    assert all((r.p1 > 0.5) == (r.prediction == 1.0) for r in scored)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_corpus_csv_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(handoff.write_corpus_csv(spark, data_dir), data_dir, LABELLED_PAIRS_SQL)
    # written again into the same folder: the earlier output is replaced, not added to
    assert_same_rows(handoff.write_corpus_csv(spark, data_dir), data_dir, LABELLED_PAIRS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_binned_roc_area_is_close_to_exact(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck_rows(data_dir, reports_sql.BINARY_METRICS_SQL)
    exact = dict(zip(cols, rows[0]))["roc_auc"]
    est = reports.approx_roc_auc(spark, data_dir).collect()[0].roc_auc
    if exact is None:
        assert est is None
    else:
        assert abs(est - exact) <= 0.005


def test_keyword_stability_counts_every_fold_list(spark, sf001):
    rows = training.keyword_stability(spark, sf001).collect()
    assert rows
    by_class = {}
    for r in rows:
        by_class.setdefault(r.category, []).append(r)
        assert 1 <= r.n_folds <= 5
        assert 1 <= r.best_rank <= r.mean_rank <= 10
    # five lists of ten keywords per class
    assert {c: sum(r.n_folds for r in rs) for c, rs in by_class.items()} == {"pos": 50, "neg": 50}
    # the stable keywords of the full model mostly reappear
    full = {(r.category, r.term) for r in training.keyword_report(spark, sf001).collect()}
    listed = {(r.category, r.term) for r in rows}
    assert len(full & listed) >= len(full) // 2


def test_best_set_is_refitted_on_all_training_rows(spark, sf001, matrix):
    run = training.TrainingRun(spark, sf001)
    scored = {r.review_id: r for r in training.score_best_model(spark, sf001).collect()}
    sets = spark.read.parquet(run.path("cross_validation")).collect()  # as the scoring run itself judged them
    assert len(sets) == 27
    best = min(sets, key=lambda r: (-r.mean_metric, r.reg_param, r.elastic_net, r.max_iter))
    refitted = fit_logistic(run.train_features, best.max_iter, best.reg_param, best.elastic_net)
    expected = {r.review_id: r for r in score_with_model(refitted, run.test_features, ["review_id", "label"]).collect()}
    assert set(scored) == set(expected)
    for key, row in scored.items():
        assert row.p1 == pytest.approx(expected[key].p1, abs=1e-6) and row.label == expected[key].label
        assert row.prediction == float(row.p1 > 0.5)
    tuned = training.classify_corpus_tuned(spark, sf001).collect()
    assert {(r.reg_param, r.elastic_net, r.max_iter) for r in tuned} == {(best.reg_param, best.elastic_net, best.max_iter)}
    assert {r.review_id: r.prediction for r in tuned} == {key: row.prediction for key, row in scored.items()}


def test_other_features_and_split_score_their_test_rows(spark, sf001):
    _, sides = duck_rows(sf001, reviews_sql.SPLIT_SIDES_SQL)
    hashed = training.classify_hashed_tfidf(spark, sf001).collect()
    assert {r.review_id for r in hashed} == {key for key, side in sides if side == "test"}
    drawn = training.classify_with_reference_split(spark, sf001).collect()
    assert {r.review_id for r in drawn} < {key for key, _ in sides} and 0.1 < len(drawn) / len(sides) < 0.3
    for rows in (hashed, drawn):
        right = [[r.prediction == label for r in rows if r.label == label] for label in (0.0, 1.0)]
        assert sum(sum(x) / len(x) for x in right) / 2 > 0.5


def test_parameter_search_caches_no_words_and_judges_in_one_pass(spark, sf001, monkeypatch):
    seen, fit = [], mdl.CrossValidator.fit
    monkeypatch.setattr(mdl.CrossValidator, "fit", lambda self, rows: seen.append((self, rows)) or fit(self, rows))
    mdl.cross_validate(training.TrainingRun(spark, sf001).train_features, reg=(0.5,), mix=(0.0,), iters=(1,))
    (search, rows), = seen
    assert set(rows.columns) == {"label", "features", "fold"}
    stock = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label")
    for pairs in ([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0)], [(1.0, 0.0), (1.0, 1.0)], [(0.0, 0.0), (0.0, 1.0)]):
        scored = spark.createDataFrame(pairs, "label double, prediction double")
        spark.sparkContext.setJobGroup(f"judge {pairs}", "")
        found = search.getEvaluator().evaluate(scored)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"judge {pairs}")
        assert found == pytest.approx(stock.evaluate(scored)) and 1 <= len(jobs) <= 2
