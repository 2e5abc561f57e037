"""Keyword, scoring and evaluation reports under the exactly defined log-odds stand-in model.

Smoothed log-odds weights over the training rows give a linear model whose
every number can be stated in SQL, so the ranking, scoring and metric steps
of the training run can be checked exactly; the trained MLlib model feeds
the same operators in :mod:`sentiforge.plans.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.operators import metrics, ranking, scoring
from sentiforge.operators.weights import log_odds_intercept, log_odds_weights as lo_weights, term_weights as pair
from sentiforge.operators.corpus import add_tokens
from sentiforge.plans.context import ReviewRun


def _log_odds(run: ReviewRun) -> DataFrame:
    return lo_weights(run.train, run.vocabulary)


def _scored(run: ReviewRun) -> DataFrame:
    w = _log_odds(run)
    return scoring.score_with_weights(run.test, w, log_odds_intercept(run.train), keep=["label"])


def log_odds_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_index, term, d1, d0, weight): smoothed log-odds of every vocabulary term on training rows."""
    return _log_odds(ReviewRun(spark, data_dir))


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_index, term, weight): each feature weight paired with its vocabulary term."""
    run = ReviewRun(spark, data_dir)
    return pair(run.vocabulary, _log_odds(run).select("term_index", "weight"))


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, weight, rank_asc, rank_desc): every term ordered by signed weight, both ways."""
    return ranking.rank_terms(term_weights(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(category, rank, term, weight): the k terms that most strongly signal each class."""
    run = ReviewRun(spark, data_dir)
    weights = pair(run.vocabulary, _log_odds(run).select("term_index", "weight"))
    return ranking.top_keywords(weights, run.class_names, k)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, label, margin, p1, prediction) for every test review."""
    return _scored(ReviewRun(spark, data_dir)).select("review_id", "label", "margin", "p1", "prediction")


def evaluate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: confusion counts, balanced accuracy (the printed 'accuracy'), accuracy, ROC area."""
    return metrics.evaluate_binary(_scored(ReviewRun(spark, data_dir)))


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction report: test reviews by descending probability of label 0."""
    run = ReviewRun(spark, data_dir)
    return scoring.rank_predictions(_scored(run), run.class_names, by_label=0)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(threshold, tpr, fpr, n_at) at every distinct p1 of the scored test reviews."""
    return metrics.roc_curve_points(_scored(ReviewRun(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ROC area of the scored test reviews from a fixed score histogram."""
    return metrics.approx_roc_auc(_scored(ReviewRun(spark, data_dir)))


def preview_stage(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n labelled reviews with the smallest ids: comments beside tokens, filtered tokens and label."""
    run = ReviewRun(spark, data_dir)
    first = run.labelled.orderBy("review_id").limit(n)  # tokenized after the choice
    return (add_tokens(run.with_sides(first)).select("review_id", "comments", "tokens", "filtered", "label")
            .orderBy("review_id"))
