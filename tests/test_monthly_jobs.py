"""Monthly jobs against SQL counts, and what later rows and repeats may not change."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiforge.functions.text import tokenize
from sentiforge.plans import monthly
from sentiforge.plans.monthly_sql import BACKTEST_SIZES_SQL
from sentiforge.sources.tables import read_reviews
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def changed_export(spark, sf001, tmp_path_factory):
    """The export without rows from June on, in another order and with repeats."""
    folder = str(tmp_path_factory.mktemp("export"))
    reviews = read_reviews(spark, sf001).filter(F.col("updated_at") < dt.datetime(2026, 6, 1))
    reviews.union(reviews.filter("review_id % 3 = 0")).repartition(5, "film_id").write.parquet(f"{folder}/reviews.parquet")
    return folder


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_backtest_sizes(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = monthly.backtest_by_month(spark, data_dir)
    assert_same_rows(found.drop("balanced_accuracy"), data_dir, BACKTEST_SIZES_SQL)
    assert all(row.balanced_accuracy is None or 0 <= row.balanced_accuracy <= 1 for row in found.collect())


def test_sizes_do_not_follow_the_session_time_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same_rows(monthly.backtest_by_month(spark, sf001).drop("balanced_accuracy"), sf001, BACKTEST_SIZES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_later_rows_change_no_earlier_month(spark, sf001, changed_export):
    whole = {row.month: row for row in monthly.backtest_by_month(spark, sf001).collect()}
    part = sorted(monthly.backtest_by_month(spark, changed_export).collect())
    assert [row.month for row in part] == [dt.date(2026, month, 1) for month in range(2, 6)]
    for row in part:
        assert row[:4] == whole[row.month][:4]
        assert row.balanced_accuracy == pytest.approx(whole[row.month].balanced_accuracy, abs=0.02)


def mean_loss(rows, weights):
    """Mean log-loss of (tokens, label) rows under a model given as term -> weight."""
    margins = np.array([weights[""] + sum(weights.get(token, 0) for token in tokens) for tokens, _ in rows])
    signs = np.array([1 if label else -1 for _, label in rows])
    return np.logaddexp(0, -signs * margins).mean()


def test_updates_learn_from_their_month_and_forget_little(spark, sf001, changed_export):
    models = {}
    for row in monthly.update_classifier(spark, sf001).collect():
        models.setdefault(row.month, {})[row.term] = row.weight
    months = sorted(models)
    assert months == [dt.date(2026, month, 1) for month in range(3, 7)]
    assert len({frozenset(model) for model in models.values()}) == 1 and "" in models[months[0]]

    # plain reading of the export: the newest version of each review in a period
    rows = read_reviews(spark, sf001).select("review_id", "updated_at", "category", tokenize("comments").alias("tokens")).collect()
    first, later = {}, {}
    for row in sorted(rows, key=lambda row: row.updated_at):
        month = row.updated_at.date().replace(day=1)
        (first if month < months[1] else later.setdefault(month, {}))[row.review_id] = row
    labelled = [row for row in first.values() if row.category in ("pos", "neg")]
    counts = [sum(row.category == name for row in labelled) for name in ("neg", "pos")]
    one = "neg" if counts[0] < counts[1] else "pos"  # the less frequent class has label 1

    def sides(rows):
        return [(row.tokens, row.category == one) for row in rows if row.category in ("pos", "neg")]

    for before, month in zip(months, months[1:]):
        assert mean_loss(sides(later[month].values()), models[month]) < mean_loss(sides(later[month].values()), models[before])
    share = sum(label for _, label in sides(labelled)) / len(labelled)
    without_terms = -share * np.log(share) - (1 - share) * np.log(1 - share)
    assert all(mean_loss(sides(labelled), model) < without_terms for model in models.values())

    for row in monthly.update_classifier(spark, changed_export).collect():
        assert row.weight == pytest.approx(models[row.month][row.term], abs=1e-6)
