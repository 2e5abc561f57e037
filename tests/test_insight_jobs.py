"""Label checks, film ratings, explained predictions, training on a given CSV, and the parameter search."""

import pytest
from pyspark.sql import functions as F

from sentiforge.operators import model as mdl
from sentiforge.plans import csv_training, insights, training
from sentiforge.plans.insights_sql import DECISIVE_TERMS_SQL
from sentiforge.plans.reviews_sql import VOCABULARY_SQL
from sentiforge.sources.csv import write_corpus_csv
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decisive_terms(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(insights.explain_predictions(spark, data_dir), data_dir, DECISIVE_TERMS_SQL)


def test_every_labelled_review_is_checked_by_another_folds_model(spark, sf001):
    run = training.TrainingRun(spark, sf001)
    rows = {row.review_id: row for row in insights.find_label_errors(spark, sf001).collect()}
    assert len(rows) == run.labelled.count()
    assert all(0 <= row.p_own <= 1 and row.suspect == (row.p_own < 0.5) for row in rows.values())
    assert sum(row.suspect for row in rows.values()) < len(rows) / 2
    suspects = spark.read.parquet(run.path("label_suspects"))
    assert suspects.count() == sum(row.suspect for row in rows.values())


def test_film_counts_add_up(spark, sf001):
    rows = insights.film_sentiment(spark, sf001).collect()
    predicted = training.score_new_reviews(spark, sf001).groupBy("predicted_category").count().collect()
    assert sum(row.n_predicted for row in rows) == sum(row["count"] for row in predicted) > 0
    assert sum(row.n_predicted_pos for row in rows) == sum(
        row["count"] for row in predicted if row.predicted_category == "pos")
    for row in rows:
        assert row.pos_share == pytest.approx(
            (row.n_labelled_pos + row.n_predicted_pos) / (row.n_labelled + row.n_predicted))


def test_training_on_a_given_csv(spark, sf001, tmp_path):
    labelled = training.TrainingRun(spark, sf001).labelled
    path = str(tmp_path / "my corpus")
    write_corpus_csv(labelled.select(F.col("category").alias("Category"), F.lit("x").alias("Source"),
                                     F.col("text").alias("Comments")), path)
    rows = csv_training.train_from_csv(spark, path).collect()
    expected = {term: doc_freq for _, term, _, doc_freq in duck_rows(sf001, VOCABULARY_SQL)[1]}
    assert {row.term: row.doc_freq for row in rows} == expected
    with pytest.raises(ValueError, match="Category"):
        write_corpus_csv(spark.createDataFrame([("good",)], "Comments string"), str(tmp_path / "unlabelled"))
        csv_training.train_from_csv(spark, str(tmp_path / "unlabelled"))


def test_parameter_search_scores_each_fold_with_the_other_folds_model(spark, sf001):
    run = training.TrainingRun(spark, sf001)
    table, best, search = mdl.cross_validate(run.train_features, reg=(0.01, 2.0), mix=(0.0,), iters=(5,))
    for row in table.collect():
        found = []
        for fold in range(5):
            model = mdl.fit_logistic(run.train_features.filter(F.col("fold") != fold), 5, row.reg_param)
            held = mdl.score_with_model(model, run.train_features.filter(F.col("fold") == fold), ["label"]).toPandas()
            right = held.prediction == held.label
            found.append((right[held.label == 1].mean() + right[held.label == 0].mean()) / 2)
        assert row.mean_metric == pytest.approx(sum(found) / 5)
    assert best[3] == max(row.mean_metric for row in table.collect())
    assert search.bestModel.getRegParam() == best[0]
