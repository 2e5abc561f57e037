"""Jobs that follow the review export month by month: a backtest, and a classifier that keeps learning."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiforge.operators import features as feat
from sentiforge.operators import metrics, model as mdl
from sentiforge.operators.corpus import CLASSES, add_tokens, attach_labels, label_dictionary
from sentiforge.operators.history import month_of, monthly_versions
from sentiforge.operators.incremental import learn_from, loss_slopes
from sentiforge.plans.context import MIN_DF, ReviewRun
from sentiforge.sources.outputs import checkpointed, write_table

#: The first month from which the saved classifier is updated instead of trained anew.
FIRST_UPDATE = dt.date(2026, 4, 1)
BACKTEST = "month date, n_train long, n_test long, n_terms int, balanced_accuracy double"


def monthly_reviews(run: ReviewRun) -> DataFrame:
    """(review_id, month, category, filtered, is_first, until): the labelled versions of reviews by month, written once."""
    versions = monthly_versions(run.reviews, "review_id", "updated_at", ["category", "comments"])
    return checkpointed(add_tokens(versions.filter(F.col("category").isin(*CLASSES)), "comments").drop("comments", "tokens"))


def current_before(versions: DataFrame, month) -> DataFrame:
    """The reviews as they stood before ``month``."""
    return versions.filter((F.col("month") < month) & (F.col("until").isNull() | (F.col("until") >= month)))


def summed_before(changes: DataFrame, months: list[dt.date], keys: list[str], counts: list[str]) -> DataFrame:
    """(month, keys..., counts...): monthly changes added up to the state before each of ``months``."""
    later = F.filter(F.array(*map(F.lit, months)), lambda month: month > F.col("since"))
    return (changes.withColumn("month", F.explode(later)).groupBy("month", *keys)
            .agg(*[F.sum(count).alias(count) for count in counts]))


def count_reviews(versions: DataFrame, months: list[dt.date]) -> dict[dt.date, tuple[Counter, Counter]]:
    """For each of ``months``, the reviews of each class known before it, and those first written in it."""
    known = versions.select("category", F.inline(F.array(
        F.struct(F.col("month").alias("since"), F.lit(1).alias("n")), F.struct(F.col("until").alias("since"), F.lit(-1).alias("n")))))
    changes = known.groupBy("category", "since").agg(F.sum("n").alias("n"))
    found = {month: (Counter(), Counter()) for month in months}
    for row in summed_before(changes, months, ["category"], ["n"]).collect():
        found[row.month][0][row.category] = row.n
    for row in versions.filter("is_first").groupBy("month", "category").count().collect():
        found[row.month][1][row.category] = row["count"]
    return found


def monthly_vocabularies(versions: DataFrame, n_known: dict[dt.date, int], min_df: float = MIN_DF) -> DataFrame:
    """(month, term_index, term): the vocabulary of the reviews known before each month; ``n_known`` is their number.

    A version's terms are added after its month and taken away after ``until``, so each text is counted twice at most,
    however many months it is part of.
    """
    added = feat.term_statistics(versions.withColumnRenamed("month", "since"), "filtered", ["since"])
    gone = feat.term_statistics(versions.filter("until IS NOT NULL").withColumnRenamed("until", "since"), "filtered", ["since"])
    changes = added.union(gone.select("term", "since", -F.col("term_count"), -F.col("doc_freq")))
    least = F.create_map(*[F.lit(x) for month, n in n_known.items() for x in (month, min_df * n)])
    known = (summed_before(changes, list(n_known), ["term"], ["term_count", "doc_freq"])
             .filter(F.col("doc_freq") >= least[F.col("month")]))
    # only so many terms can each be in 3% of all texts, so a month's window stays small
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("term_count"), "term"))
    return (known.select("month", (place - 1).alias("term_index"), "term").filter(F.col("term_index") < feat.MAX_VOCABULARY))


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, n_train, n_test, n_terms, balanced_accuracy) of a classifier trained before each month.

    It is tested on the reviews first written in the month, as they stood at its end. ``balanced_accuracy`` is NULL
    without a vocabulary or where either set lacks a class. Later rows never change an earlier month's result.
    """
    run = ReviewRun(spark, data_dir)
    versions = monthly_reviews(run)
    months = sorted(row.month for row in versions.select("month").distinct().collect())
    counts = {month: both for month, both in count_reviews(versions, months).items() if all(each.total() for each in both)}
    if not counts:
        return spark.createDataFrame([], BACKTEST)
    vocabularies = checkpointed(monthly_vocabularies(versions, {month: known.total() for month, (known, _) in counts.items()}))

    results = []
    for month, (known, new) in counts.items():
        terms = [row.term for row in vocabularies.filter(F.col("month") == month).orderBy("term_index").collect()]
        accuracy = None
        if terms and all(each[name] for each in (known, new) for name in CLASSES):
            vectors, label = feat.count_vectorizer(terms), (F.col("category") == CLASSES[0]).cast("double").alias("label")
            train, test = (vectors.transform(rows.select("review_id", label, "filtered")) for rows in (
                current_before(versions, month), versions.filter(F.col("is_first") & (F.col("month") == month))))
            model = mdl.fit_logistic(checkpointed(train.select("label", "features")))
            accuracy = metrics.confusion(mdl.score_with_model(model, test, ["label"])).first().balanced_accuracy
        results.append((month, known.total(), new.total(), len(terms), accuracy))
    return write_table(spark.createDataFrame(results, BACKTEST), run.path("backtest"))


def sparse_rows(rows: DataFrame, terms: list[str]) -> DataFrame:
    """(label, indices, values): how often each vocabulary term occurs in each row's ``filtered`` tokens."""
    vector = F.unwrap_udt(F.col("features"))
    return feat.count_vectorizer(terms).transform(rows).select(
        "label", "features", vector["indices"].alias("indices"), vector["values"].alias("values"))


def save_model(run: ReviewRun, month: dt.date, terms: list[str], weights: np.ndarray, curvature: np.ndarray) -> DataFrame:
    """Write one month's model: (term_index, term, weight, curvature), the intercept as the last row with term ''."""
    rows = zip(range(len(weights)), [*terms, ""], weights.tolist(), curvature.tolist())
    return write_table(run.spark.createDataFrame(list(rows), "term_index int, term string, weight double, curvature double"),
                       run.path("monthly_models", month.isoformat()))


def update_classifier(spark: SparkSession, data_dir: str, first_update: dt.date = FIRST_UPDATE) -> DataFrame:
    """(month, term, weight) of the model after every month; the intercept has the term ''.

    The first model is trained on the reviews known before ``first_update`` and named after the month before it. Each
    later month with labelled reviews updates the saved model from that month's reviews alone. The vocabulary and the
    label dictionary, saved as ``monthly_models/labels``, stay as they were.
    """
    run = ReviewRun(spark, data_dir)
    known = run.reviews.filter(month_of("updated_at") < first_update)
    first = monthly_versions(known, "review_id", "updated_at", ["category", "comments"]).filter("until IS NULL")
    first = checkpointed(add_tokens(first.filter(F.col("category").isin(*CLASSES)), "comments").select("category", "filtered"))
    labels = write_table(label_dictionary(first), run.path("monthly_models", "labels"))
    terms = feat.vocabulary_terms(feat.fit_vocabulary(first, "filtered", MIN_DF))
    rows = checkpointed(sparse_rows(attach_labels(first, labels), terms))
    trained = mdl.fit_logistic(rows)
    weights = np.append(trained.coefficients.toArray(), trained.intercept)
    named = (first_update - dt.timedelta(days=1)).replace(day=1)
    models = [(named, save_model(run, named, terms, weights, loss_slopes(rows, weights)[1]))]

    later = run.reviews.filter(month_of("updated_at") >= first_update)
    versions = checkpointed(add_tokens(monthly_versions(later, "review_id", "updated_at", ["category", "comments"])
                                       .filter(F.col("category").isin(*CLASSES)), "comments").select("month", "category", "filtered"))
    for month in sorted(row.month for row in versions.select("month").distinct().collect()):
        saved = models[-1][1].orderBy("term_index").toArrow()  # vocabulary-sized
        terms = saved["term"].to_pylist()[:-1]
        rows = checkpointed(sparse_rows(attach_labels(versions.filter(F.col("month") == month), labels), terms).drop("features"))
        weights, curvature = learn_from(rows, saved["weight"].to_numpy(), saved["curvature"].to_numpy())
        models.append((month, save_model(run, month, terms, weights, curvature)))
    return reduce(DataFrame.union, [table.select(F.lit(month).alias("month"), "term", "weight") for month, table in models])
