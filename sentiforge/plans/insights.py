"""Jobs that put the classifier to use: wrong labels, film ratings, explained predictions, phrases, what to label next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiforge.functions.split import fold_of, split_draw
from sentiforge.operators import model as mdl
from sentiforge.operators.corpus import CLASSES, add_tokens
from sentiforge.operators.phrases import find_phrases, join_tokens, joined_places, word_pairs
from sentiforge.operators.scoring import score_with_weights
from sentiforge.operators.selection import pick_diverse
from sentiforge.operators.weights import log_odds_intercept, log_odds_weights
from sentiforge.plans.context import NUM_FOLDS, ReviewRun
from sentiforge.plans.training import TrainingRun, score_new_reviews
from sentiforge.sources.outputs import checkpointed, write_table


def find_label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, category, fold, p_own, suspect): each labelled review, scored by a model that never saw it.

    ``p_own`` is the probability of the review's own category under the model of the other folds; below 0.5
    the label is suspect. It is NULL where the other folds lack a class. The suspects are written as
    ``label_suspects``, the least probable label first.
    """
    run = TrainingRun(spark, data_dir)
    rows = run.features.select("review_id", "category", "label", "features",
                               fold_of(split_draw("review_id", run.seed), NUM_FOLDS).alias("fold"))
    scored = mdl.score_out_of_fold(rows, ["review_id", "category", "label", "fold"], NUM_FOLDS)
    own = F.when(F.col("label") == 1.0, F.col("p1")).otherwise(1 - F.col("p1"))
    found = write_table(scored.select("review_id", "category", "fold", own.alias("p_own"), (own < 0.5).alias("suspect")),
                        run.path("label_checks"))
    write_table(found.filter("suspect").orderBy("p_own", "review_id"), run.path("label_suspects"))
    return found


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: labelled and predicted reviews, the positive ones of each, and the share of positive reviews.

    The saved classifier fills in for reviews without a category; other categories don't count.
    """
    predicted = score_new_reviews(spark, data_dir).select("review_id", "predicted_category")
    labelled, positive = F.col("category").isNotNull(), F.coalesce("category", "predicted_category") == "pos"
    counts = (ReviewRun(spark, data_dir).current_with("film_id", "category")
              .filter(F.col("category").isNull() | F.col("category").isin(*CLASSES))
              .join(predicted, "review_id", "left").groupBy("film_id")
              .agg(F.count_if(labelled).alias("n_labelled"), F.count_if(labelled & positive).alias("n_labelled_pos"),
                   F.count_if(~labelled).alias("n_predicted"), F.count_if(~labelled & positive).alias("n_predicted_pos")))
    return counts.withColumn("pos_share", (F.col("n_labelled_pos") + F.col("n_predicted_pos"))
                             / (F.col("n_labelled") + F.col("n_predicted")))


def explain_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(review_id, prediction, rank, term, term_count, contribution): what decided each test review's class.

    Lists the k terms whose count times weight pushed a review most towards its predicted class, under the
    log-odds model. Values are compared to nine decimals; equal ones go by term.
    """
    run = ReviewRun(spark, data_dir)
    weights = log_odds_weights(run.train, run.vocabulary)
    scored = score_with_weights(run.test, weights, log_odds_intercept(run.train)).select(
        "review_id", F.when(F.round("margin", 9) > 0, 1.0).otherwise(0.0).alias("prediction"))
    # the terms of a review lie in one partition, so they are counted before the shuffle
    counts = run.test.select("review_id", F.explode("filtered").alias("term")).groupBy("review_id", "term").agg(
        F.count("*").alias("term_count"))
    pushed = (counts.join(F.broadcast(weights.select("term", "weight")), "term").join(scored, "review_id")
              .withColumn("contribution", F.col("term_count") * F.col("weight"))
              .withColumn("push", F.round(F.when(F.col("prediction") == 1.0, F.col("contribution"))
                                          .otherwise(-F.col("contribution")), 9)).filter("push > 0"))
    rank = F.row_number().over(Window.partitionBy("review_id").orderBy(F.desc("push"), "term"))
    return pushed.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "review_id", "prediction", "rank", "term", "term_count", "contribution")


def choose_reviews_to_label(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """(rank, review_id, p1, similarity, gain): the unlabelled reviews that a person should label next.

    They are those that the log-odds model is least sure of, without near repeats; reviews without words don't count.
    """
    run = ReviewRun(spark, data_dir)
    unlabelled = add_tokens(run.current_with("category", "comments").filter("category IS NULL"), "comments").filter(F.size("filtered") > 0)
    docs = checkpointed(unlabelled.select("review_id", "filtered"))
    weights = log_odds_weights(run.train, run.vocabulary)
    scored = score_with_weights(docs, weights, log_odds_intercept(run.train)).select("review_id", "p1")
    candidates = checkpointed(docs.select("review_id", F.array_distinct("filtered").alias("tokens")).join(scored, "review_id"))
    picks = [(rank, *pick) for rank, pick in enumerate(pick_diverse(candidates, count), 1)]
    return write_table(spark.createDataFrame(picks, "rank int, review_id long, p1 double, similarity double, gain double"),
                       run.path("reviews_to_label"))


def learn_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """(first, second, pair_count, doc_freq, joined_count, score): two-word phrases of the labelled reviews.

    The labelled corpus with its phrases joined (``special_effects``) is written as ``phrase_corpus``: review_id,
    category and comments, to train on like the export.
    """
    run = ReviewRun(spark, data_dir)
    docs = checkpointed(run.prepared.select("review_id", word_pairs("tokens").alias("pairs")))
    phrases = checkpointed(find_phrases(docs.select(F.col("pairs.pair").alias("pairs"))))
    places = checkpointed(joined_places(docs, phrases, "review_id"))
    joined = places.groupBy("review_id").agg(F.array_sort(F.collect_list("pos")).alias("places"))
    tokens = F.when(F.col("places").isNull(), F.col("tokens")).otherwise(join_tokens(F.col("tokens"), F.col("places")))
    write_table(run.prepared.select("review_id", "category", "tokens").join(joined, "review_id", "left")
                .select("review_id", "category", F.array_join(tokens, " ").alias("comments")), run.path("phrase_corpus"))
    counts = places.groupBy("pair").agg(F.count("*").alias("joined_count"))
    return (phrases.join(counts, F.concat_ws(" ", "first", "second") == F.col("pair"), "left")
            .select("first", "second", "pair_count", "doc_freq", F.coalesce("joined_count", F.lit(0)).alias("joined_count"), "score"))
