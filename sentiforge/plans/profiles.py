"""Profiles of the labelled review corpus and estimates that guide the run's parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.text import default_stop_words, tokenize
from sentiforge.operators import approx, profiling
from sentiforge.operators.duplicates import near_duplicate_pairs
from sentiforge.plans.context import ReviewRun
from sentiforge.sources.tables import read_stop_words

#: Document-frequency floors compared when choosing min_df.
MIN_DF_FLOORS = (0.005, 0.01, 0.03, 0.05, 0.1, 0.2)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: documents, empty documents, token counts and distinct texts."""
    return profiling.corpus_profile(ReviewRun(spark, data_dir).prepared)


def term_doc_freq_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, docs_pos, docs_neg, term_count) for every stop-word-free term, no floor."""
    return profiling.term_doc_freq_by_class(ReviewRun(spark, data_dir).prepared)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts found on both sides of the train/test split."""
    return profiling.split_leakage(ReviewRun(spark, data_dir).prepared)


def stopword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stop-word list (the default and each stored list) removes from the corpus."""
    run = ReviewRun(spark, data_dir)
    stored = (read_stop_words(spark, data_dir)
              .select("list_name", F.lower("word").alias("w"))
              .groupBy("list_name").agg(F.collect_set("w").alias("words")).collect())
    lists = {r.list_name: list(r.words) for r in stored}
    lists["default"] = [w.lower() for w in default_stop_words()]
    return profiling.stopword_coverage(run.prepared, lists)


def vocabulary_size_by_min_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size and token coverage at several document-frequency floors."""
    return profiling.vocabulary_size_by_min_df(ReviewRun(spark, data_dir).prepared, MIN_DF_FLOORS)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated number of distinct stop-word-free terms."""
    return approx.approx_vocabulary_size(ReviewRun(spark, data_dir).prepared)


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred terms found in the most labelled reviews."""
    return approx.top_terms_by_doc_freq(ReviewRun(spark, data_dir).prepared, 100)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile review length in tokens, overall and per class."""
    return approx.approx_length_quantiles(ReviewRun(spark, data_dir).prepared)


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id_a, review_id_b, jaccard): pairs of reviews whose texts are nearly the same.

    Reposts leak across the train/test split. Every current review (any category) with at least three
    tokens takes part; two reviews pair when their sets of consecutive token triples have Jaccard
    >= 0.8. The join is exact: no pair above the floor is missed and exact copies pair with 1.0.
    """
    run = ReviewRun(spark, data_dir)
    docs = run.current_with("comments").select("review_id", tokenize("comments").alias("tokens"))
    return near_duplicate_pairs(docs, "review_id", "tokens")


def review_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class group of current reviews: letters outside ASCII, which the tokenizer splits away.

    A class whose reviews are often written in other scripts loses most of its words to the
    training tokenizer; this profile shows how much, before a model is trained on it.
    """
    run = ReviewRun(spark, data_dir)
    return profiling.letter_profile(run.current_with("category", "comments"))
