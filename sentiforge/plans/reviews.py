"""Jobs over the review export: current versions, tokens, labels, features and splits."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.text import remove_stop_words, remove_words, tokenize
from sentiforge.operators import features as feat
from sentiforge.operators.versions import latest_versions
from sentiforge.plans.context import ReviewRun
from sentiforge.sources.outputs import write_table
from sentiforge.sources.outputs import checkpointed
from sentiforge.sources.tables import read_stop_words


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every review, with its number of distinct versions, written as a table.

    The table replaces the earlier one and is what training and scoring read.
    """
    run = ReviewRun(spark, data_dir)
    cur = latest_versions(run.reviews, "review_id", "updated_at",
                          ["film_id", "critic_id", "category", "comments"], count_versions="n_versions")
    cur = cur.select("review_id", "film_id", "critic_id", "updated_at", "category", "comments",
                     F.col("n_versions").cast("bigint"))
    return write_table(cur, run.path("current_reviews"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, tokens) of every current review, whatever its category."""
    run = ReviewRun(spark, data_dir)
    return run.current_with("comments").select("review_id", tokenize("comments").alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, filtered): tokens of every current review without default English stop words."""
    run = ReviewRun(spark, data_dir)
    return run.current_with("comments").select("review_id", remove_stop_words(tokenize("comments")).alias("filtered"))


def stored_word_list(stop_words: DataFrame, list_name: str) -> list[str]:
    """Lower-cased distinct words of one stored list (NULL words ignored, entries used as stored).

    A stop-word list is a small, fixed table; it is collected once so the
    filter runs as an in-memory set lookup inside each task.
    """
    rows = (stop_words.filter((F.col("list_name") == list_name) & F.col("word").isNotNull())
            .select(F.lower("word").alias("w")).distinct().collect())
    return [r.w for r in rows]


def remove_listed_stopwords(spark: SparkSession, data_dir: str, list_name: str = "long") -> DataFrame:
    """(review_id, filtered): tokens without the words of a stored stop-word list."""
    run = ReviewRun(spark, data_dir)
    words = stored_word_list(read_stop_words(spark, data_dir), list_name)
    return run.current_with("comments").select("review_id", remove_words(tokenize("comments"), words).alias("filtered"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, label, n_docs): the label dictionary of the labelled reviews."""
    return ReviewRun(spark, data_dir).dictionary


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, tokens, filtered, label) for every labelled review."""
    return ReviewRun(spark, data_dir).prepared.select("review_id", "tokens", "filtered", "label")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary: terms in at least 3% of labelled reviews, by total count (error if empty)."""
    run = ReviewRun(spark, data_dir)
    run.terms  # raises on an empty vocabulary
    return run.vocabulary


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term_index, count) term-count features of the labelled reviews, long form."""
    run = ReviewRun(spark, data_dir)
    return feat.count_vectors(run.prepared, run.terms)


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, bucket, count): filtered tokens per hash bucket of 3,000."""
    return feat.hashed_tf(ReviewRun(spark, data_dir).prepared, 3000)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, doc_freq, idf) for all 3,000 hash buckets, fitted on all labelled reviews."""
    run = ReviewRun(spark, data_dir)
    _, model = feat.fit_idf(run.prepared, 3000, 2)
    return feat.idf_table(spark, model, feat.hashed_tf(run.prepared, 3000))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, bucket, value): hashed count times bucket IDF per labelled review."""
    run = ReviewRun(spark, data_dir)
    tf, model = feat.fit_idf(run.prepared, 3000, 2)
    return feat.tfidf_vectors(run.prepared, tf, model)


def idf_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_index, term, doc_freq, idf): MLlib's IDF stage fitted on the term-count features."""
    run = ReviewRun(spark, data_dir)
    vec = feat.count_vectorizer(run.terms, "filtered", "tf").transform(run.prepared)
    model = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2).fit(vec)
    # the vocabulary's own document frequencies; the model zeroes them below its minimum
    idf = feat.idf_values(spark, model, "term_index")
    return (run.vocabulary.select("term_index", "term", "doc_freq").join(F.broadcast(idf), "term_index")
            .select("term_index", "term", "doc_freq", "idf"))


def hashed_bucket_collisions(spark: SparkSession, data_dir: str, num_features: int = 3000) -> DataFrame:
    """Hash buckets shared by two or more distinct terms, with the terms and their occurrences."""
    run = ReviewRun(spark, data_dir)
    occ = (run.prepared.select(F.explode("filtered").alias("term"))
           .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    with_bucket = feat.term_buckets(occ, num_features)
    grouped = (with_bucket.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n_terms"), F.collect_list("term").alias("terms"),
                    F.sum("n").alias("n_occurrences")))
    return (grouped.filter(F.col("n_terms") >= 2)
            .select(F.col("bucket").cast("int"), "n_terms", F.array_sort("terms").alias("terms"),
                    F.col("n_occurrences").cast("bigint")))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, split): seeded, partitioning-independent 80/20 train/test sides."""
    return ReviewRun(spark, data_dir).sides.select("review_id", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, n_docs): labelled reviews on each side of the split."""
    return (ReviewRun(spark, data_dir).sides.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_docs")))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fold, n_docs, n_label1): cross-validation folds of the training rows."""
    run = ReviewRun(spark, data_dir)
    return (run.sides.filter(F.col("split") == "train").groupBy("fold")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("label") == 1.0).alias("n_label1")))


def fit_vocabulary_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary fitted on training rows only, so test text cannot shape the features."""
    run = ReviewRun(spark, data_dir)
    vocab = checkpointed(feat.fit_vocabulary(run.train, "filtered", run.min_df))
    feat.vocabulary_terms(vocab)
    return vocab
