"""Streaming jobs over the review export and the landing-folder listing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiforge.functions.text import remove_stop_words, tokenize
from sentiforge.operators.features import term_statistics
from sentiforge.operators.scoring import score_with_weights
from sentiforge.operators.versions import latest_versions
from sentiforge.operators.weights import log_odds_intercept, log_odds_weights
from sentiforge.plans.context import ReviewRun
from sentiforge.session import output_path
from sentiforge.sources.tables import REVIEW_FILES_SCHEMA, REVIEWS_SCHEMA, table_path
from sentiforge.streaming.changelog import (batch_writer, current_from_changelog, file_stream, read_changelog,
                                           run_available)

CORPUS_ROOT = "/landing/review_corpus/"

CORPUS_CHANGES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("counted", T.BooleanType()), T.StructField("batch_id", T.IntegerType()),
])


def ingest_corpus_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                         root: str = CORPUS_ROOT) -> DataFrame:
    """Keep the stemmed, labelled corpus current as file versions land; return the final table.

    Each batch prepares its newest version of every path with the batch stages
    (decode, words, stems) and appends it to the corpus changelog; files that don't count are
    appended too, as deletions, and to a reject table with their reason.
    The corpus table is the newest entry per path that counts.
    """
    from sentiforge.plans.folders import FolderRun
    base = output_path(spark, data_dir, "stream_corpus_v2")
    stream = file_stream(spark, table_path(data_dir, "review_files"), REVIEW_FILES_SCHEMA, files_per_trigger)

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        run = FolderRun(spark, data_dir, root=root, listing=batch)
        rejects = run.checked.filter(F.col("reason").isNotNull()).select("path", "modified_at", "reason")
        rejects.write.mode("overwrite").parquet(f"{base}/rejects/batch_id={batch_id}")
        counted = run.corpus.join(run.files.select("path", "modified_at"), "path").withColumn("counted", F.lit(True))
        dropped = rejects.select("path", F.lit(None).cast("string").alias("text"),
                                 F.lit(None).cast("string").alias("category"), "modified_at",
                                 F.lit(False).alias("counted"))
        return counted.select("path", "text", "category", "modified_at", "counted").unionByName(dropped)

    run_available(stream.writeStream.foreachBatch(batch_writer(f"{base}/changes", prepare)), f"{base}/checkpoint")
    cur = current_from_changelog(spark, f"{base}/changes", CORPUS_CHANGES, "path", "modified_at")
    return cur.filter(F.col("counted")).select("path", "text", "category", "modified_at")


SCORE_CHANGES = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("category", T.StringType()), T.StructField("margin", T.DoubleType()),
    T.StructField("p1", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("batch_id", T.IntegerType()),
])


def stream_score_reviews(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Score review versions as they arrive with a model fitted once beforehand; one score per review.

    The model (log-odds weights and intercept of the training run) is computed
    in batch and written before the stream first starts; later starts use the
    saved one, so all scores of the table come from one model.
    """
    base = output_path(spark, data_dir, "stream_scores_v2")
    try:
        spark.read.parquet(f"{base}/model/intercept")  # written last, so the weights are there
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        run = ReviewRun(spark, data_dir)
        weights = log_odds_weights(run.train, run.vocabulary).select("term_index", "term", "weight")
        weights.write.mode("overwrite").parquet(f"{base}/model/weights")
        run.train.select(log_odds_intercept(run.train).alias("intercept")).limit(1) \
            .write.mode("overwrite").parquet(f"{base}/model/intercept")
    model = spark.read.parquet(f"{base}/model/weights")
    intercept = spark.read.parquet(f"{base}/model/intercept").collect()[0].intercept

    stream = file_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA, files_per_trigger).select(
        "review_id", "updated_at", "category", "comments")

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        newest = latest_versions(batch, "review_id", "updated_at", ["category", "comments"])
        docs = newest.select("review_id", "updated_at", "category",
                             remove_stop_words(tokenize("comments")).alias("filtered"))
        return score_with_weights(docs, model, intercept, keep=["updated_at", "category"]).select(
            "review_id", "updated_at", "category", "margin", "p1", "prediction")

    run_available(stream.writeStream.foreachBatch(batch_writer(f"{base}/changes", score)), f"{base}/checkpoint")
    cur = current_from_changelog(spark, f"{base}/changes", SCORE_CHANGES, "review_id", "updated_at")
    return cur.select("review_id", "updated_at", "category", "margin", "p1", "prediction")


TERM_CHANGES = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("filtered", T.ArrayType(T.StringType())), T.StructField("batch_id", T.IntegerType()),
])


def stream_term_doc_freq(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running document frequency of every stop-word-free term over the current version of each review.

    Each batch appends the terms of its newest version of every review to a changelog. The terms of the newest entry
    per review count, so a newer version takes back those of the older one, and late or repeated rows change nothing.
    """
    base = output_path(spark, data_dir, "stream_term_doc_freq_v2")
    stream = file_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA, files_per_trigger)

    def newest_terms(batch: DataFrame, batch_id: int) -> DataFrame:
        newest = latest_versions(batch, "review_id", "updated_at", ["comments"])
        return newest.select("review_id", "updated_at", remove_stop_words(tokenize("comments")).alias("filtered"))

    run_available(stream.writeStream.foreachBatch(batch_writer(f"{base}/changes", newest_terms)), f"{base}/checkpoint")
    current = current_from_changelog(spark, f"{base}/changes", TERM_CHANGES, "review_id", "updated_at")
    return term_statistics(current).select("term", "doc_freq", "term_count")


ARRIVALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("grp", T.StringType()),
    T.StructField("review_id", T.LongType()), T.StructField("n_versions", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
])


def stream_hourly_arrivals(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                           lateness: str | None = None) -> DataFrame:
    """Hourly counts of review versions by class as the export streams in, late versions included.

    The state of an hour holds the versions of each review seen in it, so repeats count once across batches. It is kept
    for good, as a row may arrive however late, unless ``lateness`` (such as ``180 days``) bounds the delay. Every batch
    writes the counts that it changed; the newest one of each review and hour counts. Hours start in UTC whatever the
    session's time zone.
    """
    base = output_path(spark, data_dir, "stream_hourly_arrivals_v3")
    stream = file_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA, files_per_trigger)
    if lateness:
        stream = stream.withWatermark("updated_at", lateness)
    grp = (F.when(F.col("category").isin("pos", "neg"), F.col("category"))
           .when(F.col("category").isNull(), "unlabelled").otherwise("other"))
    counts = (stream.groupBy(F.window("updated_at", "1 hour"), grp.alias("grp"), "review_id")
              .agg(F.size(F.collect_set("updated_at")).cast("long").alias("n_versions"))
              .select(F.col("window.start").alias("window_start"), "grp", "review_id", "n_versions"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{base}/changes", lambda b, i: b)),
                  f"{base}/checkpoint")
    # versions are only ever added to an hour, so its largest count is the newest
    newest = (read_changelog(spark, f"{base}/changes", ARRIVALS).groupBy("window_start", "grp", "review_id")
              .agg(F.max("n_versions").alias("n_versions")))
    return (newest.groupBy("window_start", "grp")
            .agg(F.sum("n_versions").alias("n_versions"), F.count("*").alias("n_reviews")))
