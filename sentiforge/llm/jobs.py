"""The training-data queries: each applies one operator, with production settings, to a stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.llm import (encoding, exact_search, fill_in_middle, importance, language, language_model, licenses,
                            line_templates, mixing, near_duplicates, near_search, quality)
from sentiforge.sources.tables import read_table


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with a 32,000-piece model.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the variable ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding.encode_texts(read_table(spark, data_dir, "documents"), model, with_ids=False)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that aren't held out."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, counted and labelled."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents")).drop("notices")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    return language.predict_language(read_table(spark, data_dir, "documents"))


def group_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), 3, 0.85)


def drop_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_dropped")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the documents that aren't held out."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, scored in whole numbers."""
    return exact_search.exact_top_k(read_table(spark, data_dir, "embeddings")).withColumn("score", F.col("score").cast("long"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading plan of a mix of all sources: block and place of each document in each of its passes."""
    rows = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("row_id"), "source", mixing.count_words("text").alias("tokens"))
    return mixing.mix_sources(rows).withColumnRenamed("row_id", "doc_id")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth embedding."""
    return near_search.near_neighbours(read_table(spark, data_dir, "embeddings"))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of its output and of its restored text."""
    return fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), with_text=False)


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document against the benchmark texts, and the rank of the 5% drawn."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
