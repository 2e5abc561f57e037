"""The CSV hand-off of the labelled review corpus between preparation and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.plans.context import ReviewRun
from sentiforge.sources.csv import read_corpus_csv as read_csv
from sentiforge.sources.csv import write_corpus_csv as write_csv


def write_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled corpus as CSV (header Comments,Category, no index) and return it as read back."""
    run = ReviewRun(spark, data_dir)
    path = run.path("corpus_csv")
    write_csv(run.labelled.select(F.col("text").alias("Comments"), F.col("category").alias("Category")), path)
    return read_corpus(spark, path)


def read_corpus(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """(comments, category) of a corpus CSV, bound by header name whatever the column order.

    Both stay strings as written, also where all look like numbers or dates. An empty field reads as ''
    (never NULL) and the text 'null' stays a string. A missing column is an error that names it.
    """
    df = read_csv(spark, path, infer_schema)
    cols = {c.lower(): c for c in df.columns}
    for name in ("Comments", "Category"):
        if name.lower() not in cols:
            raise ValueError(f"{path} has no column {name}")
    return df.select(F.coalesce(F.col(cols["comments"]).cast("string"), F.lit("")).alias("comments"),
                     F.col(cols["category"]).cast("string").alias("category"))
