"""Read the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of the review export (one row per exported review version).
REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("critic_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("comments", T.StringType()),
])

#: Declared schema of a landing-folder listing; it is also what Spark's
#: ``binaryFile`` reader yields for a folder, after renaming
#: ``modificationTime`` to ``modified_at``.
REVIEW_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_files")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List a real landing folder as (path, modified_at, length, content).

    Spark's ``binaryFile`` source lists every file under ``root`` (any depth,
    hidden names included by turning off the default path filters is not
    possible, so Spark itself skips names starting with '_' or '.'), which is
    the same shape as a stored listing table. Local files are listed by their
    plain path, without ``file:``.
    """
    df = (spark.read.format("binaryFile")
          .option("recursiveFileLookup", "true")
          .load(root))
    return df.selectExpr("regexp_replace(path, '^file:/+', '/') AS path", "modificationTime AS modified_at", "length", "content")
