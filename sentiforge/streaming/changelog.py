"""Per-batch changelog tables of streams, read with the newest version of each key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentiforge.operators.versions import latest_versions


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table file or folder with a declared schema (never inferred).

    A single table file is matched through a one-file glob, since a file
    stream watches folders or patterns.
    """
    pattern = path
    if path.endswith(".parquet"):
        head, _, name = path.rpartition("/")
        pattern = f"{head}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)


def batch_writer(root: str, transform: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``root/batch_id=<id>``.

    Overwriting the batch's own folder makes a replay after a failure
    idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches written so far (empty with ``schema`` when none).

    Only a missing folder means that none was written; a folder that can't be listed is an error.
    """
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_from_changelog(spark: SparkSession, root: str, schema: T.StructType, key: str, order: str) -> DataFrame:
    """The table the changelog describes: per key its newest row."""
    return latest_versions(read_changelog(spark, root, schema), key, order)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
