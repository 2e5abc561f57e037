"""Write named output tables to the shared folder and read them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sentiforge.session import shared_root


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and return the written table.

    Returning the read-back table cuts the lineage: later steps and reruns
    start from the written files, which survive lost executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and continue from the written files.

    This cuts the lineage like ``checkpoint()`` and survives lost executors, but the columnar files
    let later steps read only the columns they use and write faster than serialized rows. Each call
    writes a folder of its own, so a DataFrame read from an earlier one is never overwritten.
    """
    path = "/".join([shared_root(df.sparkSession), "sentiforge", "stages", uuid.uuid4().hex])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
