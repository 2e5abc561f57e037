"""Incremental upkeep of the prepared corpus table keyed by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_corpus(spark: SparkSession, table: DataFrame, new_versions: DataFrame, root: str) -> DataFrame:
    """Merge later file versions into a (path, text, category, modified_at) corpus table.

    Per path the latest version wins, against the table and within the new
    versions; an equal or older version changes nothing, so replays and
    exact repeats are harmless. A winning version that does not count
    (empty, hidden, wrongly nested) deletes the path. Only winning versions
    are decoded and stemmed, through the same stages as a full preparation.
    """
    from sentiforge.operators import files as fo
    from sentiforge.plans.folders import FolderRun
    newest = fo.current_files(new_versions)
    stored = table.select("path", F.col("modified_at").alias("_stored_at"))
    winners = (newest.join(stored, "path", "left")
               .filter(F.col("_stored_at").isNull() | (F.col("modified_at") > F.col("_stored_at")))
               .drop("_stored_at"))
    fresh = FolderRun(spark, "", root=root, listing=winners)
    added = fresh.corpus.join(fresh.files.select("path", "modified_at"), "path")
    kept = table.join(winners.select("path"), "path", "left_anti")
    return kept.select("path", "text", "category", "modified_at").unionByName(
        added.select("path", "text", "category", "modified_at"))


def table_fingerprint(df: DataFrame) -> tuple:
    """(rows, sum of one 64-bit row hash, sum of another): equal for tables holding the same rows.

    One aggregate with map-side combining, so comparing two large tables ships one row per task
    instead of shuffling both. The sums are exact decimals (no overflow); two different multisets of
    rows agree on all three only through a hash collision.
    """
    cols = [F.col(c) for c in sorted(df.columns)]
    # row hashes skip NULLs, so which columns are NULL is hashed too
    nulls = F.array(*[c.isNull() for c in cols])
    h1 = F.xxhash64(nulls, *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), nulls, *cols).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")).collect()[0]
    return r.n, r.s1, r.s2


def assert_same_rows(a: DataFrame, b: DataFrame, what: str) -> None:
    """Fail unless two tables hold the same multiset of rows (compared by fingerprint)."""
    if table_fingerprint(a) != table_fingerprint(b):
        raise AssertionError(f"{what}: tables differ")
