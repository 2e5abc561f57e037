"""Keep the current version of each key of a versioned export or listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None,
                    count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows equal in (key, order) must be identical copies, so which copy wins
    does not matter. The pick is an aggregate of ``max(struct(order, ...))``:
    its partial aggregation collapses copies and older versions on the map
    side, so even a key holding a third of all rows ships one row per map task
    into the shuffle. ``count_versions`` names an optional column with the
    number of distinct versions (distinct ``order`` values) of the key, computed
    by a narrow aggregate over (key, order) only.
    """
    columns = [c for c in (columns or df.columns) if c not in (key, order)]
    out_order = [c for c in df.columns if c in (key, order, *columns)]
    picked = (df.groupBy(key)
              .agg(F.max(F.struct(F.col(order), *[F.col(c) for c in columns])).alias("_v"))
              .select(*[F.col(c) if c == key else F.col("_v")[c].alias(c) for c in out_order]))
    if count_versions:
        counts = df.groupBy(key).agg(F.count_distinct(order).alias(count_versions))
        picked = picked.join(counts, key, "inner")
    return picked


def latest_before(df: DataFrame, key: str, order: str, cutoff) -> DataFrame:
    """Latest version per key among rows strictly before ``cutoff``."""
    return latest_versions(df.filter(F.col(order) < F.lit(cutoff)), key, order)


def merge_newer(current: DataFrame, updates: DataFrame, key: str, order: str) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key the row with the later ``order`` wins.

    Equal ``order`` values keep the stored row, so replaying the same updates
    (or exact repeats) leaves the table unchanged. The updates are reduced to
    one row per key first, then the two sides are combined with a full outer
    join on the key, which shuffles each side once.
    """
    cols = current.columns
    newest = latest_versions(updates.select(*cols), key, order)
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in cols])
    new = newest.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    joined = cur.join(new, F.col(f"c_{key}") == F.col(f"n_{key}"), "full_outer")
    take_new = F.col(f"c_{key}").isNull() | (
        F.col(f"n_{key}").isNotNull() & (F.col(f"n_{order}") > F.col(f"c_{order}")))
    return joined.select(*[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"c_{c}")).alias(c)
                           for c in cols])
