"""Bounded samples of labelled rows for fitting classifiers, and the hold-out rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.sources.outputs import checkpointed


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept out of training: the CRC-32 of its key as text falls into ``fold``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, key: str, size: int, most: int = 60_000) -> DataFrame:
    """At most ``size`` rows of every label, chosen by a hash of ``key``; fewer where that would be over ``most`` in all.

    A first pass counts the labels without reading other columns; the second reads only about as many
    rows as are wanted, so that no large label is gathered in one task. Every label has one row at least.
    """
    counts = checkpointed(rows.groupBy(label).count())
    size = max(min(size, most // max(counts.count(), 1)), 1)
    draw = F.xxhash64(F.lit("sample"), F.col(key))
    share = F.pmod(draw, F.lit(1 << 30)) / float(1 << 30)
    order = Window.partitionBy(label).orderBy(draw, key)
    return (rows.join(counts, label)
            .filter(share < (1.5 * size + 50) / F.col("count")).drop("count")
            .withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= size).drop("_place"))
