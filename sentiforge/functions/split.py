"""Seeded train/test split and cross-validation folds that don't depend on partitioning.

A row's draw ``h`` is the first eight hexadecimal digits of the MD5 digest of
``'<seed>:<key>'`` read as an unsigned 32-bit integer. The same key always
gets the same side, whatever the row order, partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_draw(key, seed: int = 100) -> Column:
    """The unsigned 32-bit draw of a key (bigint from 0 to 2^32 - 1)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(draw, train_fraction: float = 0.8) -> Column:
    """'train' when draw / 2^32 < train_fraction, else 'test'."""
    d = F.col(draw) if isinstance(draw, str) else draw
    return F.when(d.cast("double") / F.lit(TWO_POW_32) < F.lit(train_fraction), "train").otherwise("test")


def fold_of(draw, num_folds: int = 5) -> Column:
    """Cross-validation fold of a training row: draw mod ``num_folds``."""
    d = F.col(draw) if isinstance(draw, str) else draw
    return (d % F.lit(num_folds)).cast("int")
