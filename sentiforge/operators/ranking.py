"""Orderings of terms and rows: signed-weight ranks, keyword lists and global row ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.session import ensure_checkpoint_dir

#: Weights are compared after rounding to this many decimals, so the summation
#: order of floating-point arithmetic cannot reorder near-ties.
WEIGHT_DECIMALS = 9


def rank_terms(weights: DataFrame) -> DataFrame:
    """(term, weight, rank_asc, rank_desc): every term by signed weight, both ways, ties by term.

    The input is vocabulary-sized (capped), so the two unpartitioned ranking
    windows run over a bounded number of rows.
    """
    r = F.round(F.col("weight"), WEIGHT_DECIMALS)
    asc = Window.orderBy(r.asc(), F.col("term").asc())
    desc = Window.orderBy(r.desc(), F.col("term").asc())
    return weights.select("term", "weight",
                          F.row_number().over(asc).cast("int").alias("rank_asc"),
                          F.row_number().over(desc).cast("int").alias("rank_desc"))


def top_keywords(weights: DataFrame, class_names: dict[float, str], k: int = 10) -> DataFrame:
    """(category, rank, term, weight): the k strongest terms of each class.

    Label 1.0's class gets the k largest signed weights, label 0.0's class the
    k smallest; ties go to the term first in ascending order. ``class_names``
    maps labels to class names, so a reversed label mapping still lists each
    term under the class it signals.
    """
    r = F.round(F.col("weight"), WEIGHT_DECIMALS)
    parts = []
    for label, ascending in ((1.0, False), (0.0, True)):
        if label not in class_names:
            continue
        order = [r.asc() if ascending else r.desc(), F.col("term").asc()]
        top = weights.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        parts.append(top.select(F.lit(class_names[label]).alias("category"),
                                F.row_number().over(w).cast("int").alias("rank"),
                                "term", "weight"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                num_partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned on the full sort key (so one hot leading
    value is still split by the tie-breakers), numbered inside each range,
    and shifted by the row counts of all earlier ranges. Only the per-range
    counts (one row per partition) pass through an unpartitioned window. Tables
    of more than two billion rows need the ``kind`` long.
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ensure_checkpoint_dir(df.sparkSession)
    # written once, so the local numbers and the range sizes see the same ranges
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
            .drop("_part", "_local", "_offset"))
