"""Bounded-memory estimates over the corpus: distinct terms, frequent terms and length quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.operators.features import term_statistics


def approx_vocabulary_size(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: n_terms, a HyperLogLog++ estimate of the distinct filtered terms.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    task whatever the corpus size; ``rsd`` 0.01 keeps the relative error far
    inside 5%.
    """
    return (prepared.select(F.explode("filtered").alias("term"))
            .agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("n_terms")))


def top_terms_by_doc_freq(prepared: DataFrame, k: int = 100) -> DataFrame:
    """(term, doc_freq): the k terms found in the most documents, ties by term.

    Document frequencies are aggregated exactly (partial counts per task,
    then one shuffle by term), which meets any error bound; the top-k merges
    per-partition heaps of k rows.
    """
    stats = term_statistics(prepared, "filtered")
    return stats.orderBy(F.desc("doc_freq"), F.asc("term")).limit(k).select("term", "doc_freq")


def approx_length_quantiles(prepared: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """(grp, q, n_tokens): approximate token-count quantiles overall ('all') and per class.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most 1/``accuracy`` of the group size.
    """
    length = F.size("tokens")
    qs = [float(q) for q in quantiles]
    per = prepared.groupBy(F.col("category").alias("grp")).agg(F.percentile_approx(length, qs, accuracy).alias("v"))
    allq = prepared.agg(F.percentile_approx(length, qs, accuracy).alias("v")).select(F.lit("all").alias("grp"), "v")
    both = per.unionByName(allq)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n_tokens"))
    return (both.select("grp", F.inline(pairs))
            .select("grp", F.col("q").cast("double"), F.col("n_tokens").cast("bigint")))
