"""Checks of the review export before training: which distinct rows are trainable and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.functions.text import tokenize
from sentiforge.operators.corpus import CLASSES


def review_reasons(reviews: DataFrame) -> DataFrame:
    """Every distinct review row with ``reason`` (NULL when trainable) and its number of ``copies``.

    Reasons, first that applies: 'superseded' (a later row of the same
    review exists), 'unlabelled' (NULL category), 'bad_category' (not exactly
    'pos' or 'neg'), 'no_tokens' (the comments give no token). Copies are
    collapsed by an aggregate with map-side combining before the per-review
    per-review comparison, so a group of repeated rows never reaches one task whole. The latest time
    per review is an aggregate joined back rather than a window: it combines map-side, and adaptive
    execution can split the join partition of a review with very many versions.
    """
    cols = [c for c in reviews.columns if c not in ("review_id", "updated_at")]
    distinct = (reviews.groupBy("review_id", "updated_at")
                .agg(F.max(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("copies"))
                .select("review_id", "updated_at", *[F.col("_r")[c].alias(c) for c in cols], "copies"))
    latest = reviews.groupBy("review_id").agg(F.max("updated_at").alias("_latest"))
    reason = (F.when(F.col("updated_at") < F.col("_latest"), "superseded")
              .when(F.col("category").isNull(), "unlabelled")
              .when(~F.col("category").isin(*CLASSES), "bad_category")
              .when(F.size(tokenize("comments")) == 0, "no_tokens"))
    return distinct.join(latest, "review_id").withColumn("reason", reason).drop("_latest")
