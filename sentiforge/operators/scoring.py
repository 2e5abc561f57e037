"""Score documents with a linear term-weight model and report the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiforge.operators.ranking import global_rank


def probability(margin: Column) -> Column:
    """Logistic function of the margin: P(label 1)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def hard_prediction(p1: Column, threshold: float = 0.5) -> Column:
    return F.when(p1 > threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def score_with_weights(docs: DataFrame, weights: DataFrame, intercept, key: str = "review_id",
                       tokens: str = "filtered", keep: list[str] | None = None) -> DataFrame:
    """(key, *keep, margin, p1, prediction) with margin = intercept + sum of count x weight.

    Summing the weight of every token occurrence equals summing count x weight
    over the document's vocabulary terms. Each row's tokens are exploded in
    place (documents without tokens survive via ``explode_outer``), the weight
    table (vocabulary-sized, capped) is broadcast, and the per-document sum
    collapses map-side, because all tokens of a document sit in one partition.
    """
    keep = keep or []
    w = weights.filter(F.col("term_index") >= 0).select(F.col("term").alias("_t"), F.col("weight").alias("_w"))
    occ = docs.select(key, *keep, F.explode_outer(F.col(tokens)).alias("_tok"))
    summed = (occ.join(F.broadcast(w), F.col("_tok") == F.col("_t"), "left")
              .groupBy(key, *keep).agg(F.sum(F.coalesce(F.col("_w"), F.lit(0.0))).alias("_s")))
    icpt = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    margin = F.coalesce(F.col("_s"), F.lit(0.0)) + icpt
    out = summed.withColumn("margin", margin).withColumn("p1", probability(F.col("margin")))
    return out.withColumn("prediction", hard_prediction(F.col("p1"))).drop("_s")


def rank_predictions(scored: DataFrame, class_names: dict[float, str], by_label: int = 0,
                     key: str = "review_id", limit: int | None = None) -> DataFrame:
    """The prediction report sorted by descending confidence in ``by_label``.

    (key, category, probability, label, prediction, rank): ``probability`` is
    P(by_label); rank is the 1-based position by probability descending, ties
    by key. Numbering uses a distributed global rank, never one task.
    """
    prob = F.col("p1") if by_label == 1 else F.lit(1.0) - F.col("p1")
    names = F.create_map(*[x for lab, name in sorted(class_names.items()) for x in (F.lit(lab), F.lit(name))])
    rep = scored.select(key, names[F.col("label")].alias("category"), prob.alias("probability"),
                        "label", "prediction")
    ranked = global_rank(rep, [F.col("probability").desc(), F.col(key).asc()])
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked
