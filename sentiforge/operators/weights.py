"""Per-term weights: smoothed log-odds between the classes and model coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_counts(train: DataFrame) -> tuple[Column, Column]:
    """(n1, n0) as scalar subqueries: training rows with label 1.0 and 0.0."""
    agg = train.agg(F.count_if(F.col("label") == 1.0).alias("n1"),
                    F.count_if(F.col("label") == 0.0).alias("n0"))
    return agg.select("n1").scalar(), agg.select("n0").scalar()


def log_odds_weights(train: DataFrame, vocabulary: DataFrame, tokens: str = "filtered") -> DataFrame:
    """(term_index, term, d1, d0, weight) for every vocabulary term.

    d1 and d0 count the label-1 and label-0 training rows containing the term;
    weight = ln((d1 + 1) / (n1 + 2)) - ln((d0 + 1) / (n0 + 2)). Each document
    contributes its distinct tokens once; the (capped) vocabulary is the small
    join side and the counts aggregate map-side before the shuffle by term.
    """
    n1, n0 = class_counts(train)
    vocab = vocabulary.select("term_index", "term")
    present = (train.select("label", F.explode(F.array_distinct(F.col(tokens))).alias("term"))
               .join(F.broadcast(vocab), "term")
               .groupBy("term")
               .agg(F.count_if(F.col("label") == 1.0).alias("d1"),
                    F.count_if(F.col("label") == 0.0).alias("d0")))
    d1 = F.coalesce(F.col("d1"), F.lit(0)).cast("bigint")
    d0 = F.coalesce(F.col("d0"), F.lit(0)).cast("bigint")
    out = vocab.join(present, "term", "left").select("term_index", "term", d1.alias("d1"), d0.alias("d0"))
    weight = (F.log((F.col("d1") + 1.0) / (n1 + 2.0)) - F.log((F.col("d0") + 1.0) / (n0 + 2.0)))
    return out.withColumn("weight", weight)


def log_odds_intercept(train: DataFrame) -> Column:
    """The stand-in intercept ln((n1 + 1) / (n0 + 1)) as a scalar column."""
    n1, n0 = class_counts(train)
    return F.log((n1 + 1.0) / (n0 + 1.0))


def term_weights(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """(term_index, term, weight): weight i paired with vocabulary term i; intercept left out.

    ``weights`` is (term_index, weight) for feature indices >= 0; a term with
    no weight row gets 0.0 so every vocabulary term appears exactly once.
    """
    w = weights.filter(F.col("term_index") >= 0).select("term_index", "weight")
    return (vocabulary.select("term_index", "term").join(F.broadcast(w), "term_index", "left")
            .select("term_index", "term", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")))
