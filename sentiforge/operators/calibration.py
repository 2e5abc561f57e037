"""Turn scores into probabilities to rely on, and show how well they hold."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str = "p1", label: str = "label") -> IsotonicRegressionModel:
    """The never decreasing function of ``score`` that comes closest to the labels.

    Rows of equal score count as one weighted row, so only different scores are sorted.
    """
    points = scored.groupBy(score).agg(F.avg(label).alias(label), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=score, labelCol=label, weightCol="weight", predictionCol="calibrated").fit(points)


def reliability_table(scored: DataFrame, scores: list[str], label: str = "label", bins: int = 10) -> DataFrame:
    """(score, bin, n, predicted, actual): mean probability and share of label 1 in equal ranges of each score."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("score"), F.col(name).alias("p")) for name in scores]))
    return (scored.select(label, each.alias("x")).select(label, "x.*").filter("p IS NOT NULL")
            .groupBy("score", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
            .agg(F.count("*").alias("n"), F.avg("p").alias("predicted"), F.avg(label).alias("actual")))
