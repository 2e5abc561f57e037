"""Whether one classifier's lead over another is more than chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = (1, 0)


def compare_predictions(runs: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per run: its right predictions by label, those changed from the first run, and a 95% interval.

    Each run holds ``key``, ``label`` and ``prediction`` of the same rows. ``difference`` is the run's balanced accuracy
    minus the first run's. Both are judged on the same rows, so its variance comes from the changed rows alone. The last
    four columns are NULL when a label has no rows.
    """
    first = next(iter(runs.values())).select(key, F.col("prediction").alias("_first"))
    counts = []
    for label in LABELS:
        of_label, right, was_right = F.col("label") == label, F.col("prediction") == label, F.col("_first") == label
        counts += [F.count_if(of_label).alias(f"n{label}"), F.count_if(of_label & right).alias(f"right{label}"),
                   F.count_if(of_label & (right != was_right)).alias(f"changed{label}"), F.count_if(of_label & was_right).alias(f"_first{label}")]
    found = reduce(DataFrame.union, [scored.join(first, key).agg(*counts).withColumn("run", F.lit(name)) for name, scored in runs.items()])

    accuracy, lead, variance = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for label in LABELS:
        n = F.nullif(F.col(f"n{label}"), F.lit(0))
        gained = (F.col(f"right{label}") - F.col(f"_first{label}")) / n
        accuracy, lead = accuracy + F.col(f"right{label}") / n / 2, lead + gained / 2
        variance += (F.col(f"changed{label}") / n - gained * gained) / n / 4
    spread = 1.96 * F.sqrt(F.greatest(variance, F.lit(0.0)))
    spread = F.when(variance.isNotNull(), spread)  # greatest() passes over NULL
    return found.select("run", "n1", "n0", "right1", "right0", "changed1", "changed0", accuracy.alias("balanced_accuracy"),
                        lead.alias("difference"), (lead - spread).alias("low"), (lead + spread).alias("high"))
