"""Binary classification metrics over scored rows.

Curve metrics are computed without one-task sorts: rows are first counted
per distinct score (so a score shared by many rows is one row), the distinct
scores are range-partitioned, and cumulative counts are running sums inside
each range shifted by the totals of the higher ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.session import ensure_checkpoint_dir

def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fn, fp, tn, balanced_accuracy, accuracy.

    balanced_accuracy = (TPR + TNR) / 2 is the area under the ROC curve of
    hard 0/1 predictions, the figure MLlib's binary evaluator returns when
    given the prediction column; NULL when a class is missing.
    """
    pos, pred = F.col(label) == 1.0, F.col(prediction) == 1.0
    c = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(pos & pred).alias("tp"), F.count_if(pos & ~pred).alias("fn"),
                   F.count_if(~pos & pred).alias("fp"), F.count_if(~pos & ~pred).alias("tn"))
    tpr = F.col("tp") / (F.col("tp") + F.col("fn"))
    tnr = F.col("tn") / (F.col("tn") + F.col("fp"))
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    return c.select("n", "tp", "fn", "fp", "tn",
                    F.when(both, (tpr + tnr) / 2.0).alias("balanced_accuracy"),
                    F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))


def score_counts(scored: DataFrame, score: str = "p1", label: str = "label",
                 num_partitions: int | None = None) -> DataFrame:
    """Per distinct score: (score, n_pos, n_neg, pos_above, neg_above).

    ``*_above`` count rows with a strictly greater score. The per-score counts
    (one row per distinct score, so a score shared by many rows is one row)
    are range-partitioned by score and written once; each range gets running
    sums inside itself, shifted by the totals of all higher ranges. Only the
    per-range totals (one row per partition) pass through an unpartitioned
    window, and a crowd of nearly equal scores is split across ranges.
    """
    n = num_partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = (scored.groupBy(F.col(score).alias("score"))
           .agg(F.count_if(F.col(label) == 1.0).alias("n_pos"), F.count_if(F.col(label) == 0.0).alias("n_neg")))
    ensure_checkpoint_dir(scored.sparkSession)
    # written once, so the running sums and the range totals see the same ranges
    ranged = per.repartitionByRange(n, F.desc("score")).withColumn("_part", F.spark_partition_id()).checkpoint()
    inner = Window.partitionBy("_part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    local = (ranged.withColumn("_pos_in", F.coalesce(F.sum("n_pos").over(inner), F.lit(0)))
             .withColumn("_neg_in", F.coalesce(F.sum("n_neg").over(inner), F.lit(0))))
    tot = ranged.groupBy("_part").agg(F.sum("n_pos").alias("_bp"), F.sum("n_neg").alias("_bn"))
    higher = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select("_part", F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_pos_off"),
                         F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_neg_off"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.select("score", "n_pos", "n_neg", (F.col("_pos_off") + F.col("_pos_in")).alias("pos_above"),
                      (F.col("_neg_off") + F.col("_neg_in")).alias("neg_above"))


def roc_auc(scored: DataFrame, score: str = "p1", label: str = "label") -> DataFrame:
    """One row: roc_auc, the share of (label-1, label-0) pairs ordered right, ties counting half."""
    sc = score_counts(scored, score, label)
    agg = sc.agg(F.sum(F.col("n_pos") * (F.col("n_neg") / 2.0)
                       + F.col("n_neg").cast("double") * F.col("pos_above")).alias("won"),
                 F.sum("n_pos").alias("p"), F.sum("n_neg").alias("q"))
    return agg.select(F.when((F.col("p") > 0) & (F.col("q") > 0),
                             F.col("won") / (F.col("p").cast("double") * F.col("q"))).alias("roc_auc"))


def evaluate_binary(scored: DataFrame) -> DataFrame:
    """Confusion counts, balanced accuracy, accuracy and ROC area of p1, as one row."""
    c = confusion(scored)
    a = roc_auc(scored)
    return c.select("*", a.select("roc_auc").scalar().alias("roc_auc"))


def roc_curve_points(scored: DataFrame, score: str = "p1", label: str = "label") -> DataFrame:
    """(threshold, tpr, fpr, n_at) at every distinct score: rates of rows with score >= threshold."""
    sc = score_counts(scored, score, label)
    tot = scored.agg(F.count_if(F.col(label) == 1.0).alias("p"), F.count_if(F.col(label) == 0.0).alias("q"))
    p, q = tot.select("p").scalar(), tot.select("q").scalar()
    tp = F.col("pos_above") + F.col("n_pos")
    fp = F.col("neg_above") + F.col("n_neg")
    return sc.select(F.col("score").alias("threshold"),
                     F.when(p > 0, tp / p).alias("tpr"), F.when(q > 0, fp / q).alias("fpr"),
                     (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_at"))


def approx_roc_auc(scored: DataFrame, score: str = "p1", label: str = "label", bins: int = 1 << 20) -> DataFrame:
    """ROC area from a fixed histogram of scores: pairs inside one bin count half.

    The histogram has at most ``bins`` rows, whatever the number of scored
    rows; with 2^20 bins two scores in one bin differ by less than 1e-6.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(b.alias("b")).agg(F.count_if(F.col(label) == 1.0).alias("n_pos"),
                                           F.count_if(F.col(label) == 0.0).alias("n_neg"))
    above = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("pos_above", F.coalesce(F.sum("n_pos").over(above), F.lit(0)))
    agg = h.agg(F.sum(F.col("n_pos") * (F.col("n_neg") / 2.0) + F.col("n_neg").cast("double") * F.col("pos_above")).alias("won"),
                F.sum("n_pos").alias("p"), F.sum("n_neg").alias("q"))
    return agg.select(F.when((F.col("p") > 0) & (F.col("q") > 0),
                             F.col("won") / (F.col("p").cast("double") * F.col("q"))).alias("roc_auc"))
