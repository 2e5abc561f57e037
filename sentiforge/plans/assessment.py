"""Jobs that tell how far the classifier's figures can be relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.operators import model as mdl
from sentiforge.operators.calibration import fit_calibration, reliability_table
from sentiforge.operators.intervals import compare_predictions
from sentiforge.plans import training
from sentiforge.sources.outputs import checkpointed, write_table


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, split, label, p1, calibrated) of every labelled review, scored by a model that never saw it.

    Test reviews are scored by the training run's model, training reviews by those of the other folds. The calibration
    is fitted on the training reviews only and saved beside the model as ``calibration``; ``reliability`` compares
    predicted and actual shares of label 1 among the test reviews, before and after. Both columns are NULL where a
    model's training rows lack a class, and ``calibrated`` also where no training review could be scored.
    """
    run = training.TrainingRun(spark, data_dir)
    keep = ["review_id", "split", "label"]
    train = mdl.score_out_of_fold(run.train_features, keep)
    both = run.train_features.select("label").distinct().count() == 2
    test = (mdl.score_with_model(run.model, run.test_features, keep).drop("prediction") if both
            else run.test_features.select(*keep, F.lit(None).cast("double").alias("p1")))
    scored = checkpointed(train.union(test))
    known = scored.filter("split = 'train' AND p1 IS NOT NULL")
    if known.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    calibration = fit_calibration(known)
    calibration.write().overwrite().save(run.path("calibration"))
    found = calibration.transform(scored.filter("p1 IS NOT NULL")).union(
        scored.filter("p1 IS NULL").withColumn("calibrated", F.lit(None).cast("double")))
    found = write_table(found, run.path("calibrated_scores"))
    write_table(reliability_table(found.filter("split = 'test'"), ["p1", "calibrated"]), run.path("reliability"))
    return found


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and changed predictions of three training runs on the same test rows, with a 95% interval.

    ``basic`` is the training run, ``tfidf`` has hashed TF-IDF features, ``tuned`` searches its parameters.
    """
    runs = {"basic": training.classify_corpus, "tfidf": training.classify_hashed_tfidf, "tuned": training.classify_corpus_tuned}
    return compare_predictions({name: job(spark, data_dir) for name, job in runs.items()}, "review_id")
