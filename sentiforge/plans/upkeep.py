"""Upkeep of the review tables: export validation and incremental upserts of new versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.operators.upsert import assert_same_rows
from sentiforge.operators.validation import review_reasons
from sentiforge.operators.versions import latest_before, merge_newer
from sentiforge.plans.context import checkpointed, ReviewRun
from sentiforge.sources.outputs import write_table

#: Default cutoff between the initial load and the later upsert.
UPSERT_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0)

REVIEW_COLUMNS = ["review_id", "film_id", "critic_id", "updated_at", "category", "comments"]


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined distinct review rows with their reason; accepted rows are written as the training table.

    Writes ``accepted`` (the trainable rows), ``quarantined`` (rows with a
    reason) and ``validation_summary`` (rows read, distinct rows, dropped
    exact repeats, accepted and quarantined counts).
    """
    run = ReviewRun(spark, data_dir)
    checked = checkpointed(review_reasons(run.reviews))
    accepted = write_table(checked.filter(F.col("reason").isNull()).select(*REVIEW_COLUMNS),
                           run.path("validation", "accepted"))
    quarantined = write_table(checked.filter(F.col("reason").isNotNull())
                              .select("review_id", "updated_at", "reason"),
                              run.path("validation", "quarantined"))
    summary = checked.agg(F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"),
                          (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats_dropped"),
                          F.count_if(F.col("reason").isNull()).alias("accepted"),
                          F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    write_table(summary, run.path("validation", "summary"))
    assert accepted is not None
    return quarantined


def merge_review_versions(spark: SparkSession, data_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Current-review table built incrementally: initial load before ``cutoff``, then upserts.

    Each state of the table is written as its own version folder (initial,
    merged, merged again); a replay of the same upsert must reproduce the
    merged table exactly, which is checked before the result is returned.
    """
    run = ReviewRun(spark, data_dir)
    reviews = run.reviews.select(*REVIEW_COLUMNS)
    base = run.path("review_table")
    initial = write_table(latest_before(reviews, "review_id", "updated_at", F.lit(cutoff)), f"{base}/v0")
    updates = reviews.filter(F.col("updated_at") >= F.lit(cutoff))
    merged = write_table(merge_newer(initial, updates, "review_id", "updated_at"), f"{base}/v1")
    again = write_table(merge_newer(merged, updates, "review_id", "updated_at"), f"{base}/v2")
    assert_same_rows(merged, again, "rerun of the same merge")
    return again
