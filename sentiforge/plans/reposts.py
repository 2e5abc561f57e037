"""Jobs that find reposted reviews: groups to train on once, and reposts under the same film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.text import tokenize
from sentiforge.operators.copy_groups import group_copies
from sentiforge.operators.corpus import CLASSES
from sentiforge.operators.duplicates import copy_sets, similar_sets
from sentiforge.plans.context import ReviewRun
from sentiforge.sources.outputs import write_table
from sentiforge.sources.tables import read_table


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, representative_id, jaccard): every current review and the one that stands for its group.

    Reposts weigh double in training and leak into the test rows. The current reviews that represent
    themselves are written as ``deduplicated_reviews``, the corpus to train on. A labelled review
    represents its group before an unlabelled one does.
    """
    run = ReviewRun(spark, data_dir)
    docs = run.current_with("category", "comments").select(
        "review_id", tokenize("comments").alias("tokens"),
        F.coalesce(F.col("category").isin(*CLASSES), F.lit(False)).alias("preferred"))
    groups = write_table(group_copies(docs), run.path("review_groups"))
    write_table(run.current.join(groups.filter("review_id = representative_id").select("review_id"), "review_id", "left_semi"),
                run.path("deduplicated_reviews"))
    return groups


def near_duplicate_reviews_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """(film_id, review_id_a, review_id_b, jaccard): reviews of one film, gathered from several sites, that are alike.

    The original of some copies, the one with the smallest id, is paired with each of them; any two
    originals are paired when their Jaccard is at least 0.8. Reviews without a film match nothing.
    """
    reviews = read_table(spark, data_dir, "site_reviews").filter("film_id IS NOT NULL")
    docs = reviews.select("review_id", "film_id", "comments").dropDuplicates(["review_id"]).select(
        "review_id", "film_id", tokenize("comments").alias("tokens"))
    members, originals = copy_sets(docs, "review_id", "tokens", ("film_id",))
    pairs = similar_sets(originals, within=("film_id",)).union(
        members.filter("review_id != rep").select("rep", "review_id", F.lit(1.0)))
    return pairs.join(originals.select(F.col("rep").alias("a"), "film_id"), "a").select(
        "film_id", F.col("a").alias("review_id_a"), F.col("b").alias("review_id_b"), "jaccard")
