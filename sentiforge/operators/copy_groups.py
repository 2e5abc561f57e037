"""Group documents whose texts are nearly the same, with one output row per document.

Documents with equal shingle sets are joined first, so a group of exact copies costs one set. The
distinct sets fall into buckets by MinHash bands; in each bucket every set is compared with two leaders
only: the set that shares most buckets with others, which near copies of one text stem from, and one
drawn at random. So the work grows with the number of documents, however many of them are alike, and no
bucket is gathered in one task. Two documents that are 0.9 alike share none of the ten buckets with a
probability below 0.1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiforge.operators.components import connected_components
from sentiforge.operators.duplicates import confirm_pairs, copy_sets
from sentiforge.sources.outputs import checkpointed

BANDS, BAND_ROWS = 10, 6


def bucket_leaders(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the leaders of each of its buckets."""
    def smallest(seed: int) -> Column:
        return F.array_min(F.transform("hashes", lambda x: F.xxhash64(x, F.lit(seed))))

    sketch = [F.xxhash64(F.lit(band), *[smallest(band * BAND_ROWS + i) for i in range(BAND_ROWS)]) for band in range(BANDS)]
    buckets = checkpointed(sets.select("rep", F.explode(F.array(*sketch)).alias("bucket")))
    shared = checkpointed(buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"))
    crowded = checkpointed(buckets.join(shared, "bucket"))
    companions = crowded.groupBy("rep").agg(F.sum("size").alias("companions"))
    central = F.max(F.struct("companions", "rep"))["rep"]
    drawn = F.min(F.struct(F.xxhash64("bucket", "rep"), "rep"))["rep"]
    leaders = crowded.join(companions, "rep").groupBy("bucket").agg(F.array(central, drawn).alias("leaders"))
    return (crowded.join(leaders, "bucket").select("rep", F.explode("leaders").alias("leader")).filter("rep != leader")
            .select(F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b")).distinct())


def group_copies(docs: DataFrame, key: str = "review_id", tokens: str = "tokens", preferred: str = "preferred",
                 similarity: float = 0.8) -> DataFrame:
    """(key, representative_id, jaccard) for every document; ``docs`` has one row per key.

    Documents are grouped along chains of links, each with a Jaccard of at least ``similarity``. The
    representative is the group's smallest key where ``preferred`` is true, or else its smallest key;
    ``jaccard`` is exact. A document with too few tokens for a shingle is a group of its own.
    """
    docs = checkpointed(docs.select(key, tokens, preferred))  # read again for the representatives and the result
    members, sets = copy_sets(docs, key, tokens)
    links = confirm_pairs(bucket_leaders(sets), sets).filter(F.col("jaccard") >= similarity)
    groups = connected_components(checkpointed(links)).withColumnRenamed("node", "rep")
    placed = checkpointed(members.join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
                          .join(docs.select(key, preferred), key))
    chosen = placed.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col(preferred), F.col(key))), F.min(key)).alias("representative_id"))
    chosen = chosen.join(placed.select(F.col(key).alias("representative_id"), F.col("rep").alias("target")), "representative_id")
    found = checkpointed(placed.select(key, "rep", "component").join(chosen, "component"))
    pairs = found.filter("rep != target").select(F.col("rep").alias("a"), F.col("target").alias("b")).distinct()
    exact = confirm_pairs(pairs, sets).withColumnsRenamed({"a": "rep", "b": "target"})
    found = found.join(exact, ["rep", "target"], "left").select(key, "representative_id", F.coalesce("jaccard", F.lit(1.0)).alias("jaccard"))
    return docs.select(key).join(found, key, "left").select(
        key, F.coalesce("representative_id", key).alias("representative_id"), F.coalesce("jaccard", F.lit(1.0)).alias("jaccard"))
