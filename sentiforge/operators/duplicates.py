"""Near-duplicate reviews: an exact set-similarity join on token-triple shingles.

Candidate pairs come from prefix filtering (Vernica, Carey and Li, "Efficient
parallel set-similarity joins using MapReduce", SIGMOD 2010): order every
shingle globally by its document frequency, rarest first; two sets with
Jaccard >= t must share a shingle among the first |s| - ceil(t |s|) + 1 of
each. Joining on those prefix shingles therefore misses no pair, and since
prefixes hold each document's rarest shingles, the join groups stay small.
Prefixes are taken over 64-bit hashes of the shingles; a pair could only be
missed if two of its shingles collided, and no pair is ever added by one.
Exact copies are collapsed to one representative set before the join, so
a group of copies, however large, never enters it; candidates are then
verified with their exact Jaccard, and pairs of sets are expanded back to
pairs of documents in bounded slices.

Shingles take several times the room of the text that they come from. So tables
and shuffles hold the tokens or 64-bit hashes, and the shingles themselves are
made where they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.sources.outputs import checkpointed

#: Consecutive tokens in one shingle.
WIDTH = 3


def shingles(tokens: str) -> Column:
    """The distinct runs of ``WIDTH`` consecutive tokens, sorted; empty for fewer tokens."""
    # Shifted slices of the token array, zipped, give each run of ``WIDTH`` tokens. They keep the work linear
    # in the document length (no per-position array lookups).
    count = F.greatest(F.size(tokens) - (WIDTH - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(tokens, j + 1, count).alias(f"t{j}") for j in range(WIDTH)])
    return F.array_sort(F.array_distinct(F.transform(runs, lambda run: F.concat_ws(" ", *[run[f"t{j}"] for j in range(WIDTH)]))))


def copy_sets(docs: DataFrame, key: str, tokens: str, within: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Documents by their distinct shingle set.

    The first result is (key, rep) of every document with enough tokens, where ``rep`` is the smallest key
    with the same set (and the same columns ``within``). The second is (rep, tokens, hashes, *within), one
    row for each distinct set, with a 64-bit hash of each shingle.
    """
    made = docs.select(key, F.col(tokens).alias("tokens"), *within).withColumn("shingles", shingles("tokens"))
    signed = checkpointed(made.select(
        key, "tokens", *within, F.unhex(F.sha2(F.array_join("shingles", "\u0001"), 256)).alias("signature"),
        F.array_distinct(F.transform("shingles", lambda x: F.xxhash64(x))).alias("hashes"))).filter("size(hashes) > 0")
    smallest = signed.groupBy("signature", *within).agg(F.min(key).alias("rep"))
    members = checkpointed(signed.select(key, "signature", *within).join(smallest, ["signature", *within]).select(key, "rep"))
    # Written on their own, as the few copies can then be sent to the texts instead of shuffling these.
    copies = checkpointed(members.filter(F.col(key) != F.col("rep")).select(key))
    return members, signed.drop("signature").join(copies, key, "left_anti").withColumnRenamed(key, "rep")


def similar_sets(sets: DataFrame, num: int = 4, den: int = 5, within: tuple[str, ...] = ()) -> DataFrame:
    """(a, b, jaccard) for every two of ``sets`` (rep, tokens, hashes) with Jaccard >= num/den.

    Only sets that agree in all columns ``within`` are compared. Candidates are found on 64-bit hashes,
    so the large exploded table and its shuffles carry longs, not strings; the exact string sets decide
    below, so a collision never adds a pair.
    """
    hashes = F.transform("hashes", lambda x: F.xxhash64(*within, x)) if within else F.col("hashes")
    flat = sets.select("rep", F.size("hashes").alias("n"), F.explode(hashes).alias("hs"))
    # A shingle of one set alone leads to no pair. It stands before all others in the order, so counting is enough.
    shared = flat.join(flat.groupBy("hs").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "hs")
    own = Window.partitionBy("rep")
    ranked = shared.withColumn("r", F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("df", "hs")))
    need = ((F.lit(num) * F.col("n") + F.lit(den - 1)) / F.lit(den)).cast("int")
    prefix = ranked.filter(F.col("r") <= F.col("n") - need + 1).select("rep", "n", "hs")

    a = prefix.select(F.col("rep").alias("a"), F.col("n").alias("na"), "hs")
    b = prefix.select(F.col("rep").alias("b"), F.col("n").alias("nb"), "hs")
    fits = ((F.col("a") < F.col("b"))
            & (F.col("nb") * den >= F.col("na") * num) & (F.col("na") * den >= F.col("nb") * num))
    return confirm_pairs(a.join(b, "hs").filter(fits).select("a", "b").distinct(), sets, within).filter(
        F.col("jaccard") * den >= F.lit(num))


def confirm_pairs(pairs: DataFrame, sets: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``pairs`` (a, b) that agree in all columns ``within``, with the exact ``jaccard`` of their shingle sets."""
    pairs = checkpointed(pairs)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    texts = checkpointed(sets.drop("hashes").join(paired, "rep", "left_semi"))  # the joins below move only these
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("rep").alias(side), F.col("tokens").alias(f"t{side}"),
                                        *[F.col(name).alias(f"{name}_{side}") for name in within]), side)
    for name in within:
        pairs = pairs.filter(F.col(f"{name}_a") == F.col(f"{name}_b"))
    pairs = pairs.select("a", "b", shingles("ta").alias("sa"), shingles("tb").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    return pairs.select("a", "b", (inter / (F.size("sa") + F.size("sb") - inter)).alias("jaccard"))


#: Members of one copy group handled together when listing its pairs; a group of k copies is cut
#: into ceil(k / PAIR_CHUNK) slices so no task lists more than PAIR_CHUNK squared pairs.
PAIR_CHUNK = 2048


def near_duplicate_pairs(docs: DataFrame, key: str = "review_id", tokens: str = "tokens",
                         num: int = 4, den: int = 5) -> DataFrame:
    """(key_a, key_b, jaccard) for every pair of documents whose shingle sets have Jaccard >= num/den."""
    members, sets = copy_sets(docs, key, tokens)
    groups = checkpointed(members.groupBy("rep").agg(F.count(F.lit(1)).alias("k"))
                          .withColumn("slices", F.ceil(F.col("k") / F.lit(PAIR_CHUNK)).cast("int")))
    close = checkpointed(similar_sets(sets, num, den))

    # Set pairs to document pairs: every close pair of sets, and every set held by several documents.
    group_pairs = close.unionByName(
        groups.filter(F.col("k") > 1).select(F.col("rep").alias("a"), F.col("rep").alias("b"),
                                             F.lit(1.0).alias("jaccard")))
    return _member_pairs(group_pairs, members, groups, key)


def _member_pairs(group_pairs: DataFrame, members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Expand (a, b, jaccard) pairs of copy groups into pairs of their member documents.

    Members are cut into slices by a hash; each (a, b, slice of a, slice of b) is one join key, so
    a hot copy group spreads over many tasks and no task lists more than PAIR_CHUNK squared pairs.
    Within a group (a == b) each unordered pair is listed once.
    """
    members = (members.select("rep", F.col(key).alias("m")).join(groups.select("rep", "slices"), "rep")
               .select("rep", "m", F.pmod(F.xxhash64("m"), F.col("slices")).cast("int").alias("slice")))
    slices = groups.select("rep", "slices")
    keyed = (group_pairs
             .join(slices.select(F.col("rep").alias("a"), F.col("slices").alias("slices_a")), "a")
             .join(slices.select(F.col("rep").alias("b"), F.col("slices").alias("slices_b")), "b")
             .select("a", "b", "jaccard",
                     F.explode(F.sequence(F.lit(0), F.col("slices_a") - 1)).alias("slice_a"), "slices_b")
             .select("a", "b", "jaccard", "slice_a",
                     F.explode(F.sequence(F.lit(0), F.col("slices_b") - 1)).alias("slice_b")))
    left = keyed.join(members.select(F.col("rep").alias("a"), F.col("slice").alias("slice_a"),
                                     F.col("m").alias("x")), ["a", "slice_a"])
    right = keyed.select("a", "b", "slice_a", "slice_b").join(
        members.select(F.col("rep").alias("b"), F.col("slice").alias("slice_b"), F.col("m").alias("y")),
        ["b", "slice_b"])
    pairs = left.join(right, ["a", "b", "slice_a", "slice_b"]).filter(
        (F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
    return pairs.select(F.least("x", "y").alias(f"{key}_a"), F.greatest("x", "y").alias(f"{key}_b"), "jaccard")
