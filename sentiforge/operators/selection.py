"""Pick the rows that a person should label next: uncertain ones that are unlike those picked before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gains are compared after rounding to so many decimals.
DECIMALS = 9


def similarity_to(candidates: DataFrame, picks: list[set[str]], key: str) -> DataFrame:
    """(key, similarity): the largest Jaccard similarity of each candidate's tokens with one of the picked sets."""
    rows = [(number, len(pick), token) for number, pick in enumerate(picks) for token in pick]
    picked = candidates.sparkSession.createDataFrame(rows, "pick int, size int, token string")
    shared = (candidates.select(key, F.size("tokens").alias("own"), F.explode("tokens").alias("token"))
              .join(F.broadcast(picked), "token").groupBy(key, "own", "pick", "size").agg(F.count("*").alias("shared")))
    return shared.groupBy(key).agg(F.max(F.col("shared") / (F.col("own") + F.col("size") - F.col("shared"))).alias("similarity"))


def pick_diverse(candidates: DataFrame, count: int, key: str = "review_id", block: int = 1000) -> list[tuple]:
    """(key, p1, similarity, gain) of up to ``count`` rows, each with the largest gain when it was picked.

    Takes ``p1`` and ``tokens`` (distinct ones). gain = (1 - |2 p1 - 1|) (1 - similarity to the nearest earlier pick);
    ties go to the smaller key, and rows whose gain rounds to 0 are never picked. Gains only fall, so the rows beyond
    the best ``block`` can't win while a row of the block is ahead of where the block ended. The driver picks that far,
    then Spark compares all candidates with the picks and sends the next block.
    """
    # of rows with the same tokens only the least certain one can be picked
    sure = F.round(F.abs(2 * F.col("p1") - 1), DECIMALS)
    unlike = candidates.groupBy(F.array_sort("tokens").alias("tokens")).agg(F.min(F.struct(sure.alias("sure"), key, "p1")).alias("x")).select("tokens", "x.*")
    picks: list[tuple] = []
    sets: list[set[str]] = []
    while len(picks) < count:
        rows = unlike.withColumn("similarity", F.lit(0.0)) if not sets else unlike.join(
            similarity_to(unlike, sets, key), key, "left").fillna(0.0, "similarity")
        gain = F.round((1 - F.abs(2 * F.col("p1") - 1)) * (1 - F.col("similarity")), DECIMALS)
        best = (rows.withColumn("gain", gain).filter("gain > 0").orderBy(F.desc("gain"), key).limit(block)
                .select(key, "p1", "tokens", "similarity", "gain").collect())
        if not best:
            break
        last = (-best[-1].gain, best[-1][key]) if len(best) == block else (0.0, None)
        held = [[-row.gain, row[key], row.p1, set(row.tokens), row.similarity] for row in best]
        while held and len(picks) < count:
            first = min(held, key=lambda row: row[:2])
            if not first[0] or last[1] is not None and tuple(first[:2]) > last:
                break
            held.remove(first)
            picks.append((first[1], first[2], first[4], -first[0]))
            sets.append(first[3])
            for row in held:
                shared = len(row[3] & first[3])
                row[4] = max(row[4], shared / (len(row[3]) + len(first[3]) - shared))
                row[0] = -round((1 - abs(2 * row[2] - 1)) * (1 - row[4]), DECIMALS)
    return picks
