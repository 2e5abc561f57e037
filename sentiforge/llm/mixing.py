"""Mix sources by temperature, with DataFrame functions only.

A source's share of all tokens is raised to an exponent: 1 keeps the natural shares, 0 makes all equal.
The exponent is bisected: as close to 1 as an even enough mix allows, but never so low that a source
would be repeated too often. The largest source is read once and smaller ones more often, so every row
is used. The mix is laid out in blocks of a fixed number of tokens: each pass over a source is a new
random permutation of its rows, spread over the blocks, so that every block holds the sources in the
target weights; the last pass ends where the source's budget does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.sources.outputs import checkpointed

#: Stretches into which each pass is cut, to add up its tokens without sorting a whole source in one task.
STRETCHES = 1024
#: Up to so many stretches of all sources, their sums are sent to every task, so that no row has to be shuffled.
SENT_STRETCHES = 1 << 18


def count_words(text: str) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bisect_exponent(sources: DataFrame, holds: Callable[[float], Column]) -> float:
    """The largest exponent from 0 to 1 at which the aggregate ``holds``; 0 if there is none.

    ``holds`` is true up to some exponent and false from there on. Each pass over the sources evaluates
    fifteen exponents, which are four halvings.
    """
    low, high = 0.0, 1.0
    if sources.agg(F.coalesce(holds(1.0), F.lit(True))).first()[0]:
        return 1.0
    for _ in range(6):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        row = sources.agg(*[holds(x).alias(f"x{i}") for i, x in enumerate(steps[1:16])]).first()
        last = sum(row)
        low, high = steps[last], steps[last + 1]
    return low


def choose_exponent(sources: DataFrame, evenness: float, most_repeats: float) -> float:
    """The exponent for ``sources`` (share): ``evenness`` is the wanted part of the highest possible entropy."""
    share = F.col("share")

    def even(exponent: float) -> Column:
        mass = F.sum(F.pow(share, F.lit(exponent)))
        entropy = F.log(mass) - exponent * F.sum(F.pow(share, F.lit(exponent)) * F.log(share)) / mass
        return entropy >= evenness * F.log(F.count("*")) - 1e-12

    def repeated(exponent: float) -> Column:
        return F.pow(F.max(share) / F.min(share), F.lit(1 - exponent)) > most_repeats

    return max(bisect_exponent(sources, even), bisect_exponent(sources, repeated))


def mix_sources(rows: DataFrame, evenness: float = 0.95, most_repeats: float = 4.0, block_tokens: int = 1_000_000,
                seed: int = 0) -> DataFrame:
    """``rows`` once for each pass in which they are read, with the ``block`` of the mix and the ``place`` in it.

    Takes ``source``, ``row_id`` and ``tokens``; all columns stay. Adds ``pass`` (from 0), ``weight`` (the
    source's share of the mix), ``block`` and ``place`` (rows of a block are read in its order). Every row is
    in pass 0. A null source is a source of its own. A source without tokens is read once. An input column
    with the name of an added one is an error, so pass further columns inside a struct.
    """
    totals = checkpointed(rows.groupBy("source").agg(F.sum("tokens").alias("source_tokens")))
    known = totals.filter("source_tokens > 0")
    whole = float(known.agg(F.sum("source_tokens")).first()[0] or 1)
    shares = known.withColumn("share", F.col("source_tokens") / whole)
    exponent = choose_exponent(shares, evenness, most_repeats)
    largest, mass = shares.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    # passes over a source: its weight in the mix against its own tokens, where the largest source has one pass
    plan = totals.select(
        "source", "source_tokens",
        F.coalesce(F.pow(F.col("source_tokens") / whole, F.lit(exponent)) / F.lit(mass or 1.0), F.lit(0.0)).alias("weight"),
        F.when(F.col("source_tokens") > 0, F.greatest(F.lit(1.0), F.pow(
            F.col("source_tokens") / whole / F.lit(largest or 1.0), F.lit(exponent - 1)))).otherwise(1.0).alias("passes"))
    budget = whole * (largest or 1.0)**(1 - exponent) * (mass or 1.0)
    blocks = max(round(budget / block_tokens), 1)

    # each row once for each pass, at a random place of the pass
    draw = F.pmod(F.xxhash64(F.lit(seed), "pass", "row_id"), F.lit(1 << 40)) / float(1 << 40)
    read = (rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
            .withColumn("_draw", draw).withColumn("_stretch", F.floor(F.col("_draw") * STRETCHES)))
    stretch = ["_source", "pass", "_stretch"]
    before = Window.partitionBy("_source", "pass").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = checkpointed(read.groupBy(*stretch).agg(F.sum("tokens").alias("_tokens"))
                        .withColumn("_before", F.coalesce(F.sum("_tokens").over(before), F.lit(0))))
    sums = sums.withColumnsRenamed({name: f"{name}_" for name in stretch})
    if sums.count() <= SENT_STRETCHES:
        sums = F.broadcast(sums)
    placed = read.join(sums, F.col("_source").eqNullSafe(F.col("_source_")) & (F.col("pass") == F.col("pass_"))
                       & (F.col("_stretch") == F.col("_stretch_")))
    # tokens of the source read before this row: of earlier passes, earlier stretches, and this stretch in proportion
    within = F.col("_draw") * STRETCHES - F.col("_stretch")
    read_before = F.col("pass") * F.col("source_tokens") + F.col("_before") + within * F.col("_tokens")
    part = F.when(F.col("source_tokens") > 0, read_before / (F.col("passes") * F.col("source_tokens"))).otherwise(F.col("_draw"))
    return (placed.withColumn("_part", part).filter((F.col("pass") == 0) | (F.col("_part") < 1))
            .withColumn("block", F.least(F.floor(F.col("_part") * blocks), F.lit(blocks - 1)).cast("long"))
            .withColumn("place", F.xxhash64(F.lit(seed), "block", "pass", "row_id"))
            .select(*rows.columns, "pass", "weight", "block", "place"))
