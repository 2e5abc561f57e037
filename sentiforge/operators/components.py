"""Connected components of a link table that grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.sources.outputs import checkpointed


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _pull_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or else smaller) neighbours to the smallest node that it knows.

    The smallest neighbour comes from an aggregate joined back, so a node with very many links is
    neither gathered into one row nor into one task.
    """
    around = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(smallest, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Rounds of linking neighbours to the smallest node around turn each component into a star; each
    round is written to the shared folder. The number of rounds grows with the logarithm of the size
    of the components. Links of a node to itself and repeated links make no difference.
    """
    links, before = links.filter("a != b").distinct(), None
    while True:
        links = checkpointed(_pull_to_smallest(_pull_to_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
