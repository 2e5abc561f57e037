"""Exact top-k search by inner product with a cover tree over the queries and one over the vectors.

A node covers its vectors with a ball around one of them. The search takes pairs of nodes, the most
promising first. No inner product between two balls exceeds a bound that follows from their centres and
radii; if it is below the worst k-th score of the node's queries, the pair is dropped with all below it.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.vector_blocks import Best, search_blocks, usable_vectors

#: Vectors that a node keeps without children, and children that a node may have.
LEAF_ROWS, MOST_CHILDREN = 64, 32


class Node(NamedTuple):
    """Rows of a tree under one node; ``children`` is empty for a leaf."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node]


class CoverTree:
    """Each child's ball has at most half its parent's radius; centres of children lie further apart than that."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self.cover(np.arange(len(ids)), 0)

    def cover(self, rows: np.ndarray, center: int) -> Node:
        points = self.vectors[rows]
        away = np.linalg.norm(points - self.vectors[center], axis=1)
        radius = float(away.max())
        owner, centers = np.full(len(rows), center), [center]
        if len(rows) > LEAF_ROWS and radius > 0:
            while away.max() > radius / 2 and len(centers) <= MOST_CHILDREN:
                new = rows[away.argmax()]
                distance = np.linalg.norm(points - self.vectors[new], axis=1)
                nearer = distance < away
                owner[nearer], away = new, np.minimum(away, distance)
                centers.append(new)
            if len(centers) <= MOST_CHILDREN:  # else the vectors lie too far apart for balls to help
                return Node(rows, self.vectors[center], radius, [self.cover(rows[owner == c], c) for c in centers])
        return Node(rows, self.vectors[center], radius, [])


def highest_product(a: Node, b: Node) -> float:
    """No vector of ``a`` has a larger inner product with one of ``b``."""
    bound = a.center @ b.center + np.linalg.norm(a.center) * b.radius + np.linalg.norm(b.center) * a.radius + a.radius * b.radius
    return float(bound) + 1e-9 * abs(float(bound))


def search_trees(queries: CoverTree, known: CoverTree, k: int) -> Best:
    """The ``k`` vectors of ``known`` with the largest inner products for each vector of ``queries``."""
    best = Best(queries.ids, k)
    agenda = [(0.0, 0, queries.root, known.root)]
    count = 0
    while agenda:
        _, _, asked, node = heappop(agenda)
        if highest_product(asked, node) < best.scores[asked.rows, -1].min():
            continue
        if not asked.children and not node.children:
            best.add(asked.rows, queries.vectors[asked.rows], known.ids[node.rows], known.vectors[node.rows])
            continue
        for part in asked.children or [asked]:
            for child in node.children or [node]:
                count += 1
                heappush(agenda, (-float(part.center @ child.center), count, part, child))
    return best


def exact_top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: float | None = 256.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each vector whose id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. With ``scale`` each component x counts as
    the whole number floor(scale * x), and scores are whole numbers. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; a vector is not compared with its own id, and equal scores go to the smaller
    id. Vectors that are null, empty or not wholly finite take no part. All vectors have the same length.
    Rows with one id count once, with the largest of their vectors.
    """
    vectors = usable_vectors(embeddings)
    if scale:
        vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_blocks(vectors, every, k, CoverTree, CoverTree, search_trees)
