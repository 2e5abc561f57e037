"""Approximate nearest neighbours by a few random projections in a kd-tree.

A difference of two vectors, projected with normally distributed numbers, has a squared length that is its
true squared length times a chi-square variable. So projected neighbours are verified on the original
vectors in order of their projected distance, leaf by leaf, until one further away would belong to the
true neighbours with a probability below 1 - ``CONFIDENCE``. One more component makes distances follow
inner products: it fills each vector up to the longest one's length, and is 0 in a query.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.vector_blocks import Best, search_blocks, usable_vectors

#: Projected components (an even number), vectors in a leaf, and the share of true neighbours to find.
PROJECTIONS, LEAF_ROWS, CONFIDENCE = 12, 64, 0.97


def chi_square_quantile(share: float, degrees: int) -> float:
    """Where the chi-square distribution with an even number of ``degrees`` reaches ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2)**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - tail < share else (low, middle)
    return high


def projection(components: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((components, PROJECTIONS))


class Queries:
    """Query vectors and their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.projected = vectors @ projection(vectors.shape[1] + 1)[:-1]


class ProjectedTree:
    """A kd-tree over projected vectors: its leaves' rows and the boxes around them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = (vectors * vectors).sum(axis=1)
        self.longest = float(lengths.max())
        filled = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - lengths, 0))])
        points = filled @ projection(filled.shape[1])
        self.leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argsort(points[rows, widest], kind="stable")]
            open_ += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])


def search_projected(queries: Queries, tree: ProjectedTree, k: int) -> Best:
    """Verify each query's leaves in order of projected distance until the chi-square test holds."""
    best = Best(queries.ids, k)
    gaps = np.maximum(np.maximum(tree.low[None] - queries.projected[:, None], queries.projected[:, None] - tree.high[None]), 0)
    distances = (gaps * gaps).sum(axis=2)
    order = np.argsort(distances, axis=1)
    lengths = (queries.vectors * queries.vectors).sum(axis=1)
    limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)
    active = np.arange(len(queries.ids))
    for turn in range(len(tree.leaves)):
        leaf = order[active, turn]
        furthest = np.maximum(tree.longest + lengths[active] - 2 * best.scores[active, -1], 0)
        going = distances[active, leaf] <= furthest * limit
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            rows, asking = tree.leaves[number], active[leaf == number]
            best.add(asking, queries.vectors[asking], tree.ids[rows], tree.vectors[rows])
    return best


def near_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each vector whose id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product of the original vectors in double precision; a vector is not
    compared with its own id, and equal scores go to the smaller id. Vectors that are null, empty, zero or
    not wholly finite take no part. All vectors have the same length.
    Rows with one id count once, with the largest of their vectors.
    """
    vectors = usable_vectors(embeddings).filter(F.exists("vector", lambda x: x != 0))
    return search_blocks(vectors, every, k, Queries, ProjectedTree, search_projected)
