"""Search a stated set of query vectors against all vectors, block by block.

All vectors are dealt into blocks by a hash of their id. Each block becomes an index once, written to the
shared folder; each pair of a query block and an index is one row, and a few indexes share a task. What a
block finds for a query is merged by score, so no task holds more than one pair of blocks at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.sources.outputs import checkpointed

BLOCK_ROWS = 4096
#: Indexes that one task compares with a block of queries.
TASK_BLOCKS = 4
MOST_TASKS = 20_000


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector): vectors in double precision, without null, empty or not wholly finite ones.

    Of several vectors with one id the largest stays, by the first component that differs.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).groupBy(
            "vec_id").agg(F.max("vector").alias("vector"))


class Best:
    """The ``k`` largest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), -1)

    def add(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer all ``vectors`` to the queries in ``rows``."""
        rough = queries @ vectors.T
        rough[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, -self.k, axis=1)[:, -self.k] if len(ids) > self.k else np.full(len(rows), -np.inf)
        least = np.maximum(least, self.scores[rows, -1])
        slack = 1e-9 * np.maximum(np.abs(np.where(np.isfinite(least), least, 0)), 1)
        row, column = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        # summed the same way for every pair, so that equal vectors have equal scores
        exact = (queries[row] * vectors[column]).sum(axis=1)
        row = np.concatenate([row, np.repeat(np.arange(len(rows)), self.k)])
        exact = np.concatenate([exact, self.scores[rows].ravel()])
        found = np.concatenate([ids[column], self.found[rows].ravel()])
        order = np.lexsort((found, -exact, row))
        row, exact, found = row[order], exact[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        self.scores[rows[row[keep]], place[keep]] = exact[keep]
        self.found[rows[row[keep]], place[keep]] = found[keep]


def packed(vectors: DataFrame, build: Callable[[np.ndarray, np.ndarray], object]) -> tuple[DataFrame, int]:
    """(block, content): what ``build`` makes of the ids and vectors of each block; the number of blocks."""
    blocks = max(-(-vectors.count() // BLOCK_ROWS), 1)

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids)
        matrix = np.array(table.column("vector").to_pylist(), np.float64)[order]
        return pa.table({"block": table.column("block")[:1], "content": pa.array([pickle.dumps(build(ids[order], matrix))])})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return checkpointed(dealt.groupBy("block").applyInArrow(pack, "block int, content binary")), blocks


def search_blocks(vectors: DataFrame, every: int, k: int, build_queries: Callable, build_index: Callable,
                  search: Callable[[object, object, int], Best]) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all other vectors for each id divisible by ``every``."""
    vectors = checkpointed(vectors)
    queries, query_blocks = packed(vectors.filter(F.col("vec_id") % every == 0), build_queries)
    index, index_blocks = packed(vectors, build_index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, known in zip(batch.column("queries"), batch.column("content")):
                best = search(pickle.loads(asked.as_buffer()), pickle.loads(known.as_buffer()), k)
                row, place = np.nonzero(best.scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[row]), pa.array(best.found[row, place]),
                                                  pa.array(best.scores[row, place])], ["query_id", "vec_id", "score"])

    parts = -(-index_blocks // TASK_BLOCKS)
    tasks = min(query_blocks * parts, MOST_TASKS)
    asked = queries.select("block", F.col("content").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    known = index.select("content", F.expr(f"block % {parts}").alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"))
    pairs = known.repartition(tasks, "block", "part").join(asked.repartition(tasks, "block", "part"), ["block", "part"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(find, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
