"""Keep a logistic model current with new rows only, by steps that can't overshoot.

For non-negative features, the loss of a set of rows is bounded from above by a separate parabola for each weight; its
curvature is a quarter of the sum of the feature times the row's feature total. The curvatures of all rows learned from
so far are saved with the weights: they say how dearly a change of each weight is paid for on the older rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loss_slopes(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the rows' summed log-loss for each weight, the last one being the intercept.

    Takes ``label``, ``indices`` and ``values`` (of the features that occur). Each task sends one row per feature it saw.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(weights)))
        for batch in batches:
            sizes = batch.column("indices").value_lengths().to_numpy()
            index, value = (batch.column(x).flatten().to_numpy() for x in ("indices", "values"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            margin = np.bincount(row, value * weights[index], len(sizes)) + weights[-1]
            error = 0.5 * (1 + np.tanh(margin / 2)) - batch.column("label").to_numpy()
            size = np.bincount(row, value, len(sizes)) + 1
            for kind, each in enumerate((error, size / 4)):
                total[kind, :-1] += np.bincount(index, value * each[row], len(weights) - 1)
                total[kind, -1] += each.sum()
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["feature", "slope", "curvature"])

    found = (rows.select("label", "indices", "values").mapInArrow(add_up, "feature long, slope double, curvature double")
             .groupBy("feature").agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature")).toArrow())
    total = np.zeros((2, len(weights)))
    total[:, found["feature"].to_numpy()] = found["slope"].to_numpy(), found["curvature"].to_numpy()
    return total


def learn_from(rows: DataFrame, weights: np.ndarray, curvature: np.ndarray, steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The weights after learning from ``rows``, and the curvature with theirs added.

    Minimizes the loss of ``rows`` plus what moving away from the given weights may cost on older rows. Every step
    lowers that sum, so the loss of ``rows`` ends lower than it began.
    """
    moved = weights
    for _ in range(steps):
        slope, added = loss_slopes(rows, moved)
        whole = curvature + added
        moved = moved - np.divide(slope + curvature * (moved - weights), whole, out=np.zeros_like(whole), where=whole > 0)
    return moved, curvature + added
