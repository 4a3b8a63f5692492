"""Balance two classes: k-means centres stand in for the rows of the larger one.

As many centres as the smaller class has rows means that k grows with the data, and comparing every row
with every centre would cost their product.  Rows are therefore sorted along a curve that keeps close
rows together and cut into cells of bounded size.  Each cell gets its share of the centres and only
compares its own rows with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a cell, about.
CELL_ROWS = 20_000
#: Each feature is cut into 2 to this power equally full ranges to order the rows.
RANGE_BITS = 6
#: Points compared with all centres at once: few enough to stay in the processor's cache and on the task's own core.
POINTS_AT_ONCE = 100


def centres_of(points: np.ndarray, k: int, iterations: int, seed: int) -> np.ndarray:
    """Cluster number of each point after Lloyd's iterations.

    They start from random points, each chosen with a probability that grows with the square of its
    distance from those before.
    """
    rng = np.random.RandomState(seed)
    chosen = [rng.randint(len(points))]
    away = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k and away.sum() > 0:
        reached = away.cumsum()
        chosen.append(int(np.searchsorted(reached / reached[-1], rng.random_sample(), side="right")))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    centres = points[chosen]
    own = np.zeros(len(points), np.int64)
    for _ in range(iterations):
        lengths = (centres ** 2).sum(axis=1)
        nearest = np.concatenate([(lengths - 2 * points[i:i + POINTS_AT_ONCE] @ centres.T).argmin(axis=1)
                                  for i in range(0, len(points), POINTS_AT_ONCE)])
        if (nearest == own).all():
            break
        own = nearest
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, weights=column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return own


def _along_curve(rows: DataFrame, features: list[str]) -> DataFrame:
    """Add ``_place``: the bits of all features' ranges in turn, highest first."""
    ranges = 1 << RANGE_BITS
    cuts = rows.approxQuantile(features, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    splits = [[-float("inf"), *sorted(set(c)), float("inf")] for c in cuts]
    columns = [f"_range_{f}" for f in features]
    ranged = Bucketizer(splitsArray=splits, inputCols=features, outputCols=columns).transform(rows)
    place = F.lit(0).cast("long")
    for bit in reversed(range(RANGE_BITS)):
        for c in columns:
            place = place * 2 + F.shiftright(F.col(c).cast("long"), bit).bitwiseAND(1)
    return ranged.withColumn("_place", place).drop(*columns)


def balance_by_centroids(df: DataFrame, features: list[str], label: str, iterations: int = 30, seed: int = 7,
                         k: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Replace the rows of class 0 by at most ``k`` k-means centres (by default as many as the others are).

    Centres carry the means of their rows' ``features`` and, in all other columns, the values of the row
    closest to them.  Other classes pass through unchanged.  Rows that lack a feature belong to no centre.
    """
    df = df.withColumns({f: F.col(f).cast("double") for f in features})
    minority = df.where(F.col(label) != 0)
    majority = df.where(F.col(label) == 0).na.drop(subset=features)
    k = k or minority.count()
    rows = majority.count()
    if k < 2 or not rows:
        return df
    cells = min(k, -(-rows // cell_rows))

    def reduce_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        cell = TaskContext.get().partitionId()
        share = k * (cell + 1) // cells - k * cell // cells
        if not parts or not share:
            return
        found = pd.concat(parts, ignore_index=True)
        points = found[features].to_numpy(float)
        own = centres_of(points, share, iterations, seed + cell)
        means = found[features].groupby(own).transform("mean")
        away = ((points - means.to_numpy()) ** 2).sum(axis=1)
        closest = pd.Series(away).groupby(own).idxmin().to_numpy()
        found[features] = means
        yield found.iloc[closest]

    placed = _along_curve(majority, features)
    order = ["_place", *features, F.xxhash64(*majority.columns)]
    centres = placed.repartitionByRange(cells, *order).drop("_place").mapInPandas(reduce_cell, majority.schema)
    return minority.unionByName(centres)
