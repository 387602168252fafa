"""Clusters of vectors around moving centroids, without measuring most distances again.

Each vector keeps a lower bound on its distance to every centroid but its own.  When the
centroids have moved, the bound is loosened, and only where it no longer tells the nearest
centroid are all distances measured.

A centroid that moves by d from p to q comes nearer to a vector x by at most d * cos(a), where a
is the angle at the middle of p and q between q and x.  All vectors of a cluster lie in a
sphere around its centroid, and the least such angle over the sphere lies in the plane
through p, q and that centroid.  So a centroid that passes by a cluster, or moves
away from it, loosens the bounds of its vectors by less than d, or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored

SLACK = 1e-9  # of a bound, for what floating-point numbers leave out
EXACT = 1 << 22  # whole numbers below this have exact inner products as floating-point numbers
STATE = "vec_id {}, vector array<bigint>, cluster int, distance bigint, bound double"


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any centroid but its own came nearer to one of its vectors.

    The vectors lie within ``radius`` of the cluster's centroid in ``old``.
    """
    moves = new - old
    drift = np.linalg.norm(moves, axis=1)
    way = old[:, None] - (old + new)[None] / 2  # from the middle of each centroid's move to each cluster
    far = np.linalg.norm(way, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        middle = np.arccos(np.clip((way * moves).sum(axis=2) / (far * drift), -1, 1))
        half = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    angle = np.where(radius[:, None] < far, np.maximum(middle - half, 0), 0)
    nearer = np.where(drift > 0, drift * np.maximum(np.cos(angle), 0) + SLACK * drift, 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def assign(vectors: np.ndarray, centroids: np.ndarray, own: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), squared distance to it and a lower bound on the distance to the others."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT:
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    own, bound = own.copy(), bound.copy()
    distance = ((vectors - centroids[own]) ** 2).sum(axis=1)
    doubtful = np.flatnonzero(np.sqrt(distance.astype(float)) >= bound * (1 - SLACK))
    some = vectors[doubtful]
    squares = (some**2).sum(axis=1)[:, None] - 2 * (some @ centroids.T) + (centroids**2).sum(axis=1)
    own[doubtful] = squares.argmin(axis=1)
    at = np.arange(len(doubtful)), own[doubtful]
    distance[doubtful] = squares[at]
    others = squares.astype(float)
    others[at] = np.inf
    bound[doubtful] = np.sqrt(others.min(axis=1, initial=np.inf))
    return own, distance.astype(np.int64), bound


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Columns ``vec_id`` and ``vector``, ``scale`` times the embedding rounded down, for complete vectors only."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & sound)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, start: Column, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256
) -> tuple[DataFrame, DataFrame]:
    """Clusters of the rows of ``vectors``, and their centroids.

    The centroids start as the ``k`` vectors that come first by ``start``.  In each round every
    vector goes to the nearest centroid, the first of equals, and every centroid with
    vectors moves to their mean, rounded down.  The first result has ``vec_id``,
    ``cluster`` and ``distance`` (squared) after one more assignment; the second has
    ``cluster`` and ``centroid``.  All is computed in whole numbers.

    ``embedding`` is scaled and rounded down; rows where it has not ``dimensions`` components, or
    null or non-finite ones, take no part.  Repeated rows each count, other columns are ignored,
    and without vectors both results are empty.  Components must be below a million in size.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, dimensions, scale)
    first = rows.orderBy(start, "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
    schema = STATE.format(vectors.schema["vec_id"].dataType.simpleString())
    # A bound of 0 makes every distance be measured.
    state = rows.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"), F.lit(0.0).alias("bound"))

    def assigned(state: DataFrame, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
                own = batch["cluster"].to_numpy()
                bound = np.maximum(batch["bound"].to_numpy() - nearer[own], 0)
                own, distance, bound = assign(points, centroids, own, bound)
                columns = {"vec_id": batch["vec_id"], "vector": batch["vector"], "cluster": own, "distance": distance, "bound": bound}
                yield pa.RecordBatch.from_pydict(columns)

        return stored(state.mapInArrow(run, schema), "clusters") if len(centroids) else state

    nearer = np.zeros(len(centroids))
    for _ in range(rounds):
        state = assigned(state, centroids, nearer)
        sums = [F.sum(F.get("vector", F.lit(i))) for i in range(dimensions)]
        found = state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *sums).collect()  # a row for each centroid
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, n, most, *total in found if len(centroids) else []:
            moved[cluster], radius[cluster] = [x // n for x in total], np.sqrt(most) * (1 + SLACK)
        nearer = approach(centroids.astype(float), moved.astype(float), radius) if len(centroids) else nearer
        centroids = moved
    state = assigned(state, centroids, nearer)
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return state.select("vec_id", "cluster", "distance"), table
