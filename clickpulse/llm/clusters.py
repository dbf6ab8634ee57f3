"""Centroid clustering that remembers where centroids were, to skip most distances.

Each vector keeps its last computed distance to every centroid and the round of
each.  All centroids of earlier rounds are retained, so that a stored distance is
loosened by how far the centroid is now from where it was then, which is at most
the sum of its steps since.  Only centroids that these bounds cannot rule out are
measured again, in whole numbers; the result is that of measuring all distances.

The vectors and their bounds are kept by the executors from one round to the next.
A lost part is computed again from the stored vectors and the retained centroids.
What reaches the driver is one sum for each centroid and component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored
from clickpulse.llm.vectors import is_complete, scaled

_STATE = "id bigint, vector binary, cluster int, known binary, since binary"
_ROUNDING = 1e-12  # relative; distances are roots of whole numbers


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors of two arrays, in whole numbers."""
    apart = a.astype(np.int64) - b
    return np.einsum("...i,...i->...", apart, apart)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, known: np.ndarray, since: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """The nearest of the latest centroids for each vector, the smallest number among equals.

    ``known`` holds each vector's last computed distances and ``since`` their
    rounds; both are brought up to date where a distance is computed.
    ``history`` holds the centroids of all rounds.
    """
    now, turn = history[-1], len(history) - 1
    every = np.arange(len(now))
    moved = np.sqrt(squared(history, now)) * (1 + _ROUNDING)

    def in_doubt(rows: np.ndarray) -> np.ndarray:
        """Centroids that may be as near as the own one."""
        drift = moved[since[rows], every]
        own = np.arange(len(rows)), cluster[rows]
        most = known[rows][own] * (1 + _ROUNDING) + drift[own]
        doubt = known[rows] * (1 - _ROUNDING) - drift <= most[:, None]
        doubt[own] = False
        return doubt

    rows = np.arange(len(vectors))
    rows = rows[in_doubt(rows).any(axis=1)]
    own = squared(vectors[rows], now[cluster[rows]])
    known[rows, cluster[rows]], since[rows, cluster[rows]] = np.sqrt(own), turn
    doubt = in_doubt(rows)
    exact = np.full(doubt.shape, np.iinfo(np.int64).max)
    exact[np.arange(len(rows)), cluster[rows]] = own
    at, other = np.nonzero(doubt)
    exact[at, other] = squared(vectors[rows[at]], now[other])
    known[rows[at], other], since[rows[at], other] = np.sqrt(exact[at, other]), turn
    cluster = cluster.copy()
    cluster[rows] = exact.argmin(axis=1)
    return cluster


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _assign(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    _, k, size = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, cluster, known, since = batch.columns
            known, since = _rows(known, np.float64, k).copy(), _rows(since, np.uint16, k).copy()
            near = reassign(_rows(vectors, np.int32, size), cluster.to_numpy(), known, since, history)
            columns = [ids, vectors, pa.array(near, pa.int32()), _binary(known), _binary(since)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def _totals(k: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of each cluster's components and, as one more component, its number of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            np.add.at(total[:, :size], cluster, _rows(batch["vector"], np.int32, size))
            total[:, size] += np.bincount(cluster, minlength=k)
        cells = [np.repeat(np.arange(k), size + 1), np.tile(np.arange(size + 1), k), total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], names=["cluster", "component", "total"])

    return run


def _moved(centroids: np.ndarray, state: DataFrame) -> np.ndarray:
    """Centroids at the means of their vectors, rounded down; those without vectors stay."""
    k, size = centroids.shape
    sums = state.select("cluster", "vector").mapInArrow(_totals(k, size), "cluster bigint, component bigint, total bigint")
    total = np.zeros((k, size + 1), np.int64)
    for cluster, component, value in sums.groupBy("cluster", "component").agg(F.sum("total")).collect():
        total[cluster, component] = value
    count = total[:, size:]
    return np.where(count > 0, total[:, :size] // np.maximum(count, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, size: int = 64, rounds: int = 10, seed: str = "3",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``cluster``, squared ``distance``) of each vector, and the final centroids.

    Takes part: every row whose vector has ``size`` components, all of them
    finite numbers.  The first centroids are the ``k`` vectors with the smallest
    digest of seed and id, so they depend neither on order nor on partitions.
    With fewer vectors there are fewer centroids.
    """
    vector = F.col(quoted(vector_col))
    usable = vectors.where(is_complete(vector) & (F.size(vector) == size))
    points = stored(usable.select(F.col(quoted(id_col)).cast("bigint").alias("id"), scaled(vector).alias("vector")), "cluster-vectors")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(digest, "vector").limit(k).select("vector").collect()
    k = len(first)
    history = np.array([r["vector"] for r in first], np.int64).reshape(1, k, size)
    if not k:
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), history[0]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A distance of zero at the start leaves every centroid in doubt.
        for batch in batches:
            n = batch.num_rows
            rows = batch.column(1).flatten().to_numpy().astype(np.int32).reshape(n, size)
            zeros = _binary(np.zeros((n, k))), _binary(np.zeros((n, k), np.uint16))
            columns = [batch.column(0), _binary(rows), pa.array(np.zeros(n), pa.int32()), *zeros]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "cluster", "known", "since"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, cluster = batch.columns
            distance = squared(_rows(rows, np.int32, size), history[-1][cluster.to_numpy()])
            yield pa.RecordBatch.from_arrays([ids, cluster, pa.array(distance)], names=["id", "cluster", "distance"])

    state = points.mapInArrow(packed, _STATE)
    for _ in range(rounds):
        before, state = state, state.mapInArrow(_assign(history), _STATE).persist()
        history = np.concatenate([history, _moved(history[-1], state)[None]])
        before.unpersist()
    final = state.mapInArrow(_assign(history), _STATE).select("id", "vector", "cluster")
    out = stored(final.mapInArrow(measured, "id bigint, cluster int, distance bigint"), "clusters")
    state.unpersist()
    return out, history[-1]
