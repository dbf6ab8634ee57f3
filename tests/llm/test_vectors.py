"""Exact search and centroid clustering, against plain versions over small tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import clusters, queries, search
from clickpulse.llm.vectors import LARGEST

VECTORS = "vec_id bigint, embedding array<float>, row string, vector string, cluster string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], VECTORS)


def whole(vector):
    return np.clip(np.floor(np.asarray(vector, np.float64) * 1024), -LARGEST, LARGEST).astype(np.int64)


ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], [3e38, -3e38], [0.0, 0.0]]


def odd_vectors(seed, n, size):
    random = np.random.default_rng(seed)
    vectors = [[float(np.float32(x)) for x in random.integers(-3, 4, size) / 2] for _ in range(n)]
    return vectors + vectors[:20]


def plain_matches(rows, every, k):
    usable = [(i, whole(v)) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for q, (query_id, a) in enumerate(usable):
        if query_id % every == 0:
            scored = [
                (-int(a[: len(b)] @ b[: len(a)]), vec_id) for n, (vec_id, b) in enumerate(usable) if n != q
            ]
            found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("k", "block_rows", "block_queries"), [(5, 16_384, 65_536), (5, 40, 7), (400, 40, 7)])
def test_best_rows_equal_brute_force(spark, k, block_rows, block_queries):
    vectors = [*odd_vectors(3, 120, 6), *ODD, [1.0] * 9]
    rows = [(i % 140, v) for i, v in enumerate(vectors)] + [(None, [1.0])]
    found = search.top_matches(
        table(spark, rows), F.col("vec_id") % 10 == 0, k, block_rows=block_rows, block_queries=block_queries
    )
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_matches(rows, 10, k)


def test_search_without_rows_or_queries_finds_nothing(spark):
    assert search.top_matches(table(spark, []), F.lit(True)).count() == 0
    assert search.top_matches(table(spark, [(1, [1.0])]), F.lit(None).cast("boolean")).count() == 0
    assert search.top_matches(table(spark, [(1, [1.0])]), F.lit(True)).count() == 0


def plain_clusters(rows, k, size, rounds):
    usable = [(i, whole(v)) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    usable.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    ids, x = [r[0] for r in usable], np.stack([r[1] for r in usable])
    centroids = x[:k]
    for _ in range(rounds):
        near = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.stack([x[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else centroids[c] for c in range(len(centroids))])
    distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
    return sorted(zip(ids, distance.argmin(axis=1).tolist(), distance.min(axis=1).tolist())), centroids


@pytest.mark.parametrize(("k", "rounds", "n"), [(8, 10, 300), (5, 0, 60), (8, 3, 4)])
def test_clusters_equal_measuring_every_distance(spark, k, rounds, n):
    vectors = [*odd_vectors(5, n, 4)[:n], *ODD, [1.0] * 5]
    rows = list(enumerate(vectors))
    found, centroids = clusters.cluster_vectors(table(spark, rows), k=k, size=4, rounds=rounds)
    want, last = plain_clusters(rows, k, 4, rounds)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == last.tolist()


def test_equal_vectors_leave_clusters_empty(spark):
    found, centroids = clusters.cluster_vectors(table(spark, [(i, [1.0, 2.0]) for i in range(9)]), k=3, size=2)
    assert {tuple(r[1:]) for r in found.collect()} == {(0, 0)}
    assert centroids.tolist() == [[1024, 2048]] * 3
    assert clusters.cluster_vectors(table(spark, ODD[:0]), size=2)[0].count() == 0


def test_bounds_skip_distances_and_change_nothing():
    """Few distances are measured once centroids have settled."""
    random = np.random.default_rng(8)
    centres = random.integers(-3000, 3000, (6, 16))
    x = (centres[random.integers(0, 6, 2000)] + random.integers(-200, 200, (2000, 16))).astype(np.int32)
    cluster, known, since = np.zeros(2000, np.int32), np.zeros((2000, 6)), np.zeros((2000, 6), np.uint16)
    history = x[:6][None].astype(np.int64)
    measured = []
    for turn in range(8):
        cluster = clusters.reassign(x, cluster, known, since, history)
        assert cluster.tolist() == ((x[:, None].astype(int) - history[-1]) ** 2).sum(axis=2).argmin(axis=1).tolist()
        measured.append(int((since == turn).sum()))
        means = [x[cluster == c].mean(axis=0) // 1 if (cluster == c).any() else history[-1][c] for c in range(6)]
        history = np.concatenate([history, np.array(means, np.int64)[None]])
    assert measured[0] == 12_000
    assert measured[-1] < 1_000


def test_stored_embeddings_as_queries(spark, scratch):
    rows = [(i, v) for i, v in enumerate(odd_vectors(6, 230, 64))] + [(900, None), (1000, [1.0])]
    table(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, queries.nearest_embeddings(spark, scratch).collect())) == plain_matches(rows, 100, 10)
    want, centroids = plain_clusters(rows, 8, 64, 10)
    found = queries.embedding_clusters(spark, scratch).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]].tolist())).encode()).hexdigest()
