"""Near-duplicate vectors: a pigeonhole join over subspaces of rotated vectors.

Unit vectors with cosine c or more lie within squared distance 2 - 2c.  Cut
into blocks of equal size, at least one block must lie within its share of that
distance.  The vectors are stored once, in chunks along the direction of their
greatest spread, several where very many vectors share a coordinate.  Each task
reads two parts of that table and compares their chunks within reach, so no
vector is copied for the chunks it meets.  Pairs beyond every block's share are
passed over, and the rest are verified in double precision.

A pair counts in the first block that admits it.  Tasks return link counts and
the few links that connect a group, not its pairs.  Equal vectors are joined as
one row.  The rotation follows the directions of greatest spread; it affects
speed alone, never the result.

Vectors that are null, empty, zero or hold null or non-finite components link
with nothing.  Vectors of different sizes are never compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import connected_components, spanning_links, stored

BLOCKS = 4
CHUNK_ROWS = 8192
ROTATION_ROWS = 10_000
_PAIRS_AT_ONCE = 1 << 16
_LINKS = "a bigint, b bigint, n bigint"


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    x = np.stack(list(vectors)).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotation(sample: np.ndarray, blocks: int) -> np.ndarray:
    """An orthogonal matrix whose columns deal the directions of greatest spread to the blocks in turn."""
    size = sample.shape[1]
    directions = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 and size > 1 else np.eye(size))[1][:, ::-1]
    return np.ascontiguousarray(directions[:, [i for b in range(blocks) for i in range(b, size, blocks)]])


def chunks_within(cuts: list[float], x: np.ndarray, ids: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Each row's home chunk, and the first and last chunk that can hold rows within ``reach`` of it.

    Where very many rows share a coordinate, several cuts are equal.  The
    chunks that these cuts bound then share one range, and its rows are dealt
    to them by id; rows within reach of one are within reach of all.
    """
    lowest = np.concatenate([[0], np.searchsorted(cuts, cuts, "left") + 1]).astype(np.int64)
    home, first, last = (np.searchsorted(cuts, v, "right") for v in (x, x - reach, x + reach))
    return lowest[home] + ids % (home - lowest[home] + 1), lowest[first], last


def _pair_links(left: tuple, right: tuple, edges: list[int], shares: list[float], least: float) -> tuple[np.ndarray, ...]:
    """Link counts (id, n) and connecting links (a, b) between two chunks (ids, copies, z), or within one given twice."""
    (a_ids, a_copies, a), (b_ids, b_copies, b) = left, right
    counts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    low = high = np.zeros(0, np.int64)
    for block, share in enumerate(shares):
        own = slice(edges[block], edges[block + 1])
        y = b[:, own].astype(np.float32)
        y = np.hstack([-2 * y, (y * y).sum(axis=1, keepdims=True), np.ones((len(y), 1), np.float32)])
        for start in range(0, len(a), 512):
            x = a[start : start + 512, own].astype(np.float32)
            x = np.hstack([x, np.ones((len(x), 1), np.float32), (x * x).sum(axis=1, keepdims=True)])
            near = np.flatnonzero((x @ y.T).ravel() <= share + 1e-4)
            for cut in range(0, len(near), _PAIRS_AT_ONCE):
                i, j = np.divmod(near[cut : cut + _PAIRS_AT_ONCE], len(b))
                i += start
                if left is right:
                    i, j = i[i < j], j[i < j]
                apart = (a[i] - b[j]) ** 2
                apart = [apart[:, lo:hi].sum(axis=1) for lo, hi in zip(edges[: block + 1], edges[1:])]
                first = apart[block] <= share
                for earlier in range(block):
                    first &= apart[earlier] > shares[earlier]
                i, j = i[first], j[first]
                linked = (a[i] * b[j]).sum(axis=1) >= least
                i, j = i[linked], j[linked]
                np.add.at(counts[0], i, b_copies[j])
                np.add.at(counts[1], j, a_copies[i])
                if len(i):
                    low, high = spanning_links(np.concatenate([low, a_ids[i]]), np.concatenate([high, b_ids[j]]))
    ids, n = np.concatenate([a_ids, b_ids]), np.concatenate(counts)
    return ids[n > 0], n[n > 0], low, high


def _links(vectors: DataFrame, size: int, least: float, blocks: int, chunk_rows: int) -> DataFrame:
    """Counts (a = b) and connecting links of the distinct vectors (id, vector, copies) of one size."""
    blocks = min(blocks, size)
    n = vectors.count()
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < math.ceil(1e6 * min(1, ROTATION_ROWS / n))
    turn = rotation(_unit(vectors.where(share).select("vector").limit(2 * ROTATION_ROWS).toPandas()["vector"]), blocks)
    sizes = [len(range(b, size, blocks)) for b in range(blocks)]
    edges = [0, *np.cumsum(sizes).tolist()]
    shares = [(2 - 2 * least) * s / size * (1 + 1e-9) + 1e-12 for s in sizes]
    reach = math.sqrt(sum(shares)) * (1 + 1e-9)
    kind = np.float32 if dict(vectors.dtypes)["vector"] == "array<float>" else np.float64

    def along(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"x": _unit(batch["vector"]) @ turn[:, 0]})

    chunks = math.ceil(n / chunk_rows)
    cuts = []
    if chunks > 1:
        spread = vectors.select("vector").mapInPandas(along, "x double")
        cuts = spread.approxQuantile("x", [k / chunks for k in range(1, chunks)], 0.1 / chunks)

    def deal(batches):
        for batch in batches:
            if len(batch):
                x = _unit(batch["vector"]) @ turn[:, 0]
                home, first, last = chunks_within(cuts, x, batch["id"].to_numpy(), reach)
                packed = [np.asarray(v, kind).tobytes() for v in batch["vector"]]
                yield pd.DataFrame({
                    "home": home, "low": first, "high": last, "id": batch["id"], "copies": batch["copies"], "vector": packed,
                })

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "home": part["home"].iloc[:1], "low": part["low"].min(), "high": part["high"].max(),
            "ids": part["id"].to_numpy(np.int64).tobytes(), "copies": part["copies"].to_numpy(np.int64).tobytes(),
            "vectors": b"".join(part["vector"]),
        })

    dealt = vectors.select("id", "copies", "vector").mapInPandas(
        deal, "home int, low int, high int, id bigint, copies bigint, vector binary"
    )
    left = stored(dealt.groupBy("home").applyInPandas(
        pack, "home int, low int, high int, ids binary, copies binary, vectors binary"
    ), "vector-chunks")
    right = left.select(*[F.col(c).alias(f"other_{c}") for c in ("home", "ids", "copies", "vectors")])
    # Each two chunks meet once, half of them in either order, which gives all tasks their share.
    odd = (F.col("home") + F.col("other_home")) % 2 == 1
    once = F.when(odd, F.col("home") < F.col("other_home")).otherwise(F.col("home") >= F.col("other_home"))
    pairs = left.join(right.hint("shuffle_replicate_nl"), once & F.col("other_home").between(F.col("low"), F.col("high")))

    def unpack(ids: bytes, copies: bytes, vectors: bytes) -> tuple[np.ndarray, ...]:
        x = np.frombuffer(vectors, kind).reshape(-1, size)
        return np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64), _unit(x) @ turn

    def compare(batches):
        ids = counts = a = b = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                one = unpack(row.ids, row.copies, row.vectors)
                two = one if row.home == row.other_home else unpack(row.other_ids, row.other_copies, row.other_vectors)
                more, n, low, high = _pair_links(one, two, edges, shares, least)
                ids, index = np.unique(np.concatenate([ids, more]), return_inverse=True)
                total = np.zeros(len(ids), np.int64)
                np.add.at(total, index, np.concatenate([counts, n]))
                counts = total
                if len(low):
                    a, b = spanning_links(np.concatenate([a, low]), np.concatenate([b, high]))
        yield pd.DataFrame({"a": ids, "b": ids, "n": counts})
        yield pd.DataFrame({"a": a, "b": b, "n": np.zeros(len(a), np.int64)})

    return pairs.drop("low", "high").mapInPandas(compare, _LINKS)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.9,
    blocks: int = BLOCKS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Each row's id, ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept``."""
    rows = vectors.select(F.col(quoted(id_col)).alias("vec"), F.col(quoted(vector_col)).alias("vector"))
    distinct = stored(
        rows.where(comparable(F.col("vector")))
        .groupBy("vector")
        .agg(F.min("vec").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    links = vectors.sparkSession.createDataFrame([], _LINKS)
    for size in sizes:
        links = links.unionByName(
            _links(distinct.where(F.size("vector") == size), size, least_cosine, blocks, chunk_rows)
        )
    links = stored(links, "vector-links")
    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(counts, "id", "left").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(smallest, "root").select("vector", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    with_direction = F.when(comparable(F.col("vector")), F.col("vector"))
    out = rows.select("vec", with_direction.alias("vector")).join(known, "vector", "left")
    component = F.coalesce("component", "vec")
    return out.select(
        F.col("vec").alias(id_col), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("vec") == component).alias("kept"),
    )
