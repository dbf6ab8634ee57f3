"""Exact search for the vectors with the highest inner product, term by term over all rows.

Rows and queries are dealt into tiles: each tile holds one block of rows and one
block of queries, so memory is bounded and every query meets every row once.
Within a tile the rows become postings, one list of (row, weight) for each
component that is not zero.  A query's components scatter their weighted postings
into one dense array of scores, from which a partition picks the best.  The best
of all tiles are merged for each query.

Vectors of different lengths are compared over the components both have.  A row
never finds itself; a repeated row finds its copies, and each copy that is a
query gives its own rows.  Rows without id or with an incomplete vector take no part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored
from clickpulse.llm.vectors import is_complete, scaled

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 65_536
_FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def postings_of(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """For each component, the rows where it is not zero and its values there."""
    sizes = np.array([len(v) for v in vectors], np.int64)
    values = np.concatenate([np.zeros(0, np.int64), *vectors]).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    terms, starts = np.unique(term[order], return_index=True)
    parts = np.split(order, starts[1:])
    # A list that names every row needs no look-up.
    return {t: (slice(None) if len(p) == len(vectors) else row[p], values[p]) for t, p in zip(terms.tolist(), parts)}


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, equal ones in their order."""
    k = min(k, len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return chosen[np.lexsort((chosen, -scores[chosen]))]


def _search(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of a tile for each of its queries."""
    rows, queries = tile[~tile["asks"]], tile[tile["asks"]]
    found = {"query": [], "query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        rows = rows.sort_values(["id", "row"], ignore_index=True)
        ids, keys = rows["id"].to_numpy(), rows["row"].to_numpy()
        postings = postings_of(list(rows["vector"]))
        for query, query_id, vector in zip(queries["row"], queries["id"], queries["vector"]):
            scores = np.zeros(len(rows), np.int64)
            for term in np.flatnonzero(vector).tolist():
                if term in postings:
                    where, weights = postings[term]
                    scores[where] += int(vector[term]) * weights
            best = best_rows(scores, k + 1)
            best = best[keys[best] != query][:k]
            found["query"].append(np.full(len(best), query))
            found["query_id"].append(np.full(len(best), query_id))
            found["vec_id"].append(ids[best])
            found["score"].append(scores[best])
    return pd.DataFrame({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})


def top_matches(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` best rows for each row that ``is_query``: query_id, rank from 1, vec_id, score.

    Equal scores go to the smaller id.  All rows are candidates.
    """
    vector = F.col(quoted(vector_col))
    rows = vectors.where(is_complete(vector) & F.col(quoted(id_col)).isNotNull()).select(
        F.col(quoted(id_col)).cast("bigint").alias("id"), scaled(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "search-rows")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(n / block_rows)), max(1, math.ceil(asked / block_queries))

    block, group = [F.pmod(F.xxhash64("row"), F.lit(count)).cast("int") for count in (blocks, groups)]
    every_block, every_group = [F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in (blocks, groups)]
    columns = ["row", "id", "vector"]
    candidates = rows.select(*columns, F.lit(False).alias("asks"), block.alias("block"), every_group.alias("group"))
    queries = rows.where("asks").select(*columns, "asks", every_block.alias("block"), group.alias("group"))
    # Tiles take long to score for their size, so that joining small ones would leave cores idle.
    tiles = candidates.unionByName(queries).repartition(blocks * groups, "block", "group")
    found = tiles.groupBy("block", "group").applyInPandas(lambda tile: _search(tile, k), _FOUND)
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
