"""SimHash near-duplicates: fingerprints that share pigeonhole blocks, checked by Hamming distance.

Two fingerprints that differ in at most d bits agree on at least k - d of k
blocks.  Distinct fingerprints are joined on every choice of k - d blocks, and
each such bucket yields only the links that connect its close members, never
all its pairs.  Copies share a fingerprint and are one row until the end.

A null text counts as empty; texts without words have fingerprint zero and link
like any other.  Rows repeat in the result as they do in the input.
"""

from __future__ import annotations

from itertools import batched, combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate, quoted
from clickpulse.llm.components import connected_components, spanning_links, stored

SEED = 42
BLOCKS = 5
SHINGLES_AT_ONCE = 1 << 16  # each takes 64 bytes while its bits are counted


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of all word shingles, as a signed 64-bit number."""
    import xxhash

    words = text.lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(islice(words, i, None) for i in range(size)))
    ones = np.zeros(64, np.int64)
    for some in batched(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)), SHINGLES_AT_ONCE):
        ones += np.unpackbits(np.frombuffer(b"".join(some), np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    over_half = 2 * ones > len(words) - size + 1
    return int(np.packbits(over_half).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the ``fingerprint`` of each whole text."""

    def make():
        return lambda texts: {"fingerprint": [fingerprint(t or b"", shingle_words) for t in texts]}

    return annotate(docs, text_col, make, "fingerprint bigint", keep)


def block_masks(distance: int, blocks: int = BLOCKS) -> list[int]:
    """Signed 64-bit masks of every choice of blocks of which close fingerprints share one at least."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    whole = (sum(chosen) for chosen in combinations(parts, blocks - distance))
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def close_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of a bucket lying within ``distance`` bits, one for each new member."""
    left = np.unique(prints)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= distance
            if near.any():
                found.append((left[near], np.full(near.sum(), here)))
                reached += left[near].tolist()
                left = left[~near]
    if not found:
        return prints[:0], prints[:0]
    return tuple(map(np.concatenate, zip(*found)))


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` lying within ``distance`` bits.

    A bucket holds distinct fingerprints that agree on 38 bits or more (for
    distance 2), so that even a bucket with every such value fits in a task.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(block_masks(distance))])
    buckets = (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.choice", "key.shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def link(batches):
        for batch in batches:
            pairs = [close_links(np.asarray(m, np.int64), distance) for m in batch["members"]]
            if pairs:
                a, b = map(np.concatenate, zip(*pairs))
                yield pd.DataFrame({"a": a, "b": b})

    return buckets.select("members").mapInPandas(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``: the smallest id reachable over close fingerprints.

    Null ids are never the smallest; a component of nulls alone has a null id.
    """
    own = stored(fingerprints(docs, [id_col, *keep], shingle_words, text_col), "fingerprints")
    prints = stored(own.groupBy("fingerprint").agg(F.min(quoted(id_col)).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, distance))
    linked = prints.join(roots, prints["fingerprint"] == roots["node"]).select("fingerprint", "first", "root")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(smallest, "root").select("fingerprint", "component_id")
    groups = prints.join(linked, "fingerprint", "left")
    # A stored table on this side lets adaptive execution split the join at fingerprints with many copies.
    groups = stored(groups.select("fingerprint", F.coalesce("component_id", "first").alias("component_id")), "groups")
    return own.join(groups, "fingerprint").select(quoted(id_col), *map(quoted, keep), "fingerprint", "component_id")


def keep_representatives(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """``docs`` with all columns, one row of each group of near copies: that with the smallest id.

    Where several rows carry that id, the one with the smallest hash of its
    text stays, once.  Rows without an id stay only in groups without any id.
    """
    text_hash = F.hex(F.xxhash64(F.col(quoted(text_col))))
    key = F.concat_ws(":", F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")), text_hash)
    marked = docs.withColumn("__key", key)
    groups = near_duplicates(marked, id_col, text_col, shingle_words, distance, keep=("__key",))
    # One row speaks for each group; ids that are null sort behind all others.
    speaker = F.min_by("__key", F.struct(F.col(quoted(id_col)).isNull(), F.col(quoted(id_col)), "__key"))
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", nameless.alias("nameless")).agg(speaker.alias("__key"))
    chosen = marked.join(kept.select("__key"), "__key", "left_semi")
    return chosen.dropDuplicates(["__key"]).select(*[quoted(c) for c in docs.columns])
