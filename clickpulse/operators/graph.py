"""Weighted PageRank as iterated DataFrame joins.

Each iteration joins the current ranks with the edge table on the source
page and sums the contributions per target page, so the work is spread by
page like any join.  Pages without out-edges and the teleport both spread
uniformly, and in that case PageRank is the normalised fixed point of the
iteration in which dangling rank simply leaks away (no global sum per
iteration).  Blocks of iterations are chained lazily and checkpointed to the
cluster's checkpoint folder, which cuts the lineage, bounds recomputation
after a lost executor, and gives the convergence check its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root, ensure_checkpoint_dir


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_iter: int = 300, checkpoint_every: int = 10, init: DataFrame | None = None) -> DataFrame:
    """Fixed point of weighted PageRank.

    ``nodes``: column ``node``; ``edges``: ``src``, ``dst``, ``w`` (edge
    weight, one row per pair).  Pages without out-edges spread their rank
    evenly over all nodes; teleport is uniform; ranks sum to 1.  Stops when
    no rank changes by more than a share of ``tol`` over ``checkpoint_every``
    iterations, so small ranks of large graphs are as precise as others, and
    raises an error if that takes over ``max_iter`` iterations.  ``init`` (``node``, ``rank``) is an optional starting
    vector; the fixed point does not depend on it.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark))
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    if init is None:
        ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    else:
        ranks = nodes.join(init, "node", "left").select(
            "node", F.coalesce("rank", F.lit(0.0)).alias("rank")
        ).checkpoint()
    base = (1.0 - damping) / n
    prev = ranks
    done = 0
    while done < max_iter:
        for _ in range(min(checkpoint_every, max_iter - done)):
            got = ranks.select(F.col("node").alias("src"), "rank").join(norm, "src").groupBy(
                F.col("dst").alias("node")
            ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            ranks = nodes.join(got, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
            )
            done += 1
        ranks = ranks.checkpoint()
        delta = ranks.join(prev.select("node", F.col("rank").alias("old")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d")
        ).first()["d"]
        prev = ranks
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged in {max_iter} iterations; ranks still change by {delta:g}")
    total = ranks.agg(F.sum("rank").alias("t")).first()["t"]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank")).checkpoint()
