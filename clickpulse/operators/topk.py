"""Exact top-k per group without sending a hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    split_by: str, splits: int = 16, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group under a total order.

    Each group is first split by a hash of ``split_by`` and only the best k
    of every split survive; the final ranking then sees at most
    ``k * splits`` rows per group.  The result equals ranking the whole
    group at once because the order is total.
    """
    split = F.pmod(F.xxhash64(F.col(split_by)), F.lit(splits))
    first = Window.partitionBy(*group, split).orderBy(*order)
    pruned = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group).orderBy(*order)
    return pruned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
