"""Reading the append-only serving log correctly.

The log holds running totals: every micro-batch that touched a
(window, page) appends that key's new total, and some batches were written
twice.  Summing it overcounts; the true count of a key is the total from its
highest batch.  Each streaming query counts its own share of traffic, so the
per-query latest totals are then added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("query_name", "window_start", "page_url")


def latest_per_query(log: DataFrame) -> DataFrame:
    """One row per (query_name, window_start, page_url) from its highest batch.

    ``max_by`` aggregates partially before the shuffle, so a key written by
    many batches moves one row per map task.
    """
    return log.groupBy(*KEY).agg(
        F.max_by("click_count", "batch_id").alias("click_count"),
        F.max("batch_id").alias("batch_id"),
        F.first("window_end").alias("window_end"),
        F.first("month").alias("month"),
    )


def latest_counts(log: DataFrame) -> DataFrame:
    """True per-minute count per (window_start, page_url), summed over queries."""
    return (
        latest_per_query(log)
        .groupBy("window_start", "page_url")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.first("window_end").alias("window_end"),
            F.first("month").alias("month"),
        )
        .select("window_start", "window_end", "page_url", "click_count", "month")
    )


def in_range(df: DataFrame, start=None, end=None, col: str = "window_start") -> DataFrame:
    """Rows with ``start <= col < end``; either bound may be open."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(col) < F.lit(end).cast("timestamp"))
    return df
