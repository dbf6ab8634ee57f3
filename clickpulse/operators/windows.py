"""Event-time window counts and the serving projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.parsing import month_key
from clickpulse.schema import WINDOW


def window_counts(clicks: DataFrame, size: str = WINDOW, keys: Sequence[str] = ("page_url",),
                  time: str = "event_time", slide: str | None = None) -> DataFrame:
    """Clicks per event-time window and key: ``window``, keys, ``count``.

    Windows are epoch-aligned ``[start, end)``; with ``slide`` they overlap.
    Partial aggregation runs before the shuffle, which also absorbs hot keys.
    """
    win = F.window(time, size) if slide is None else F.window(time, size, slide)
    return clicks.groupBy(win.alias("window"), *keys).count()


def serving_projection(counts: DataFrame, name: str = "click_count") -> DataFrame:
    """Flatten ``window`` into the serving columns and name the count."""
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "page_url",
        F.col("count").alias(name),
    )


def with_month(df: DataFrame, ts: str = "window_start") -> DataFrame:
    return df.withColumn("month", month_key(F.col(ts)))


def minute_start(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
