"""Hourly page totals that follow the serving log as it grows.

The log appends running totals, so a new row replaces an earlier one of its
window.  For each hour of a page the stream keeps the newest total of every
window and hands on only by how much their sum has changed.  A batch stores its
changes under its own number; readers add up a page's few changes of an hour and
never see the log's minutes again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.streaming.jobs import read_output, start, write_batch_partitions

_KEY = ["query_name", "hour_start", "page_url"]
CHANGES = "hour_start timestamp, page_url string, change bigint, epoch bigint"


def newest_totals(known: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of rows (window, batch, total) the one with the highest batch for each window."""
    rows = np.concatenate([known, rows])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    last = np.append(rows[1:, 0] != rows[:-1, 0], True)
    return rows[last[: len(rows)]]


def _change(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.zeros((0, 3), np.int64)
    totals = known
    for part in parts:
        rows = np.column_stack([part[c].to_numpy(np.int64) for c in ("window", "batch_id", "click_count")])
        totals = newest_totals(totals, rows)
    change = int(totals[:, 2].sum() - known[:, 2].sum())
    if change or not state.exists:
        yield pd.DataFrame({"hour_start": [key[1]], "page_url": [key[2]], "change": [change]})
    state.update((totals.tobytes(),))


def change_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of one batch's changes; writing a batch again replaces it in one rename."""

    def write(batch: DataFrame, epoch: int) -> None:
        changes = batch.groupBy("hour_start", "page_url").agg(F.sum("change").alias("change"))
        rows = changes.withColumn("epoch", F.lit(epoch).cast("bigint"))
        write_batch_partitions(rows, path, partitions=("epoch",), sort=("hour_start", "page_url"))

    return write


def follow_hourly_totals(log_stream: DataFrame, path: str, checkpoint: str, name: str = "hourly_page_totals",
                         available_now: bool = True) -> StreamingQuery:
    """Store how each batch of serving-log rows changes the hourly totals of pages.

    Rows may come in any order, repeatedly and split into any batches.  A batch
    that is run again starts from the same saved totals and gives the same changes.
    """
    rows = log_stream.select(
        "query_name", F.date_trunc("hour", "window_start").alias("hour_start"), "page_url",
        F.unix_micros("window_start").alias("window"), "batch_id", "click_count",
    )
    changes = rows.groupBy(*_KEY).applyInPandasWithState(
        _change, "hour_start timestamp, page_url string, change bigint", "totals binary", "update", GroupStateTimeout.NoTimeout
    )
    return start(changes, checkpoint, name, "update", change_writer(path), available_now=available_now)


def hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Clicks per hour and page after the last finished batch."""
    changes = read_output(spark, path, CHANGES)
    return changes.groupBy("hour_start", "page_url").agg(F.sum("change").alias("clicks"))
