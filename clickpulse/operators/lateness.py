"""The watermark's late-data rule, evaluated over a stored topic in batch.

A streaming count that reads the topic in order, ``B`` messages per
micro-batch, ignores a click in batch ``n`` when its one-minute window ends
at or before ``L(n)``: the latest event time among valid clicks of batches
``0 .. n-2``, minus the delay (the late check trails the watermark by one
batch).  Evaluating the same rule on the stored copy tells what the stream
dropped, lets a batch recount be reconciled with it, and lets candidate
delays be compared before a job is started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.ordering import with_ordinal

DEFAULT_BATCH = 100_000


def with_batch_id(messages: DataFrame, batch_size: int = DEFAULT_BATCH, order_col: str = "msg_id") -> DataFrame:
    """Micro-batch number of each message when read ``batch_size`` at a time."""
    ranked = with_ordinal(messages, order_col, "_ordinal")
    return ranked.withColumn("batch_id", F.floor(F.col("_ordinal") / F.lit(batch_size)).cast("long")).drop("_ordinal")


def window_end(ts) -> F.Column:
    return F.date_trunc("minute", ts) + F.expr("INTERVAL 1 MINUTE")


def late_thresholds(clicks: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """``L(n)`` per batch holding valid timed clicks: ``batch_id``, ``threshold``.

    One row per batch, so the unpartitioned window below sees ``N / B`` rows.
    """
    per_batch = clicks.groupBy("batch_id").agg(F.max("event_time").alias("_mx"))
    upto = Window.orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -2)
    return per_batch.select(
        "batch_id",
        "_mx",
        (F.max("_mx").over(upto) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).alias("threshold"),
    )


def flag_late(clicks: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """Timed valid clicks with ``batch_id`` plus ``window_end``, ``threshold``, ``is_late``."""
    thresholds = late_thresholds(clicks, delay_minutes).select("batch_id", "threshold")
    end = window_end(F.col("event_time"))
    return (
        clicks.join(thresholds, "batch_id", "left")
        .withColumn("window_end", end)
        .withColumn("is_late", F.coalesce(end <= F.col("threshold"), F.lit(False)))
    )
