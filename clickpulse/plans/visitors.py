"""How many different visitors pages had over any time range, from stored summaries.

A summary holds a page's clicks in one minute: their number, and a sketch of
their visitors.  Sketches of several minutes merge into that of all of them, so a
visitor seen in each counts once.  New clicks add summaries of their own; nothing
stored is read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.changelog import in_range
from clickpulse.operators.clicks import timed_clicks
from clickpulse.session import scratch_path, use_utc
from clickpulse.sources.tables import click_messages
from clickpulse.streaming.jobs import read_output, start, write_batch_partitions

# Registers of a sketch, as a power of two: estimates are off by about 0.8 % (one standard error).
SKETCH_BITS = 14
SUMMARIES = "window_start timestamp, page_url string, clicks bigint, visitors binary, day date, load string"


def visitor_summaries(clicks: DataFrame) -> DataFrame:
    """One row per page and minute: ``clicks``, and ``visitors`` as a sketch that can be merged."""
    return clicks.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "page_url").agg(
        F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("visitors")
    )


def add_visitor_summaries(messages: DataFrame, path: str, load: str) -> None:
    """Store the summaries of new messages under the name ``load``; a load that is repeated replaces itself."""
    rows = visitor_summaries(timed_clicks(messages)).select(
        "*", F.to_date("window_start").alias("day"), F.lit(load).alias("load")
    )
    # Minutes of one day lie together, so that a range reads few row groups.
    rows = rows.hint("rebalance", "day")
    write_batch_partitions(rows, path, partitions=("day", "load"), sort=("window_start", "page_url"))


def follow_visitors(messages: DataFrame, path: str, checkpoint: str, name: str = "page_visitors",
                    available_now: bool = True) -> StreamingQuery:
    """Add summaries while clicks stream in, each batch as one load."""
    return start(messages, checkpoint, name, "append", lambda batch, n: add_visitor_summaries(batch, path, f"{name}-{n}"),
                 available_now=available_now)


def visitors_between(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Clicks and estimated visitors per page for ``start <= event time < end``, both whole minutes."""
    day = F.col("day").between(F.lit(start).cast("timestamp").cast("date"), F.lit(end).cast("timestamp").cast("date"))
    rows = in_range(read_output(spark, path, SUMMARIES).where(day), start, end)
    return rows.groupBy("page_url").agg(
        F.sum("clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors"),
    )


def visitors_in_range(spark: SparkSession, root: str, start="2026-03-31 22:00:00", end="2026-04-01 02:00:00",
                      out: str | None = None) -> DataFrame:
    """Summarise the stored topic once, then answer one time range from the summaries alone."""
    use_utc(spark)
    out = out or scratch_path(spark, "visitors_in_range")
    add_visitor_summaries(click_messages(spark, root), out, "stored-topic")
    return visitors_between(spark, out, start, end)
