"""Discovery: items that visitors see together, and what their searches lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.urls import query_value, url_path
from clickpulse.operators.clicks import timed_clicks
from clickpulse.operators.pairs import shared_pairs
from clickpulse.operators.sessions import with_latest, with_sessions, within
from clickpulse.operators.topk import top_k_per_group
from clickpulse.plans.engagement import GAP, sessionized
from clickpulse.session import checkpointed, use_utc
from clickpulse.sources.tables import click_messages

# Over how many tasks one visitor's rows are dealt.
SPREAD = 64


def related_items(spark: SparkSession, root: str, k: int = 10, least_sessions: int = 2, per_minute: int = 20,
                  gap_seconds: int = GAP) -> DataFrame:
    """For every item the ``k`` items that share most sessions with it, ties to the smaller path.

    Visitors with ``per_minute`` clicks in some UTC minute are automated and
    left out.  That also bounds a session: it grows with its length in time,
    not with the traffic of the site.
    """
    path = url_path(F.col("page_url"))
    item = F.when(path.rlike(r"^/item/[0-9]+\z"), path)
    # The rate rule and the item lists both read this smaller table.
    seen = checkpointed(
        sessionized(spark, root, gap_seconds)
        .groupBy("user_id", "session_start", F.date_trunc("minute", "event_time").alias("minute"), item.alias("item"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    automated = seen.groupBy("user_id", "minute").agg(F.sum("clicks").alias("clicks")).where(F.col("clicks") >= per_minute)
    # A crawler can have a large share of all rows, so those are told apart in several tasks.
    part = F.pmod(F.xxhash64("minute", "item"), F.lit(SPREAD)).cast("int")
    known = automated.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    items = seen.where(F.col("item").isNotNull()).withColumn("part", part).join(known, ["user_id", "part"], "left_anti")
    pairs = shared_pairs(items, ["user_id", "session_start"], "item", least_sessions)
    both = F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("related_item"), F.col("shared").alias("sessions")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("related_item"), F.col("shared").alias("sessions")),
    )
    order = [F.col("sessions").desc(), F.col("related_item")]
    top = top_k_per_group(pairs.select(F.inline(both)), ["item"], order, k, split_by="related_item")
    return top.select("item", "rank", "related_item", "sessions")


def search_terms(spark: SparkSession, root: str, gap_seconds: int = GAP) -> DataFrame:
    """Searches and visitors per search term, and how many searches led to an item.

    A search led to an item when the session's next click on another page is
    one; reloads of the result page in between do not count.  Clicks are read
    backwards in time, so that the page after a click is its previous one.
    """
    use_utc(spark)
    backwards = timed_clicks(click_messages(spark, root)).select(
        (-F.col("msg_id")).alias("msg_id"), "user_id", "page_url",
        F.timestamp_micros(-F.unix_micros("event_time")).alias("event_time"),
    )
    term = F.lower(F.trim(query_value(F.col("page_url"), "[qQ]")))
    goes_on = within(gap_seconds, "event_time", "prev_time")
    searches = with_sessions(backwards, gap_seconds=gap_seconds).select(
        "msg_id", "user_id", "event_time", term.alias("term"),
        # Null where the result page is loaded again, which leaves the answer to the last load.
        F.when(~goes_on, False)
        .when(F.col("prev_page") != F.col("page_url"), url_path(F.col("prev_page")).startswith("/item/"))
        .alias("leads"),
        (url_path(F.col("page_url")) == "/search").alias("search"),
    ).where(F.col("search") & (F.col("term") != ""))
    told = with_latest(searches, {"found": F.col("leads")})
    visitors = told.groupBy("term", "user_id").agg(
        F.count(F.lit(1)).alias("searches"), F.count(F.when(F.col("found"), 1)).alias("found")
    )
    return visitors.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("visitors"), F.sum("found").alias("found")
    )
