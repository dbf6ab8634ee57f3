"""Data-quality reports over the raw click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.functions.utf8 import bad_utf8_bytes, is_valid_utf8
from clickpulse.operators.clicks import parsed_messages
from clickpulse.schema import WIRE_FIELDS
from clickpulse.session import use_utc
from clickpulse.sources.tables import click_messages


def _cnt(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def parse_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded and parsed against the six-field schema, with validity."""
    use_utc(spark)
    return parsed_messages(click_messages(spark, root), keep=("msg_id",)).select(
        "msg_id", "event_id", "user_id", "page_url", "ip_address", "user_agent",
        "timestamp_text", "event_time", "is_valid",
    )


def validation_stats_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour: valid, rejected, unparseable and untimed messages."""
    use_utc(spark)
    m = parsed_messages(click_messages(spark, root))
    out = m.groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        _cnt(~F.col("is_object")).alias("unparsed"),
        _cnt(F.col("is_valid")).alias("valid"),
        _cnt(~F.col("is_valid") & ~P.present(F.col("user_id"))).alias("bad_user_id"),
        _cnt(~F.col("is_valid") & ~P.present(F.col("page_url"))).alias("bad_page_url"),
        _cnt(F.col("is_valid") & F.col("event_time").isNull()).alias("untimed"),
    )
    return out.select(
        "hour_start", "messages", "unparsed", "valid",
        (F.col("messages") - F.col("valid")).alias("rejected"),
        "bad_user_id", "bad_page_url", "untimed",
        ((F.col("messages") - F.col("valid")) / F.col("messages")).alias("reject_rate"),
    )


def timestamp_form_counts(spark: SparkSession, root: str) -> DataFrame:
    """How clients send event times, and how many of each shape parse."""
    use_utc(spark)
    msgs = click_messages(spark, root)
    text = P.decode_payload(F.col("value"))
    one = msgs.select(
        F.inline(F.array(F.struct(P.parse_payload(text).alias("p"), P.timestamp_as_number(text).alias("num"))))
    )
    objects = one.where(P.is_object(F.col("p")))
    ts = F.col("p")["timestamp"]
    return objects.groupBy(P.timestamp_form(ts, F.col("num")).alias("form")).agg(
        F.count(F.lit(1)).alias("messages"),
        _cnt(P.parse_event_time(ts).isNotNull()).alias("parsed"),
    )


def unknown_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload keys outside the declared six, with first and last sighting."""
    use_utc(spark)
    msgs = click_messages(spark, root)
    keys = F.json_object_keys(P.decode_payload(F.col("value")))
    declared = F.array(*[F.lit(k) for k in WIRE_FIELDS])
    unknown = msgs.select("broker_ts", F.explode(F.array_except(keys, declared)).alias("key_name"))
    return unknown.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )


def invalid_utf8_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload bytes are not well-formed UTF-8."""
    msgs = click_messages(spark, root)
    bad = msgs.where(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value")))
    return bad.select(
        "msg_id", "broker_ts",
        F.octet_length("value").cast("long").alias("value_bytes"),
        bad_utf8_bytes(F.col("value")).alias("bad_bytes"),
    )


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Identical payloads (byte for byte) delivered as more than one message."""
    use_utc(spark)
    msgs = click_messages(spark, root).where(F.col("value").isNotNull())
    g = msgs.groupBy("value").agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    ).where(F.col("copies") >= 2)
    spread = (F.unix_millis("last_broker_ts") - F.unix_millis("first_broker_ts")).alias("spread_ms")
    return g.select("first_msg_id", "copies", "first_broker_ts", "last_broker_ts", spread)


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids carried by several messages: resends versus conflicting reuse."""
    msgs = click_messages(spark, root)
    p = P.parse_payload(P.decode_payload(F.col("value")))
    ids = msgs.select("msg_id", "value", F.inline(F.array(F.struct(p["event_id"].alias("event_id")))))
    ids = ids.where(F.col("event_id").isNotNull())
    per_payload = ids.groupBy("event_id", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_id").alias("m")
    )
    return per_payload.groupBy("event_id").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("payloads"),
        F.min("m").alias("first_msg_id"),
    ).where(F.col("messages") >= 2)


def partition_offset_check(spark: SparkSession, root: str, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Per topic partition: offset range, gaps, repeats and broker-time reversals.

    Reversals are counted inside chunks of ``chunk_offsets`` offsets and at
    the borders between consecutive chunks, so a busy partition is split
    over many tasks.
    """
    use_utc(spark)
    msgs = click_messages(spark, root).select("topic", "topic_partition", "msg_offset", "msg_id", "broker_ts")
    part = ["topic", "topic_partition"]
    chunk = F.floor(F.col("msg_offset") / F.lit(chunk_offsets)).cast("long")
    c = msgs.withColumn("_c", chunk)
    w = Window.partitionBy(*part, "_c").orderBy("msg_offset", "msg_id")
    c = c.withColumn("_prev_ts", F.lag("broker_ts").over(w))
    per_chunk = c.groupBy(*part, "_c").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("msg_offset").alias("distinct_offsets"),
        _cnt(F.col("broker_ts") < F.col("_prev_ts")).alias("inner_rev"),
        F.min(F.struct("msg_offset", "msg_id", "broker_ts")).alias("_first"),
        F.max(F.struct("msg_offset", "msg_id", "broker_ts")).alias("_last"),
        F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"),
    )
    wc = Window.partitionBy(*part).orderBy("_c")
    per_chunk = per_chunk.withColumn("_prev_last_ts", F.lag(F.col("_last")["broker_ts"]).over(wc))
    border = F.when(F.col("_first")["broker_ts"] < F.col("_prev_last_ts"), 1).otherwise(0)
    out = per_chunk.groupBy(*part).agg(
        F.sum("messages").alias("messages"),
        F.min(F.col("_first")["msg_offset"]).alias("min_offset"),
        F.max(F.col("_last")["msg_offset"]).alias("max_offset"),
        F.sum("distinct_offsets").alias("distinct_offsets"),
        (F.sum("inner_rev") + F.sum(border)).cast("long").alias("reversals"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return out.select(
        *part, "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated"),
        "reversals", "first_ts", "last_ts",
    )


def throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Ingest per broker minute: messages, payload bytes and valid clicks."""
    use_utc(spark)
    msgs = click_messages(spark, root).withColumn("nbytes", F.coalesce(F.octet_length("value"), F.lit(0)))
    one = parsed_messages(msgs, keep=("broker_ts", "nbytes"))
    g = one.groupBy(F.date_trunc("minute", "broker_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("nbytes").cast("long").alias("bytes"),
        _cnt(F.col("is_valid")).alias("valid"),
    )
    return g.withColumn("per_second", F.col("messages") / F.lit(60.0))
