"""Jobs that write tables: backfill, landing, publishing, compaction and range reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.functions.encode import wire_event, weighted_assign
from clickpulse.operators.changelog import latest_per_query
from clickpulse.operators.clicks import parsed_messages, repaired_messages, timed_clicks, valid_clicks
from clickpulse.operators.windows import serving_projection, window_counts, with_month
from clickpulse.session import scratch_path, use_utc
from clickpulse.sources import sinks
from clickpulse.sources.tables import click_messages, events, window_counts_log

SERVING_SORT = ("window_start", "page_url")


def serving_counts(messages: DataFrame) -> DataFrame:
    """Valid timed clicks per page per minute in the serving shape, with month."""
    return with_month(serving_projection(window_counts(timed_clicks(messages))))


def backfill_window_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recount the whole topic into the month-partitioned serving table; returns it read back."""
    use_utc(spark)
    out = out or scratch_path(spark, "backfill_window_counts")
    sinks.write_partitioned(serving_counts(click_messages(spark, root)), out, ["month"], SERVING_SORT)
    return spark.read.parquet(out).select("window_start", "window_end", "page_url", "click_count", "month")


def land_click_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed click table of valid events by event date, with the rest in quarantine.

    One pass writes both: the partitions ``is_valid=true`` are the click
    table, and ``is_valid=false`` holds rejected messages with their raw
    payload.  They are overwritten, so a rerun replaces rather than appends.
    Returns the click table read back.
    """
    use_utc(spark)
    sinks.use_micros_timestamps(spark)
    out = out or scratch_path(spark, "land_click_events")
    fields = ["msg_id", "event_id", "user_id", "page_url", "ip_address", "user_agent", "event_time", "broker_ts"]
    rows = parsed_messages(click_messages(spark, root), keep=("msg_id", "broker_ts", "value")).select(
        *fields,
        F.when(~F.col("is_valid"), P.decode_payload(F.col("value"))).alias("raw"),
        F.when(~F.col("is_valid"), P.reject_reasons(F.col("user_id"), F.col("page_url"))).alias("reasons"),
        "is_valid", F.to_date("event_time").alias("event_date"),
    )
    # Rebalancing splits large dates and joins small ones, without reading the input to sample it.
    parts = ["is_valid", "event_date"]
    rows.hint("rebalance", *parts).sortWithinPartitions(*parts, "event_time", "msg_id").write.mode(
        "overwrite").partitionBy(*parts).parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("is_valid").select(*fields)


def recover_lost_clicks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Windows whose counts were short of clicks lost to known producer faults, corrected.

    One pass sorts messages into counted, recovered and lost; the lost ones
    stay in ``messages/outcome=lost`` as the new quarantine.  The corrected
    counts of all windows replace the month-partitioned table ``serving``, so
    a second run adds nothing.  Returns the windows with recovered clicks.
    """
    use_utc(spark)
    sinks.use_micros_timestamps(spark)
    out = out or scratch_path(spark, "recover_lost_clicks")
    sorted_out = repaired_messages(click_messages(spark, root)).select(
        "msg_id", F.date_trunc("minute", "event_time").alias("window_start"), "page_url", "raw", "outcome"
    )
    sorted_out.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/messages")
    schema = "msg_id bigint, window_start timestamp, page_url string, raw string, outcome string"
    clicks = spark.read.schema(schema).parquet(f"{out}/messages").where("outcome != 'lost'")
    counts = clicks.groupBy("window_start", "page_url").agg(
        F.count(F.when(F.col("outcome") == "counted", 1)).alias("counted"),
        F.count(F.when(F.col("outcome") == "recovered", 1)).alias("recovered"),
        F.count(F.lit(1)).alias("click_count"),
    )
    sinks.write_partitioned(with_month(counts), f"{out}/serving", ["month"], SERVING_SORT)
    stored = spark.read.schema(with_month(counts).schema).parquet(f"{out}/serving")
    return stored.where("recovered > 0").drop("month")


def canonical_messages(messages: DataFrame) -> DataFrame:
    """Valid clicks re-encoded as canonical JSON: six keys in order, nulls written."""
    v = valid_clicks(messages)
    fields = {name: F.col(name) for name in ("event_id", "user_id", "page_url", "ip_address", "user_agent")}
    fields["timestamp"] = P.iso_text(F.col("event_time"))
    return v.select(wire_event(fields, write_nulls=True).alias("value"))


def publish_click_events(spark: SparkSession, root: str, out: str | None = None,
                         servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Publish canonical click messages: to a Kafka topic when a broker is given, else to text files."""
    if servers and not topic:
        raise ValueError("name the topic to publish to")
    use_utc(spark)
    msgs = canonical_messages(click_messages(spark, root))
    if servers:
        sinks.write_kafka_messages(msgs, servers, topic)
        return msgs
    out = out or scratch_path(spark, "publish_click_events")
    sinks.write_text_messages(msgs, out)
    return spark.read.text(out)


# Pages of the simulated shop and their traffic weights (percent), in the
# order the cumulative draw uses them.
SIMULATED_PAGES = (
    ("/home", 25), ("/products/electronics", 15), ("/products/books", 10), ("/products/item/1", 7),
    ("/products/item/2", 5), ("/cart", 8), ("/checkout", 4), ("/login", 10), ("/signup", 3),
    ("/blog/1", 5), ("/blog/2", 3), ("/contact-us", 2), ("/about-us", 3),
)
SIMULATED_HOST = "http://shop.example"


def events_as_clicks(ev: DataFrame) -> DataFrame:
    """Shape the generic events table into click messages with planted defects.

    Thirty days of events are squeezed into two hours starting 2024-01-31
    23:00 so windows cross a month boundary.  Defects by event_id mod 100:
    7 no user_id, 17 empty user_id, 27 no page_url, 37 empty page_url,
    47 unreadable timestamp, 57 truncated payload.
    """
    eid, uid = F.col("event_id"), F.col("user_id")
    rem = F.pmod(eid, F.lit(100))
    k = F.get_json_object("props", "$.k").cast("long")
    page = F.concat(F.lit(SIMULATED_HOST), weighted_assign(k, SIMULATED_PAGES))
    origin = F.unix_micros(F.lit("2024-01-01 00:00:00").cast("timestamp"))
    start = F.unix_micros(F.lit("2024-01-31 23:00:00").cast("timestamp"))
    squeezed = F.timestamp_micros(start + F.floor((F.unix_micros(F.col("ts").cast("timestamp")) - origin) / F.lit(360)))
    fields = {
        "event_id": eid.cast("string"),
        "user_id": F.when(rem == 7, F.lit(None)).when(rem == 17, F.lit("")).otherwise(uid.cast("string")),
        "page_url": F.when(rem == 27, F.lit(None)).when(rem == 37, F.lit("")).otherwise(page),
        "ip_address": F.concat_ws(".", F.lit("10"), F.lit("0"), F.floor(uid / 256).cast("string"),
                                  F.pmod(uid, F.lit(256)).cast("string")),
        "user_agent": F.concat(F.lit("agent/"), F.pmod(uid, F.lit(5)).cast("string")),
        "timestamp": F.when(rem == 47, F.lit("not-a-time")).otherwise(P.iso_text(squeezed)),
    }
    value = F.when(rem == 57, F.lit('{"event_id":')).otherwise(wire_event(fields, write_nulls=False))
    return ev.select("event_id", value.alias("value"))


def shape_events_as_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Replayable click traffic from the shared events table."""
    use_utc(spark)
    return events_as_clicks(events(spark, root))


def compact_log(log: DataFrame) -> DataFrame:
    """Latest running total per (query_name, window_start, page_url), log columns kept."""
    return latest_per_query(log).select(
        "query_name", "window_start", "window_end", "page_url", "click_count", "month", "batch_id"
    )


def compact_window_counts_log(spark: SparkSession, root: str, out: str | None = None,
                              table: str | None = None) -> DataFrame:
    """Rewrite the serving log keeping only each key's latest total, month by month.

    Each run writes a new version below ``out`` and then points the months of
    ``table`` (a new one by default) at it, one catalog change per month.
    Readers of the table find the old month or the new one, never none.
    Older versions stay for those still reading them.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "compact_window_counts_log")
    version = uuid.uuid4().hex
    table = table or f"window_counts_{version}"
    compacted = compact_log(window_counts_log(spark, root))
    sinks.write_partitioned(compacted, f"{out}/{version}", ["month"], SERVING_SORT)
    stored = spark.read.schema(compacted.schema).parquet(f"{out}/{version}")
    columns = ", ".join(f"{name} {kind}" for name, kind in compacted.dtypes)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{out}'")
    for (month,) in stored.select("month").distinct().collect():
        place = f"LOCATION '{out}/{version}/month={month}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (month={month}) {place}")
        spark.sql(f"ALTER TABLE {table} PARTITION (month={month}) SET {place}")
    return spark.table(table).select(
        "query_name", "window_start", "window_end", "page_url", "click_count", "month", "batch_id"
    )


def months_between(start, end) -> list[int]:
    """yyyymm values of every month overlapping ``[start, end)``."""
    import datetime as dt

    def parse(x):
        return x if isinstance(x, dt.datetime) else dt.datetime.fromisoformat(str(x))

    s, e = parse(start), parse(end)
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        if dt.datetime(y, m, 1) < e or (y, m) == (s.year, s.month):
            out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def range_read(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Rows of a month-partitioned serving table with ``start <= window_start < end``.

    The month filter prunes partitions (or, in an unpartitioned file, row
    groups by their statistics) before the exact time filter applies.
    """
    t = spark.read.parquet(path)
    return t.where(F.col("month").isin(months_between(start, end))).where(
        (F.col("window_start") >= F.lit(str(start)).cast("timestamp"))
        & (F.col("window_start") < F.lit(str(end)).cast("timestamp"))
    )


def serving_range_read(spark: SparkSession, root: str, start="2026-03-31 22:00:00",
                       end="2026-04-01 02:00:00") -> DataFrame:
    """The serving log's rows for a time range, as stored."""
    use_utc(spark)
    from clickpulse.sources.tables import table_path

    return range_read(spark, table_path(root, "window_counts_log"), start, end).select(
        "window_start", "window_end", "page_url", "click_count", "month", "batch_id", "query_name"
    )


def _log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The serving log as a stream of its files."""
    from clickpulse.sources.streams import folder_table_stream
    from clickpulse.sources.tables import table_path

    use_utc(spark)
    schema = window_counts_log(spark, root).schema
    return folder_table_stream(spark, table_path(root, "window_counts_log"), schema, max_files_per_trigger=1)


def stream_hourly_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Follow the serving log with hourly page totals; returns them after its last batch."""
    from clickpulse.streaming import hourly
    from clickpulse.streaming.jobs import run_to_end

    out = out or scratch_path(spark, "stream_hourly_totals")
    run_to_end(hourly.follow_hourly_totals(_log_stream(spark, root), f"{out}/changes", f"{out}/checkpoint"))
    return hourly.hourly_totals(spark, f"{out}/changes")


def upsert_window_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the serving log and merge it into a keyed table; returns the table read back."""
    from clickpulse.streaming.jobs import run_to_end
    from clickpulse.streaming.jobs import upsert_window_counts as upsert_job

    out = out or scratch_path(spark, "upsert_window_counts")
    run_to_end(upsert_job(_log_stream(spark, root), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        "query_name", "window_start", "window_end", "page_url", "click_count", "batch_id"
    )
