"""Written tables: partitioning, timestamp encoding, pruning, round trips and idempotence."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from clickpulse.operators.clicks import parsed_messages
from clickpulse.plans import storage


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_range_read_prunes_months(spark, data_dir, scratch):
    out = f"{scratch}/serving"
    storage.backfill_window_counts(spark, f"{data_dir}/sf0.01", out)
    df = storage.range_read(spark, out, "2026-03-31 22:00:00", "2026-04-01 02:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    rows = df.collect()
    assert rows and all("2026-03-31 22:00:00" <= str(r.window_start) < "2026-04-01 02:00:00" for r in rows)
    assert storage.months_between("2026-03-31 22:00:00", "2026-04-01 02:00:00") == [202603, 202604]
    assert storage.months_between("2026-03-05", "2026-04-01 00:00:00") == [202603]


def test_published_messages_parse_back_to_same_fields(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    published = storage.publish_click_events(spark, root, out=f"{scratch}/pub")
    texts = [r.value for r in published.collect()]
    first = json.loads(texts[0])
    assert list(first) == ["event_id", "user_id", "page_url", "ip_address", "user_agent", "timestamp"]
    msgs = spark.createDataFrame([(i, t.encode("utf-8"), None) for i, t in enumerate(texts)],
                                 "msg_id bigint, value binary, broker_ts timestamp")
    again = parsed_messages(msgs, keep=("msg_id",))
    assert again.where(~F.col("is_valid")).count() == 0
    src = storage.canonical_messages(spark.read.parquet(f"{root}/click_messages.parquet"))
    assert sorted(texts) == sorted(r.value for r in src.collect())


def test_compaction_keeps_each_key_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = storage.compact_window_counts_log(spark, root, out=f"{scratch}/compact")
    log = spark.read.parquet(f"{root}/window_counts_log.parquet")
    keys = log.select("query_name", "window_start", "page_url").distinct().count()
    assert out.count() == keys == out.select("query_name", "window_start", "page_url").distinct().count()
    first = sorted(map(tuple, out.collect()))
    again = storage.compact_window_counts_log(spark, root, out=f"{scratch}/compact")
    assert sorted(map(tuple, again.collect())) == first


def test_shaped_events_reproduce_the_known_counts(spark, data_dir):
    shaped = storage.shape_events_as_clicks(spark, f"{data_dir}/sf0.001")
    msgs = shaped.select(F.col("event_id").alias("msg_id"), F.col("value").cast("binary").alias("value"),
                         F.lit(None).cast("timestamp").alias("broker_ts"))
    counts = storage.serving_counts(msgs)
    agg = counts.agg(F.count(F.lit(1)).alias("rows"), F.sum("click_count").alias("clicks"),
                     F.max("click_count").alias("top")).first()
    assert (agg["rows"], agg["clicks"], agg["top"]) == (609, 940, 8)
    by_month = {r.month: r["count"] for r in counts.groupBy("month").count().collect()}
    assert by_month == {202401: 298, 202402: 311}
