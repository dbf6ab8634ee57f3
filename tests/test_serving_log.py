"""Dashboard and streaming jobs on small made-up logs and topics."""

import datetime as dt
import json
import os
import statistics
import time

import pytest

from clickpulse.functions.parsing import parse_event_time
from clickpulse.plans import quality, serving, storage
from clickpulse.sources.streams import MESSAGE_SCHEMA, folder_messages
from clickpulse.streaming import jobs

T0 = dt.datetime(2026, 3, 31, 12)
LOG = "window_start timestamp, window_end timestamp, page_url string, click_count bigint, month int, batch_id bigint, query_name string"


def log_row(minute, page, clicks, batch=0, query="q"):
    start = T0 + dt.timedelta(minutes=minute)
    return (start, start + dt.timedelta(minutes=1), page, clicks, 202603, batch, query)


def save_log(spark, folder, rows, files=1):
    spark.createDataFrame(rows, LOG).repartition(files).write.parquet(f"{folder}/window_counts_log.parquet")


def test_drops_and_spikes_count_absent_minutes_as_zero(spark, scratch):
    save_log(spark, scratch, [log_row(0, "a", 10), log_row(1, "a", 5), log_row(3, "a", 20), log_row(3, "b", 4), log_row(5, "b", 1)])
    found = {(r.window_start.minute, r.page_url, r.click_count, r.prev_count) for r in serving.page_click_drops(spark, scratch, min_prev=4).collect()}
    assert found == {(1, "a", 5, 10), (2, "a", 0, 5), (4, "a", 0, 20), (4, "b", 0, 4)}
    assert serving.page_traffic_spikes(spark, scratch, min_prev=4).count() == 0


def test_newest_minute_takes_latest_totals_of_all_queries(spark, scratch):
    save_log(spark, scratch, [log_row(0, "a", 9), log_row(2, "a", 3, 1), log_row(2, "a", 5, 2), log_row(2, "a", 1, 1, "r"), log_row(2, "b", 2)])
    assert {(r.page_url, r.click_count) for r in serving.last_minute_clicks(spark, scratch).collect()} == {("a", 6), ("b", 2)}
    early = serving.last_minute_clicks(spark, scratch, as_of=T0 + dt.timedelta(minutes=1))
    assert {(r.page_url, r.click_count) for r in early.collect()} == {("a", 9)}


def test_anomalies_equal_a_plain_series(spark, scratch):
    series = [10, 11, 9, 10, 40, 10, 9, 11, 10, 0, 10, 0, 0, 0, 0, 0, 0, 9]
    save_log(spark, scratch, [log_row(m, "a", c) for m, c in enumerate(series) if c])
    want = set()
    for m in range(4, len(series)):
        past = series[m - 4 : m]
        mean, std = statistics.fmean(past), statistics.pstdev(past)
        if std and mean >= 5 and abs(series[m] - mean) / std >= 2:
            want.add((m, series[m]))
    found = serving.traffic_anomaly_scores(spark, scratch, history=4, z_min=2.0).collect()
    assert {(r.window_start.minute, r.click_count) for r in found} == want and {c > 0 for _, c in want} == {True, False}


def test_upsert_reads_a_folder_of_files_and_keeps_the_highest_batch(spark, scratch):
    rows = [log_row(m, p, 10 * b + m, b) for m in range(3) for p in "ab" for b in (2, 0, 1)]
    save_log(spark, scratch, rows + rows[:4], files=5)
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        got = storage.upsert_window_counts(spark, scratch, f"{scratch}/out").collect()
        assert sorted((r.window_start.minute, r.page_url, r.click_count, r.batch_id) for r in got) == sorted(
            (m, p, 20 + m, 2) for m in range(3) for p in "ab"
        )


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    for path in (f"{scratch}/none", f"file://{scratch}/none"):
        assert jobs.read_output(spark, path, "x int").count() == 0
    spark.range(3).selectExpr("cast(id as int) x").write.parquet(f"{scratch}/some")
    assert jobs.read_output(spark, f"file://{scratch}/some", "x int").count() == 3
    with pytest.raises(Exception, match="nosuchstore"):
        jobs.read_output(spark, "nosuchstore://x/y", "x int").count()


def test_event_time_must_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2026-03-31",), ("2026-03-31\n",), ("2026-03-31T10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time(df.t)).collect()] == [False, True, True]


def stage(spark, folder, batches, first=0):
    """One file for each batch of made-up clicks (seconds after noon, page), read in order."""
    for n, clicks in enumerate(batches, first):
        rows = []
        for i, (second, page) in enumerate(clicks):
            when = (T0 + dt.timedelta(seconds=second)).isoformat()
            payload = {"event_id": f"{n}-{i}", "user_id": "u", "page_url": page, "timestamp": when}
            stored = T0 + dt.timedelta(seconds=min(second, 900) + 1)
            rows.append((n * 1000 + i, "t", 0, n * 1000 + i, None, json.dumps(payload).encode(), stored))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{n}")
        for name in os.listdir(f"{folder}/b{n}"):
            os.utime(f"{folder}/b{n}/{name}", (time.time() - 100 + n,) * 2)


FAR = 10 * 365 * 86400
CLICKS = [
    [(s, "a") for s in range(10)] + [(60 + s, "a") for s in range(10)] + [(120, "a")],
    [(FAR, "a"), (121, "a")],
    [(122 + s, "a") for s in range(10)],
    [(400, "a")],
    [(700, "a")],
]


def test_drop_alerts_wait_for_closed_minutes(spark, scratch):
    stage(spark, f"{scratch}/topic", CLICKS)
    pages = spark.createDataFrame([("a",), ("a",)], "page_url string")
    for _ in range(2):
        jobs.run_to_end(jobs.critical_drop_alerts(
            folder_messages(spark, f"{scratch}/topic"), pages, f"{scratch}/closed", f"{scratch}/alerts", f"{scratch}/ck", min_prev=10
        ))
    found = jobs.read_output(spark, f"{scratch}/alerts", jobs.ALERT_SCHEMA).collect()
    assert [(r.window_start.minute, r.click_count, r.prev_count) for r in found] == [(3, 0, 12)]


def test_the_count_goes_on_after_a_restart_and_a_click_dated_ahead(spark, scratch):
    stage(spark, f"{scratch}/topic", CLICKS[:2])
    run = lambda: jobs.run_to_end(jobs.window_counts_to_parquet(
        folder_messages(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/ck", max_ahead="1 hour", show_rows=1
    ))
    run()
    stage(spark, f"{scratch}/topic", CLICKS[2:], first=2)
    run()
    rows = spark.read.parquet(f"{scratch}/counts")
    latest = {r.window_start.minute: r.n for r in rows.groupBy("window_start").agg({"click_count": "max"}).toDF("window_start", "n").collect()}
    assert latest == {0: 10, 1: 10, 2: 12, 6: 1, 11: 1}
    jobs.ensure_serving_table(spark, "clicks_by_name", f"{scratch}/counts")
    try:
        assert spark.table("clicks_by_name").count() == rows.count()
    finally:
        spark.sql("DROP TABLE clicks_by_name")


def test_throughput_of_a_minute(spark, scratch):
    stage(spark, f"{scratch}/t", [[(0, "a"), (1, "b"), (70, "")]])
    spark.read.parquet(f"{scratch}/t/b0").write.parquet(f"{scratch}/click_messages.parquet")
    found = {r.minute_start.minute: (r.messages, r.valid) for r in quality.throughput_per_minute(spark, scratch).collect()}
    assert found == {0: (2, 2), 1: (1, 0)}
