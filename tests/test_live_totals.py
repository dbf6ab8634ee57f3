"""Totals and summaries that grow with their input: hourly totals, visitors of a range, slow declines, trends."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import series
from clickpulse.plans import serving, storage, visitors
from clickpulse.sources.streams import folder_messages, folder_table_stream
from clickpulse.streaming import hourly, jobs
from tests.topics import START, message, stage_batch

LOG = "query_name string, window_start timestamp, window_end timestamp, page_url string, click_count bigint, batch_id bigint, month int"
MINUTE = dt.timedelta(minutes=1)


def log_row(query, minute, page, count, batch):
    start = START + minute * MINUTE
    return (query, start, start + MINUTE, page, count, batch, start.year * 100 + start.month)


def test_hourly_totals_take_rows_in_any_order_and_go_on_after_a_stop(spark, scratch):
    rng = random.Random(3)
    rows = [log_row(f"q{rng.randrange(2)}", rng.randrange(150), f"p{rng.randrange(4)}", 0, b) for b in range(400)]
    rows = [(*r[:4], rng.randrange(1, 50), *r[5:]) for r in rows]  # totals may also fall
    newest = {(q, w, p): n for q, w, _, p, n, _, _ in rows}
    want = {}
    for (_, w, p), n in newest.items():
        key = (w.replace(minute=0), p)
        want[key] = want.get(key, 0) + n
    given = rows + rows[:80]
    rng.shuffle(given)
    for cut in (0, 160, 320):
        spark.createDataFrame(given[cut : cut + 160], LOG).repartition(3).write.mode("append").parquet(f"{scratch}/log")
        stream = folder_table_stream(spark, f"{scratch}/log", spark.read.parquet(f"{scratch}/log").schema, 2)
        jobs.run_to_end(hourly.follow_hourly_totals(stream, f"{scratch}/changes", f"{scratch}/ck"))
    found = {(r.hour_start, r.page_url): r.clicks for r in hourly.hourly_totals(spark, f"{scratch}/changes").collect()}
    assert found == want


def test_a_batch_of_changes_written_twice_counts_once(spark, scratch):
    write = hourly.change_writer(f"{scratch}/changes")
    batch = spark.createDataFrame([(START, "a", 3), (START, "a", -1), (START, "b", 0)], "hour_start timestamp, page_url string, change bigint")
    assert hourly.hourly_totals(spark, f"{scratch}/changes").count() == 0
    for _ in range(2):
        write(batch, 0)
    assert {(r.page_url, r.clicks) for r in hourly.hourly_totals(spark, f"{scratch}/changes").collect()} == {("a", 2), ("b", 0)}


@pytest.mark.parametrize("partitioned", [False, True])
def test_upserts_read_their_own_table_only(spark, scratch, partitioned):
    log = spark.createDataFrame([log_row("q", 0, "a", 3, 1), log_row("q", 0, "a", 5, 2), log_row("q", 60 * 24, "a", 1, 2)], LOG)
    writer = log.write.partitionBy("month") if partitioned else log.write
    writer.parquet(f"{scratch}/window_counts_log.parquet")
    log.withColumn("click_count", F.lit(99).cast("bigint")).withColumn("batch_id", F.lit(9).cast("bigint")).write.parquet(
        f"{scratch}/window_counts_log.parquet_old"
    )
    found = {(r.window_start, r.click_count, r.batch_id) for r in storage.upsert_window_counts(spark, scratch).collect()}
    assert found == {(START, 5, 2), (START + dt.timedelta(days=1), 1, 2)}


def test_visitors_of_a_range_come_from_summaries_added_bit_by_bit(spark, scratch):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        page = rng.choice(["/", "/", "/cart", "/item/1"])
        time = START + dt.timedelta(seconds=rng.randrange(3600))
        rows.append(message(i, f"u{rng.randrange(3000)}", page, time, START))
    for n, part in enumerate((rows[:2000], rows[2000:5000], rows[5000:] + rows[:500])):
        stage_batch(spark, f"{scratch}/topic", n, part)
        jobs.run_to_end(visitors.follow_visitors(folder_messages(spark, f"{scratch}/topic"), f"{scratch}/summaries", f"{scratch}/ck"))
    once = spark.createDataFrame(rows[::-1], spark.read.parquet(f"{scratch}/topic/b000").schema)
    visitors.add_visitor_summaries(once, f"{scratch}/whole", "all")
    visitors.add_visitor_summaries(once, f"{scratch}/whole", "all")
    start, end = START + 10 * MINUTE, START + 40 * MINUTE
    found = {r.page_url: r for r in visitors.visitors_between(spark, f"{scratch}/summaries", start, end).collect()}
    whole = {r.page_url: r for r in visitors.visitors_between(spark, f"{scratch}/whole", start, end).collect()}
    clicks = spark.read.parquet(f"{scratch}/whole").where((F.col("window_start") >= start) & (F.col("window_start") < end))
    assert {p: r.clicks for p, r in whole.items()} == {r[0]: r[1] for r in clicks.groupBy("page_url").agg(F.sum("clicks")).collect()}
    import json

    for page in ("/", "/cart", "/item/1"):
        known = [json.loads(r[5]) for r in rows]
        exact = {k["user_id"] for k in known if k["page_url"] == page and start.isoformat() <= k["timestamp"] < end.isoformat()}
        assert abs(found[page].visitors - len(exact)) <= 0.05 * len(exact)
        assert found[page].visitors == pytest.approx(whole[page].visitors, rel=1e-9)


def test_a_slow_decline_is_found_and_chunks_change_nothing(spark, scratch):
    # A made-up page that falls from 40 clicks a minute to 20 within 20 minutes, never by half at once.
    counts = [40] * 100 + [40 - i for i in range(20)] + [20] * 30
    rows = [log_row("q", m, "cart", n, 1) for m, n in enumerate(counts)] + [log_row("q", 5, "quiet", 2, 1)]
    spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/window_counts_log.parquet")
    pages = spark.createDataFrame([("cart", True), ("cart", True), ("quiet", True), ("other", False)], "page_url string, is_critical boolean")
    pages.write.parquet(f"{scratch}/page_catalog.parquet")
    assert serving.page_click_drops(spark, scratch, pages=["cart"]).count() == 0
    found = {(r.page_url, r.window_start): r for r in serving.page_slow_declines(spark, scratch).collect()}
    assert len(found) == 2 * (150 - 64 - 1)
    missing, alarms = 0.0, []
    for m in range(64, 149):
        expected = sum(counts[m - 64 : m]) / 64
        missing = max(0.0, missing + 0.75 * expected - counts[m])
        row = found["cart", START + m * MINUTE]
        assert (row.click_count, row.expected, row.missing) == (counts[m], expected, missing)
        assert row.alarm == (missing >= 25 and missing >= 5 * expected)
        alarms.append(row.alarm)
    assert any(alarms) and not any(alarms[:45])
    log = spark.read.parquet(f"{scratch}/window_counts_log.parquet")
    lo, hi = series.span(log)

    def rows_of(chunk):
        return sorted(map(tuple, series.shortfall(log, log.select("page_url"), lo, hi, 64, 0.75, chunk).collect()))

    assert rows_of(7) == rows_of(1440) == rows_of(1)


def test_a_log_too_short_for_slow_declines_gives_no_rows(spark, scratch):
    spark.createDataFrame([log_row("q", m, "cart", 9, 1) for m in range(60)], LOG).write.parquet(f"{scratch}/window_counts_log.parquet")
    spark.createDataFrame([("cart", True)], "page_url string, is_critical boolean").write.parquet(f"{scratch}/page_catalog.parquet")
    assert serving.page_slow_declines(spark, scratch).count() == 0


def test_interest_halves_with_each_half_life(spark, scratch):
    rows = [log_row("q", 0, "a", 7, 1), log_row("q", 0, "a", 8, 2), log_row("r", 30, "a", 4, 1), log_row("q", 60, "b", 3, 1)]
    spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/window_counts_log.parquet")

    def scores(**when):
        return {r.page_url: r.score for r in serving.trending_pages(spark, scratch, **when).collect()}

    now, later = scores(), scores(as_of=START + 120 * MINUTE)
    assert now == pytest.approx({"a": 4 + 4 * 0.5**0.5, "b": 3})
    assert later == pytest.approx({page: score / 2 for page, score in now.items()})
    assert scores(as_of=START) == {"a": 8}
