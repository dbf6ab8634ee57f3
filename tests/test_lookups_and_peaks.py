"""The click store, the hourly peak of open spans, and the audit of the running count."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickpulse.operators.overlap import peak_per_hour
from clickpulse.plans import engagement, lookup
from clickpulse.sources.streams import MESSAGE_SCHEMA, folder_messages
from clickpulse.streaming import audit, jobs
from tests.topics import START, counted_clicks, message, stage_batch

HOUR = dt.timedelta(hours=1)


def plain_peaks(spans):
    hours = {}
    for first, last in spans:
        hour = first.replace(minute=0, second=0, microsecond=0)
        while hour <= last:
            hours.setdefault(hour, set()).add(max(hour, first))
            hour += HOUR
    found = set()
    for hour, moments in hours.items():
        counts = {at: sum(a <= at <= b for a, b in spans) for at in moments}
        peak = max(counts.values())
        found.add((hour, peak, min(at for at, n in counts.items() if n == peak)))
    return found


def test_peaks_equal_counting_at_every_moment(spark):
    rng = random.Random(4)
    spans = []
    for _ in range(400):
        first = START + dt.timedelta(seconds=rng.randrange(5 * 3600))
        spans.append((first, first + dt.timedelta(seconds=rng.choice([0, 1, 60, 900, 7200, 12_000]))))
    spans += [(START, START), (START - HOUR, START), (START + 9 * HOUR, START + 12 * HOUR), *spans[:5]]
    table = spark.createDataFrame(spans, "a timestamp, b timestamp")
    assert {tuple(r) for r in peak_per_hour(table, "a", "b").collect()} == plain_peaks(spans)
    assert peak_per_hour(table.limit(0), "a", "b").count() == 0


def test_visitors_online_are_those_between_their_first_and_last_click(spark, scratch):
    clicks = [("u", 0), ("u", 1500), ("u", 3000), ("u", 3000), ("v", 2000), ("v", 9000), ("w", 3000)]
    rows = [message(i, u, "/", START + dt.timedelta(seconds=s), START) for i, (u, s) in enumerate(clicks)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/click_messages.parquet")
    found = {tuple(r) for r in engagement.peak_visitors_online(spark, scratch).collect()}
    assert found == {(START, 2, START + dt.timedelta(seconds=2000)), (START + 2 * HOUR, 1, START + dt.timedelta(seconds=9000))}


def test_lookups_find_all_clicks_and_skip_most_files(spark, scratch):
    rng = random.Random(6)
    pages = ["/", "/", "/", "/cart", *[f"/item/{i}" for i in range(60)]]
    rows = [
        message(i, f"u{i % 9}", rng.choice(pages), START + dt.timedelta(minutes=rng.randrange(4000)), START, ip_address="10.0.0.1")
        for i in range(5000)
    ]
    rows += [message(9000, "late", "/cart", START + dt.timedelta(days=3650), START), message(9001, "", "/cart", START, START)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    lookup.store_clicks(messages, scratch)
    clicks = lookup.find_clicks(spark, scratch)
    assert clicks.count() == 5001
    start, end = START + dt.timedelta(days=1), START + dt.timedelta(days=2)
    shares = {}
    for page, since, until in (("/cart", start, end), ("/", start, end), ("/item/7", None, None), (None, start, end), ("/none", start, end)):
        want = clicks.where((F.col("page_url") == page) if page else F.lit(True))
        if since:
            want = want.where((F.col("event_time") >= since) & (F.col("event_time") < until))
        found = lookup.find_clicks(spark, scratch, page, since, until)
        assert sorted(r.msg_id for r in found.collect()) == sorted(r.msg_id for r in want.collect())
        needed, files = lookup.matching_files(spark, scratch, page, since, until).agg(F.count_if("needed"), F.count("*")).first()
        assert files >= 60
        shares[page, bool(since)] = needed / files
    # A day is over a third of the time.
    assert shares["/cart", True] < 0.2 and shares["/", True] < 0.4 and shares["/item/7", False] < 0.3 and shares[None, True] < 0.7, shares
    lookup.store_clicks(messages.limit(0), f"{scratch}/none")
    assert lookup.find_clicks(spark, f"{scratch}/none", "/cart").count() == 0


def test_lost_writes_show_in_the_saved_state(spark, scratch):
    rng = random.Random(8)
    batches = []
    for n in range(4):
        times = [START + dt.timedelta(minutes=3 * n, seconds=rng.randrange(170)) for _ in range(60)]
        batches.append([message(100 * n + i, "u", rng.choice("abc"), t, t) for i, t in enumerate(times)])
    for n, batch in enumerate([*batches, []]):
        stage_batch(spark, f"{scratch}/topic", n, batch)
    source = folder_messages(spark, f"{scratch}/topic")
    jobs.run_to_end(jobs.serve_window_counts(source, "audited_clicks", f"{scratch}/table", f"{scratch}/ck", show_rows=0))
    assert audit.count_differences(spark, f"{scratch}/ck", spark.table("audited_clicks")).count() == 0
    taken, end = counted_clicks(batches, late=lambda time, threshold: time.replace(second=0) + dt.timedelta(minutes=1) <= threshold)
    want = {}
    for n, _, _, page, time in taken:
        window = time.replace(second=0)
        if window + dt.timedelta(minutes=1) > end:
            saved, served = want.get((window, page), (0, 0))
            want[window, page] = (saved + 1, served + (n < 3))
    without_last = spark.table("audited_clicks_changes").where("batch_id <> 3").groupBy("window_start", "page_url").agg(
        F.max_by("click_count", "batch_id").alias("click_count")
    )
    found = {(r[0], r[1]): (r[2], r[3]) for r in audit.count_differences(spark, f"{scratch}/ck", without_last).collect()}
    assert found and found == {key: counts for key, counts in want.items() if counts[0] != counts[1]}
