"""The streaming count, replayed one file per trigger, against the worked watermark trace."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.lateness import flag_late
from clickpulse.operators.clicks import timed_clicks
from clickpulse.sources.streams import MESSAGE_SCHEMA, folder_messages, kafka_messages
from clickpulse.streaming import compaction, jobs

# Five made-up batches of valid clicks on 2025-07-08 for pages a and b.
TRACE = [
    [("12:00:10", "a"), ("12:00:50", "a"), ("12:01:00", "a"), ("12:00:30", "b")],
    [("12:00:20", "a"), ("12:05:00", "b")],
    [("12:00:40", "a")],
    [("12:00:45", "a"), ("12:02:59", "b"), ("12:03:00", "b")],
    [("12:04:30", "a")],
]


def _stage(spark, folder, only=range(len(TRACE))):
    msg_id = 0
    base = time.time() - 100
    for n, batch in enumerate(TRACE):
        rows = []
        for t, page in batch:
            msg_id += 1
            payload = {"event_id": f"e{msg_id}", "user_id": "u", "page_url": page, "ip_address": None,
                       "user_agent": None, "timestamp": f"2025-07-08T{t}"}
            rows.append((msg_id, "t", 0, msg_id, None, json.dumps(payload).encode(), dt.datetime(2025, 7, 8, 13)))
        if n not in only:
            continue
        path = f"{folder}/b{n}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.utime(os.path.join(path, f), (base + n, base + n))


def _key(r):
    return (r.window_start.strftime("%H:%M"), r.page_url, r.click_count)


def _totals(spark, path):
    rows = spark.read.parquet(path).groupBy("window_start", "page_url").agg(F.sum("click_count").alias("n"))
    return {(r.window_start.strftime("%H:%M"), r.page_url): r.n for r in rows.collect()}


def test_late_and_counted_clicks_add_up_after_a_stop(spark, scratch):
    for part in ((0, 1, 2), (3, 4)):
        _stage(spark, f"{scratch}/topic", only=part)
        jobs.run_to_end(jobs.monitored_counts(
            folder_messages(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/stats", f"{scratch}/late", f"{scratch}/ck"
        ))
    assert spark.read.parquet(f"{scratch}/late").count() == 2
    assert sum(_totals(spark, f"{scratch}/counts").values()) == sum(map(len, TRACE)) - 2


def test_update_trace_and_late_side_output(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    _stage(spark, f"{scratch}/topic")
    q = jobs.window_counts_to_parquet(folder_messages(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/ck")
    jobs.run_to_end(q)
    m = jobs.monitored_counts(folder_messages(spark, f"{scratch}/topic"), f"{scratch}/added", f"{scratch}/stats",
                              f"{scratch}/late", f"{scratch}/ck2")
    jobs.run_to_end(m)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = spark.read.parquet(f"{scratch}/counts").collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(int(r.batch_id), set()).add(_key(r))
    assert by_batch[0] == {("12:00", "a", 2), ("12:00", "b", 1), ("12:01", "a", 1)}
    assert by_batch[1] == {("12:00", "a", 3), ("12:05", "b", 1)}
    assert by_batch[2] == {("12:00", "a", 4)}
    assert by_batch[3] == {("12:03", "b", 1)}
    assert by_batch[4] == {("12:04", "a", 1)}
    assert sum(r.click_count for r in rows) == 14
    late = {(int(r.batch_id), r.event_time.strftime("%H:%M:%S")) for r in spark.read.parquet(f"{scratch}/late").collect()}
    assert late == {(3, "12:00:45"), (3, "12:02:59")}
    stats = {int(r.batch_id): r for r in spark.read.parquet(f"{scratch}/stats").collect()}
    assert [stats[n].counted for n in range(5)] == [4, 2, 1, 1, 1]
    assert _totals(spark, f"{scratch}/added") == {
        ("12:00", "a"): 4, ("12:00", "b"): 1, ("12:01", "a"): 1, ("12:05", "b"): 1, ("12:03", "b"): 1, ("12:04", "a"): 1,
    }
    # The batch formulation of the same rule finds the same late clicks.
    numbered = spark.read.option("recursiveFileLookup", "true").schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
    sizes = [len(b) for b in TRACE]
    bounds = [sum(sizes[:i]) for i in range(len(sizes))]
    bid = F.lit(0)
    for i, b in enumerate(bounds):
        bid = F.when(F.col("msg_id") > b, F.lit(i)).otherwise(bid)
    numbered = numbered.withColumn("batch_id", bid.cast("long"))
    flagged = flag_late(timed_clicks(numbered, keep=("msg_id", "batch_id"))).where("is_late").collect()
    assert {(int(r.batch_id), r.event_time.strftime("%H:%M:%S")) for r in flagged} == late


def test_replaying_a_batch_changes_nothing(spark, scratch):
    _stage(spark, f"{scratch}/topic")
    writer = jobs.changelog_writer(f"{scratch}/counts")
    batch = jobs.watermarked_counts(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic/b0"))
    writer(batch, 0)
    first = sorted(map(tuple, spark.read.parquet(f"{scratch}/counts").collect()))
    writer(batch, 0)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/counts").collect())) == first


def test_totals_are_read_by_name_and_go_on_after_a_stop(spark, scratch):
    def serve():
        source = folder_messages(spark, f"{scratch}/topic")
        jobs.run_to_end(jobs.serve_window_counts(source, "served_clicks", f"{scratch}/table", f"{scratch}/ck", "10 minutes"))
        return {_key(r) for r in spark.table("served_clicks").collect()}

    _stage(spark, f"{scratch}/topic", only=(0, 1))
    assert serve() == {("12:00", "a", 3), ("12:00", "b", 1), ("12:01", "a", 1), ("12:05", "b", 1)}
    _stage(spark, f"{scratch}/topic", only=(2, 3, 4))
    done = {("12:00", "a", 4), ("12:00", "b", 1), ("12:01", "a", 1), ("12:05", "b", 1), ("12:03", "b", 1), ("12:04", "a", 1)}
    assert serve() == done
    assert serve() == done


# Made-up clicks (event id, visitor, seconds after noon, page, address), one list for each batch.
VISITS = [
    [("1", "u", 0, "a", "10.0.0.1"), ("1", "u", 0, "a", "10.0.0.1"), ("2", "v", 5, "a", "10.0.0.1"), (None, "u", 70, "b", "10.0.0.2")],
    [("2", "v", 5, "a", "10.0.0.1"), (None, "u", 70, "b", "10.0.0.2"), ("3", "w", 30, "a", None)],
    [("4", "z", 7200, "c", "10.0.0.3")],
]


def _stage_visits(spark, folder):
    for n, batch in enumerate(VISITS):
        rows = []
        for i, (event, user, second, page, ip) in enumerate(batch):
            when = dt.datetime(2025, 7, 8, 12) + dt.timedelta(seconds=second)
            payload = {"event_id": event, "user_id": user, "page_url": page, "ip_address": ip, "timestamp": when.isoformat()}
            rows.append((10 * n + i, "t", 0, 10 * n + i, None, json.dumps(payload).encode(), when))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{n}")
        for f in os.listdir(f"{folder}/b{n}"):
            os.utime(f"{folder}/b{n}/{f}", (time.time() - 100 + n,) * 2)


def _minutes(rows, *cols):
    return {(r.window_start.strftime("%H:%M"), *(r[c] for c in cols)) for r in rows}


def test_side_streams_on_a_small_topic(spark, scratch):
    _stage_visits(spark, f"{scratch}/topic")

    def run(job, name, **options):
        jobs.run_to_end(job(folder_messages(spark, f"{scratch}/topic"), f"{scratch}/{name}", f"{scratch}/{name}-ck", **options))
        return spark.read.parquet(f"{scratch}/{name}")

    final = run(jobs.append_window_counts, "final").collect()
    assert _minutes(final, "page_url", "click_count") == {("12:00", "a", 5), ("12:01", "b", 2)}

    alerts = run(jobs.ip_alerts, "alerts", threshold=4).collect()
    assert _minutes(alerts, "ip_address", "clicks", "batch_id") == {("12:00", "10.0.0.1", 4, 1)}

    users = run(jobs.approx_users_per_minute, "users").groupBy("window_start").agg(F.max("users").alias("users"), F.max("clicks").alias("clicks"))
    assert _minutes(users.collect(), "users", "clicks") == {("12:00", 3.0, 5), ("12:01", 1.0, 2), ("14:00", 1.0, 1)}

    once = run(jobs.dedup_counts, "once").groupBy("window_start", "page_url").agg(F.max("click_count").alias("n"))
    assert _minutes(once.collect(), "page_url", "n") == {("12:00", "a", 3), ("12:01", "b", 2), ("14:00", "c", 1)}

    sessions = {(r.user_id, r.clicks, r.entry_page, r.exit_page) for r in run(jobs.user_sessions_stream, "sessions").collect()}
    assert sessions == {("u", 4, "a", "b"), ("v", 2, "a", "a"), ("w", 1, "a", "a")}


def test_batches_are_folded_while_readers_and_the_job_go_on(spark, scratch):
    def serve():
        source = folder_messages(spark, f"{scratch}/topic")
        jobs.run_to_end(jobs.serve_window_counts(source, "folded_clicks", f"{scratch}/table", f"{scratch}/ck", "10 minutes", show_rows=0))

    def totals():
        return {_key(r) for r in spark.table("folded_clicks").collect()}

    _stage(spark, f"{scratch}/topic", only=(0, 1, 2, 3))
    serve()
    before, reader = totals(), spark.table("folded_clicks")
    assert compaction.compact_batches(spark, "folded_clicks", f"{scratch}/folded", least_batches=5) == {}
    assert compaction.compact_batches(spark, "folded_clicks", f"{scratch}/folded", least_batches=2) == {202507: 3}
    assert compaction.stored_batches(spark, "folded_clicks_changes") == {202507: [2, 3]}
    assert totals() == before == {_key(r) for r in reader.collect()}
    _stage(spark, f"{scratch}/topic", only=(4,))
    serve()
    assert totals() == before | {("12:04", "a", 1)}
    assert compaction.compact_batches(spark, "folded_clicks", f"{scratch}/folded", least_batches=2) == {202507: 2}
    assert compaction.stored_batches(spark, "folded_clicks_changes") == {202507: [3, 4]}
    assert totals() == before | {("12:04", "a", 1)}


def test_preview_prints_the_first_rows_in_order(spark, capsys):
    rows = spark.createDataFrame([(3, "c" * 30), (1, "b"), (2, "x"), (1, "a")], "n int, page string").repartition(4)
    jobs.preview(rows, 7, 3)
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "batch 7"
    assert [line.strip("|").replace(" ", "") for line in lines if line.startswith("|")] == ["n|page", "1|a", "1|b", "2|x"]


def test_kafka_reader_gets_its_options():
    class Reader:
        """Takes note of what it is given; no broker is asked."""

        def __init__(self):
            self.given = {}

        def format(self, name):
            self.given["format"] = name
            return self

        def options(self, **options):
            self.given |= options
            return self

        def load(self):
            raise ConnectionError

    class Session:
        readStream = Reader()

    with pytest.raises(ConnectionError):
        kafka_messages(Session(), "a:9092,b:9092", "clicks", max_offsets_per_trigger=500, min_partitions=64)
    assert Session.readStream.given == {
        "format": "kafka", "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "clicks", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500", "minPartitions": "64",
    }


def test_state_is_cut_for_a_batch_not_for_the_largest_table(spark, scratch):
    _stage(spark, f"{scratch}/topic", only=(0, 1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.run_to_end(jobs.window_counts_to_parquet(folder_messages(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [d for d in os.listdir(f"{scratch}/ck/state/0") if d.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_one_batch_is_read_from_its_own_folder(spark, scratch):
    rows = spark.createDataFrame([(1, 5), (2, 6)], "n bigint, batch_id bigint")
    jobs.write_batch_partitions(rows, f"{scratch}/table", ("batch_id",), ("n",))
    found = [jobs.read_batch(spark, f"{scratch}/table", "n bigint, batch_id bigint", b) for b in (6, 7)]
    assert [[tuple(r) for r in f.collect()] for f in found] == [[(2, 6)], []]
    assert len(found[0].inputFiles()) == 1


def test_merging_a_batch_leaves_the_other_hours_files(spark, scratch):
    log = "query_name string, window_start timestamp, window_end timestamp, page_url string, click_count bigint, month int, batch_id bigint"
    row = lambda hour, n, batch: ("q", dt.datetime(2025, 7, 8, hour), dt.datetime(2025, 7, 8, hour, 1), "a", n, 202507, batch)
    from clickpulse.session import checkpoint_root, ensure_checkpoint_dir

    ensure_checkpoint_dir(spark, checkpoint_root(spark))
    write = jobs.upsert_writer(f"{scratch}/table")
    write(spark.createDataFrame([row(10, 1, 0), row(11, 1, 0)], log), 0)
    files = set(spark.read.parquet(f"{scratch}/table").inputFiles())
    write(spark.createDataFrame([row(11, 4, 1)], log), 1)
    table = spark.read.parquet(f"{scratch}/table")
    assert len(files & set(table.inputFiles())) == 1
    assert sorted((r.window_start.hour, r.click_count) for r in table.collect()) == [(10, 1), (11, 4)]
