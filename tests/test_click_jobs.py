"""Jobs over a small made-up topic, compared with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.sessions import with_latest
from clickpulse.plans import bots, engagement, lateness, quality, storage
from clickpulse.sources.streams import MESSAGE_SCHEMA

HOST = "http://shop.example"

# (visitor, time on 2026-03-31, page, address): all of this traffic is made up.
CLICKS = [
    ("ann", "12:00:00", "/cart?utm_source=ads&utm_source=mail", "10.0.0.1"),
    ("ann", "12:01:00", "/checkout", "10.0.0.1"),
    ("ann", "12:02:00", "/checkout/payment", "10.0.0.1"),
    ("ann", "12:03:00", "/checkout/payment", "10.0.0.1"),
    ("ann", "12:04:00", "/checkout/confirmation", "10.0.0.1"),
    ("ann", "14:00:00", "/", "10.0.0.1"),
    ("bob", "12:00:00", "/item/1", "10.0.0.2"),
    ("bob", "12:00:10", "/item/1/", "10.0.0.2"),
    ("bob", "12:00:20", "/ITEM/1?utm_source=#utm_source=x", "10.0.0.2"),
    ("bob", "12:20:00", "/cart", "10.0.0.2"),
    ("eve", "12:00:00", "/checkout/payment", "10.0.0.3"),
    ("eve", "12:10:00", "/checkout/payment?utm_source=mail", "10.0.0.3"),
] + [("bot", f"13:00:{i:02d}", f"/item/{i}", "10.0.0.9") for i in range(20)]


def _payload(n, user, time, page, ip, **other):
    return {"event_id": f"e{n}", "user_id": user, "page_url": HOST + page, "ip_address": ip, "user_agent": "Made/1.0",
            "timestamp": f"2026-03-31T{time}"} | other


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder with the topic and two reviews."""
    root = str(tmp_path_factory.mktemp("shop"))
    payloads = [_payload(n, *click) for n, click in enumerate(CLICKS)]
    payloads.append(payloads[6])  # a resend of bob's first click
    wrong_case = _payload(90, None, "12:00:30", "/cart", None)
    wrong_case["USER_ID"] = "cat"
    del wrong_case["user_id"]
    payloads += [
        wrong_case,
        _payload(91, "cat", "", "/cart", None, timestamp=1774958410),  # 2026-03-31 12:00:10
        _payload(92, None, "12:00:40", "/cart", None, USER_ID="cat"),  # the exact key is there, so it stays null
        _payload(93, "", "12:00:50", "/cart", None),
    ]
    stored = dt.datetime(2026, 3, 31, 15)
    rows = [(i, "t", 0, i, None, json.dumps(p).encode(), stored) for i, p in enumerate(payloads)]
    rows.append((len(rows), "t", 0, len(rows), None, b"not json", stored))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/click_messages.parquet")
    reviews = [(1, "bob", stored, "bot"), (2, "bob", stored, "human"), (3, "eve", stored, "unsure")]
    spark.createDataFrame(reviews, "review_id bigint, user_id string, reviewed_at timestamp, verdict string").write.parquet(
        f"{root}/reviewed_users.parquet")
    return root


def _at(time):
    return dt.datetime.fromisoformat(f"2026-03-31T{time}")


def _rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_sessions(spark, shop):
    got = _rows(engagement.user_sessions(spark, shop), "user_id", "session_start", "session_end", "clicks", "pages")
    assert got == [
        ("ann", _at("12:00:00"), _at("12:04:00"), 5, 4), ("ann", _at("14:00:00"), _at("14:00:00"), 1, 1),
        ("bob", _at("12:00:00"), _at("12:20:00"), 5, 4), ("bot", _at("13:00:00"), _at("13:00:19"), 20, 20),
        ("eve", _at("12:00:00"), _at("12:10:00"), 2, 2),
    ]
    day = engagement.session_stats_per_day(spark, shop).first()
    assert (day.sessions, day.users, day.single_click, day.max_duration_s) == (5, 4, 1, 1200.0)


def test_clicks_are_parsed_once_for_sessions(spark, shop):
    df = engagement.user_sessions(spark, shop)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("from_json") == 1
    assert "ReusedExchange" in final


def test_funnel_and_carts(spark, shop):
    assert _rows(engagement.checkout_funnel(spark, shop), "step", "sessions") == [(1, 2), (2, 1), (3, 1), (4, 1)]
    assert _rows(engagement.abandoned_carts(spark, shop), "user_id", "cart_clicks") == [("bob", 1)]
    landing = {r.landing_page: (r.sessions, r.converted) for r in engagement.conversion_by_landing_page(spark, shop).collect()}
    assert landing[f"{HOST}/cart?utm_source=ads&utm_source=mail"] == (1, 1)
    assert landing[f"{HOST}/"] == (1, 0)


def test_flows_between_pages(spark, shop):
    moves = {(r.from_page, r.to_page): (r.transitions, r.users) for r in engagement.page_transitions(spark, shop).collect()}
    assert moves[f"{HOST}/checkout/payment", f"{HOST}/checkout/payment"] == (1, 1)
    assert sum(n for n, _ in moves.values()) == 4 + 4 + 19 + 1
    dwell = {r.page_url: (r.views, r.avg_dwell_s) for r in engagement.page_dwell_time(spark, shop).collect()}
    assert dwell[f"{HOST}/checkout/payment"] == (3, (60 + 60 + 600) / 3)
    ends = {r.page_url: (r.entries, r.exits, r.bounces) for r in engagement.entry_exit_pages(spark, shop).collect()}
    assert ends[f"{HOST}/"] == (1, 1, 1)
    assert ends[f"{HOST}/cart"] == (0, 1, 0)
    assert engagement.top_page_paths(spark, shop, k=3).count() == 3


def test_problem_sessions(spark, shop):
    assert _rows(engagement.problem_sessions(spark, shop)) == [
        ("bob", _at("12:00:00"), 4, 3, 0), ("eve", _at("12:00:00"), 2, 2, 2),
    ]


def test_campaign_orders(spark, shop):
    assert _rows(engagement.campaign_orders(spark, shop)) == [("ads", 1, 1, 1), ("mail", 1, 1, 0)]


def test_latest_value_is_carried_over_chunks(spark):
    rows = [(i, "u", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=7 * i), f"v{i}" if i % 5 == 2 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "msg_id bigint, user_id string, event_time timestamp, v string")
    want = {i: f"v{(i - 2) // 5 * 5 + 2}" if i >= 2 else None for i in range(30)}
    for grain in (60, 600, 10**6):
        got = with_latest(df, {"last": F.col("v")}, grain_seconds=grain).collect()
        assert {r.msg_id: r["last"] for r in got} == want


def test_bots(spark, shop):
    assert _rows(bots.bot_suspects_by_user(spark, shop), "user_id", "max_per_minute", "reason") == [("bot", 20, "rate")]
    assert _rows(bots.bot_suspects_by_ip(spark, shop, threshold=20), "ip_address", "clicks", "users", "pages") == [
        ("10.0.0.9", 20, 1, 20)]
    assert _rows(bots.bot_rule_agreement(spark, shop)) == [("human", False, 1)]
    profiles = {r.user_id: r for r in bots.user_click_profiles(spark, shop).collect()}
    assert (profiles["bot"].clicks, profiles["bot"].active_minutes, profiles["bot"].item_share) == (20, 1, 1.0)
    assert (profiles["ann"].cart_clicks, profiles["ann"].active_minutes) == (1, 6)


def test_people_are_told_apart_from_bots(spark, shop):
    got = {r.page: (r.human_clicks, r.bot_clicks, r.human_visitors) for r in bots.human_page_traffic(spark, shop).collect()}
    assert got["/item/1"] == (3, 1, 1)
    assert got["/"] == (1, 0, 1)
    assert got["/item/7"] == (0, 1, 0)
    assert sum(h + b for h, b, _ in got.values()) == len(CLICKS)


def test_topic_quality(spark, shop):
    hour = quality.validation_stats_per_hour(spark, shop).first().asDict()
    assert 38 in hour.values()
    assert _rows(quality.duplicate_event_ids(spark, shop), "event_id") == [("e6",)]
    assert quality.unknown_payload_keys(spark, shop).count() == 1


def test_landing_splits_the_topic(spark, shop, scratch):
    clicks = storage.land_click_events(spark, shop, f"{scratch}/landed")
    rejected = spark.read.parquet(f"{scratch}/landed").where("is_valid = 'false'")
    assert clicks.count() == 34
    assert _rows(rejected, "reasons") == [("user_id",), ("user_id",), ("user_id",), ("user_id,page_url",)]
    assert rejected.where("raw = 'not json'").count() == 1
    again = storage.land_click_events(spark, shop, f"{scratch}/landed")
    assert again.count() == 34


def test_lost_clicks_are_recovered_once(spark, shop, scratch):
    for _ in range(2):
        got = storage.recover_lost_clicks(spark, shop, scratch + "/recovered")
        assert _rows(got) == [(_at("12:00:00"), f"{HOST}/cart", 0, 2, 2)]
    assert spark.read.parquet(f"{scratch}/recovered/serving").agg(F.sum("click_count")).first()[0] == 35
    lost = spark.read.parquet(f"{scratch}/recovered/messages").where("outcome = 'lost'")
    assert lost.count() == 3


def test_reconciled_windows_miss_the_late_clicks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    late = lateness.late_clicks(spark, root, batch_size=2000).count()
    gaps = lateness.stream_batch_reconcile(spark, root, batch_size=2000)
    assert late > 0
    assert gaps.agg(F.sum("missing")).first()[0] == late


def test_compaction_switches_the_months_of_a_named_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = storage.compact_window_counts_log(spark, root, f"{scratch}/out", "compacted_counts").collect()
    again = storage.compact_window_counts_log(spark, root, f"{scratch}/out", "compacted_counts").collect()
    assert sorted(again) == sorted(first) and first
    files = {r.f.rsplit("/", 3)[1] for r in spark.table("compacted_counts").select(F.input_file_name().alias("f")).collect()}
    assert len(files) == 1
