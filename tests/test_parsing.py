"""Payload decoding, parsing, validation and event-time rules."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.functions.utf8 import bad_byte_count
from clickpulse.operators.clicks import parsed_messages, quarantine

from .conftest import messages_df

# Made-up payloads covering every parsing rule.
PAYLOADS = [
    '{"event_id": "e1", "user_id": "u1", "page_url": "http://shop.example/cart", "timestamp": "2026-03-31T12:00:10.123456"}',
    '{"event_id": "e2", "user_id": "u2", "page_url": "http://shop.example/", "ip_address": "1.2',
    "plain text",
    "null",
    "[]",
    "",
    None,
    '{"user_id": "", "page_url": "p"}',
    '{"USER_ID": "u", "page_url": "p"}',
    '{"user_id": " ", "page_url": "p"}',
    '{"user_id": 42, "page_url": {"z": 1}}',
    '{"user_id": "u", "page_url": "p", "referrer": "x"}',
    '{"user_id": "u", "page_url": "p1", "page_url": "/deals"}',
    "{'user_id': 'u', 'page_url': 'p'}",
    '{"user_id": "u", "page_url": "p"} trailing',
    '{"user_id": null, "page_url": ""}',
    "{}",
]


def test_parse_rules(spark):
    rows = {r.msg_id: r for r in parsed_messages(messages_df(spark, PAYLOADS), keep=("msg_id",)).collect()}
    assert len(rows) == len(PAYLOADS)
    assert rows[1].user_id == "u1" and rows[1].is_valid and rows[1].event_time == dt.datetime(2026, 3, 31, 12, 0, 10, 123456)
    for i in (2, 3, 4, 5, 6, 7):
        assert rows[i].event_id is None and rows[i].user_id is None and not rows[i].is_valid
        assert not rows[i].is_object
    assert not rows[8].is_valid and rows[8].is_object
    assert rows[9].user_id is None and not rows[9].is_valid
    assert rows[10].is_valid and rows[10].user_id == " "
    assert rows[11].user_id == "42" and rows[11].page_url == '{"z":1}' and rows[11].is_valid
    assert rows[12].is_valid
    assert rows[13].page_url == "/deals"
    assert rows[14].is_valid and rows[15].is_valid
    assert not rows[16].is_valid
    assert rows[17].is_object and not rows[17].is_valid


def test_quarantine_partitions_input(spark):
    msgs = messages_df(spark, PAYLOADS)
    valid = {r.msg_id for r in parsed_messages(msgs).where("is_valid").collect()}
    rejected = {r.msg_id: r for r in quarantine(msgs).collect()}
    assert valid.isdisjoint(rejected) and valid | set(rejected) == set(range(1, len(PAYLOADS) + 1))
    assert rejected[8].reasons == "user_id"
    assert rejected[16].reasons == "user_id,page_url"
    assert rejected[7].raw is None and rejected[3].raw == "plain text"


TIMES = {
    "2025-07-08T12:00:00": dt.datetime(2025, 7, 8, 12),
    "2025-07-08T12:00:00.123456": dt.datetime(2025, 7, 8, 12, 0, 0, 123456),
    "2025-07-08T12:00:00Z": dt.datetime(2025, 7, 8, 12),
    "2025-07-08T12:00:00+00:00": dt.datetime(2025, 7, 8, 12),
    "2025-07-08T09:00:00-03:00": dt.datetime(2025, 7, 8, 12),
    "2025-07-08 12:00:00.5": dt.datetime(2025, 7, 8, 12, 0, 0, 500000),
    "2025-07-08": dt.datetime(2025, 7, 8),
    "junk": None,
    "": None,
    "1751976000": None,
    "2026": None,
    "12:00:00": None,
    "2026-02-30": None,
}


def test_event_time(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "t string")
    got = {r.t: r.ts for r in df.select("t", P.parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == TIMES


def test_timestamp_forms(spark):
    cases = [
        ('{"timestamp": 1775000000}', "number"),
        ('{"x": 1}', "missing"),
        ('{"timestamp": null}', "missing"),
        ('{"timestamp": ""}', "empty"),
        ('{"timestamp": "2026-03-31"}', "date"),
        ('{"timestamp": "2026-03-31 12:00:00"}', "iso_local"),
        ('{"timestamp": "2026-03-31T12:00:00.1Z"}', "iso_offset"),
        ('{"timestamp": "2026-03-31T12:00:00-03:00"}', "iso_offset"),
        ('{"timestamp": "1775000000"}', "other"),
        ('{"timestamp": "not a time"}', "other"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "s string")
    parsed = df.select(P.parse_payload(F.col("s"))["timestamp"].alias("t"), P.timestamp_as_number(F.col("s")).alias("n"))
    got = [r.f for r in parsed.select(P.timestamp_form(F.col("t"), F.col("n")).alias("f")).collect()]
    assert got == [f for _, f in cases]


UTF8_CASES = [
    b"plain ascii",
    "café 東京 \U0001f642".encode("utf-8"),
    b"Moz\xffilla",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"abc\xe2\x82",
    b"\xe2\x82\xe2\x82\xac",
    b"\x80\x80\x80",
    b"",
]


def test_bad_utf8_bytes_follow_maximal_subparts():
    assert [bad_byte_count(b) for b in UTF8_CASES] == [0, 0, 1, 2, 3, 4, 2, 2, 3, 0]


def test_jvm_validity_agrees_with_byte_count(spark):
    from clickpulse.functions.utf8 import bad_utf8_bytes, is_valid_utf8

    df = spark.createDataFrame([(i, b) for i, b in enumerate(UTF8_CASES)], "i int, b binary")
    rows = df.select("i", is_valid_utf8(F.col("b")).alias("ok"), bad_utf8_bytes(F.col("b")).alias("bad")).collect()
    for r in rows:
        assert r.ok == (bad_byte_count(UTF8_CASES[r.i]) == 0)
        assert r.bad == bad_byte_count(UTF8_CASES[r.i])
