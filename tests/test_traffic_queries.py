"""Traffic, data-quality and lateness queries against plain loops over a small made-up topic."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from clickpulse.plans import engagement, lateness, quality
from clickpulse.sources.streams import MESSAGE_SCHEMA
from tests.topics import START, message

MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)
PAGES = ["http://shop.example/", "http://shop.example/", "http://shop.example/cart", " HTTPS://Shop.example/Cart/?a=1#b", "http://shop.example"]


class Click:
    def __init__(self, rng, n):
        self.id, self.broker = n, START + dt.timedelta(seconds=40 * n)
        self.user, self.page = f"u{rng.randrange(9)}", rng.choice(PAGES)
        self.ip = rng.choice(["10.0.0.1", "10.0.0.2", "10.0.1.3", "10.0.1.300", "010.0.0.1", None])
        self.agent = rng.choice(["Fox/1", "Fox/2", "Cat 3", "", None])
        late = rng.choice([0, 0.5, 30, 119, 121, 1000, -700, 2 * 86_400])
        self.time = (self.broker - dt.timedelta(seconds=late)).replace(microsecond=0)

    def row(self):
        return message(self.id, self.user, self.page, self.time, self.broker, ip_address=self.ip, user_agent=self.agent)


def hour(t):
    return t.replace(minute=0, second=0)


def minute(t):
    return t.replace(second=0)


@pytest.fixture(scope="module")
def clicks():
    rng = random.Random(11)
    return [Click(rng, n) for n in range(400)]


@pytest.fixture(scope="module")
def topic(spark, clicks, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run-topic"))
    odd = [b"\xff", b"", None, b"[]", b'{"timestamp": 12}', b'{"timestamp": "2026-03-31"}', '{"a": "é"}'.encode() + b"\xc3(\xed\xa0\x80"]
    rows = [c.row() for c in clicks] + [(1000 + i, "t", 0, 1000 + i, None, v, START) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/click_messages.parquet")
    pages = [(PAGES[2], "checkout")]
    spark.createDataFrame(pages, "page_url string, page_group string").write.parquet(f"{root}/page_catalog.parquet")
    return root


def rows(query, spark, root, **options):
    found = [tuple(r) for r in query(spark, root, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def summed(clicks, key, *values):
    """(key..., clicks, different non-null values...) per key."""
    groups = defaultdict(list)
    for c in clicks:
        for k in key(c):
            groups[k].append(c)
    return {(*k, len(g), *(len({v(c) for c in g} - {None}) for v in values)) for k, g in groups.items()}


def test_late_and_skewed_clicks(spark, topic, clicks):
    late = defaultdict(list)
    for c in clicks:
        late[hour(c.broker)].append((c.broker - c.time).total_seconds())
    want = {(h, len(d), sum(x > 120 for x in d), math.floor(max(d))) for h, d in late.items()}
    assert rows(lateness.late_arrivals_per_hour, spark, topic) == want
    skewed = {
        (c.id, c.time, c.broker, int((c.time - c.broker).total_seconds()), "ahead" if c.time > c.broker else "behind")
        for c in clicks if c.time > c.broker + 10 * MINUTE or c.time < c.broker - DAY
    }
    assert skewed and rows(lateness.clock_skew_events, spark, topic) == skewed
    want = set()
    for d in (1, 2, 5, 10, 30):
        latest, n = None, 0
        for c in clicks:
            n += latest is not None and minute(c.time) + MINUTE <= latest - d * MINUTE
            latest = max(c.time, latest or c.time)
        want.add((d, len(clicks), n, n / len(clicks)))
    assert rows(lateness.watermark_loss_by_delay, spark, topic) == want


def test_payload_faults(spark, topic, clicks):
    found = {(r[0], *r[2:]) for r in rows(quality.invalid_utf8_messages, spark, topic)}
    assert found == {(1000, 1, 1), (1006, 16, 4)}
    forms = rows(quality.timestamp_form_counts, spark, topic)
    assert forms == {("iso_local", len(clicks), len(clicks)), ("number", 1, 0), ("date", 1, 1), ("missing", 1, 0)}


def test_page_ranks_are_those_of_the_weighted_walk(spark, topic, clicks):
    moves, last = Counter(), {}
    for c in sorted(clicks, key=lambda c: (c.time, c.id)):
        before = last.get(c.user)
        if before and c.time - before.time <= 30 * MINUTE:
            moves[before.page, c.page] += 1
        last[c.user] = c
    pages = sorted({c.page for c in clicks})
    out = Counter()
    for (a, _), n in moves.items():
        out[a] += n
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(200):
        loose = sum(rank[p] for p in pages if not out[p])
        rank = {
            p: (0.15 + 0.85 * loose) / len(pages) + 0.85 * sum(rank[a] * n / out[a] for (a, b), n in moves.items() if b == p) for p in pages
        }
    assert dict(rows(engagement.page_transition_rank, spark, topic)) == pytest.approx(rank, abs=1e-6)
