"""Items seen together and search terms, over small made-up visits."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from clickpulse.operators.pairs import shared_pairs
from clickpulse.plans import discovery
from clickpulse.sources.streams import MESSAGE_SCHEMA
from tests.topics import START, message

HOST = "https://shop.example"


@pytest.fixture()
def topic(spark, scratch):
    """Stores visits, given as (visitor, seconds after the start, page), as a topic."""

    def store(visits):
        rows = [message(n, user, HOST + page, START + dt.timedelta(seconds=at), START) for n, (user, at, page) in enumerate(visits)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/click_messages.parquet")
        return scratch

    return store


def test_related_items(spark, topic):
    visits = [
        ("ann", 0, "/item/1"), ("ann", 5, "/ITEM/2/?ref=x"), ("ann", 9, "/item/1"), ("ann", 20, "/item/10"),
        ("ann", 4000, "/item/2"), ("ann", 4010, "/item/1#top"),
        ("bob", 0, "/item/10"), ("bob", 1800, "/item/1"), ("bob", 3601, "/item/2"),
        ("cat", 0, "/item/3"), ("cat", 1, "/item/1"), ("cat", 2, "/item/new"), ("cat", 3, "/item/1/reviews"),
        ("dan", 0, "/item/new"), ("dan", 1, "/item/1"),
    ] + [(bot, 60 + i, f"/item/{i}") for bot in ("bot1", "bot2") for i in range(20)]
    got = sorted(map(tuple, discovery.related_items(spark, topic(visits)).collect()))
    assert got == [
        ("/item/1", 1, "/item/10", 2), ("/item/1", 2, "/item/2", 2), ("/item/10", 1, "/item/1", 2), ("/item/2", 1, "/item/1", 2),
    ]


def test_related_items_without_clicks(spark, topic):
    assert discovery.related_items(spark, topic([])).count() == 0


@pytest.mark.parametrize("part_values", [3, 256])
def test_pairs_of_large_groups_are_counted_once(spark, part_values):
    groups = {"all": range(40), "even": range(0, 40, 2), "few": [1, 2, 4, 99], None: [5, 6], "more": [5, 6]}
    rows = [(g, v) for g, values in groups.items() for v in values] * 2
    want = Counter(pair for values in groups.values() for pair in itertools.combinations(values, 2))
    # A null group is no group.
    want.subtract([(5, 6)])
    got = shared_pairs(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", part_values=part_values)
    assert {(a, b): n for a, b, n in got.collect()} == {pair: n for pair, n in want.items() if n >= 2}


def test_search_terms(spark, topic):
    visits = [
        # The result page is loaded twice, then an item follows: both searches found one.
        ("ann", 0, "/search?q=Lamp"), ("ann", 700, "/search?q=Lamp"), ("ann", 1400, "/item/1"),
        # Another search comes between, and the next item is in another session.
        ("ann", 1500, "/search?q=lamp%20&q=tent"), ("ann", 1510, "/search?Q= lamp "), ("ann", 9000, "/item/1"),
        ("bob", 0, "/search/?x=1&q=lamp#q=no"), ("bob", 0, "/item/7?from=search"),
        ("bob", 10, "/search?q="), ("bob", 11, "/search"), ("bob", 12, "/searches?q=lamp"), ("bob", 13, "/search?q=tent"),
    ]
    got = sorted(map(tuple, discovery.search_terms(spark, topic(visits)).collect()))
    assert got == [("lamp", 4, 2, 3), ("lamp%20", 1, 1, 0), ("tent", 1, 1, 0)]
