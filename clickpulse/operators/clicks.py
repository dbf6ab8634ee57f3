"""From raw messages to parsed, validated and timed clicks.

Each function is DataFrame -> DataFrame and works on batch and streaming
inputs alike.  The payload is parsed exactly once: the parsed struct comes
out of a generator, so the optimiser cannot copy the JSON parse into every
field that is read later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.schema import WIRE_FIELDS

KEEP = ("msg_id", "broker_ts")


def _parsed(messages: DataFrame, keep: Sequence[str], with_raw: bool = False) -> DataFrame:
    text = P.decode_payload(F.col("value"))
    fields = [P.parse_payload(text).alias("p")]
    if with_raw:
        fields.append(text.alias("raw"))
    return messages.select(*keep, F.inline(F.array(F.struct(*fields))))


def parsed_messages(messages: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Every message with the six wire fields, event time and validity flags.

    Adds ``event_id``, ``user_id``, ``page_url``, ``ip_address``,
    ``user_agent``, ``timestamp_text`` (the raw timestamp field),
    ``event_time``, ``is_object`` and ``is_valid``.  No row is dropped.
    """
    p = F.col("p")
    return _parsed(messages, keep).select(
        *keep,
        *[p[name].alias(name) for name in WIRE_FIELDS[:5]],
        p["timestamp"].alias("timestamp_text"),
        P.parse_event_time(p["timestamp"]).alias("event_time"),
        P.is_object(p).alias("is_object"),
        P.is_valid(p["user_id"], p["page_url"]).alias("is_valid"),
    )


def valid_clicks(messages: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Messages that pass validation (event time may still be null)."""
    return parsed_messages(messages, keep).where(F.col("is_valid"))


def timed_clicks(messages: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Valid clicks with a readable event time: the rows that get counted."""
    return valid_clicks(messages, keep).where(F.col("event_time").isNotNull())


def quarantine(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Messages that fail validation, with their raw text and the reasons.

    Together with :func:`valid_clicks` this partitions the input exactly; a
    bad timestamp alone is not a reason.
    """
    p = F.col("p")
    return (
        _parsed(messages, keep, with_raw=True)
        .where(~P.is_valid(p["user_id"], p["page_url"]))
        .select(*keep, "raw", P.reject_reasons(p["user_id"], p["page_url"]).alias("reasons"))
    )


def _repaired_field(p, entries, name: str):
    """The field, or where its exact key is absent, the last key that differs only in case."""
    similar = F.filter(entries, lambda e: F.lower(e["key"]) == name)
    return F.when(F.exists(entries, lambda e: e["key"] == name), p[name]).otherwise(
        F.try_element_at(similar, F.lit(-1))["value"]
    )


def repaired_messages(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Every message as ``counted``, ``recovered`` or ``lost``, in the column ``outcome``.

    Clicks that cannot be counted are repaired where a producer's fault is
    known: keys in the wrong case, and event times in epoch seconds.  Counted
    and recovered clicks have ``page_url`` and ``event_time``, lost messages
    their ``raw`` text.
    """
    p, entries = F.col("p"), F.col("entries")
    counts = P.is_valid(p["user_id"], p["page_url"]) & P.parse_event_time(p["timestamp"]).isNotNull()
    counted = F.coalesce(counts, F.lit(False))
    keys = F.when(~counted & P.is_object(p), F.map_entries(F.from_json("raw", "map<string,string>")))
    both = _parsed(messages, keep, with_raw=True).select(
        *keep, "raw", "p", F.inline(F.array(F.struct(counted.alias("counted"), keys.alias("entries"))))
    )
    user, page, text = [_repaired_field(p, entries, name) for name in ("user_id", "page_url", "timestamp")]
    seconds = F.when(text.rlike(P.EPOCH_SECONDS_RE), F.timestamp_seconds(text.try_cast("long")))
    time = F.coalesce(P.parse_event_time(text), seconds)
    fixed = F.when(P.is_valid(user, page) & time.isNotNull(), F.struct(page.alias("page_url"), time.alias("event_time")))
    click = F.when(
        F.col("counted"), F.struct(p["page_url"].alias("page_url"), P.parse_event_time(p["timestamp"]).alias("event_time"))
    ).otherwise(fixed)
    outcome = F.when(F.col("counted"), "counted").when(F.col("click").isNotNull(), "recovered").otherwise("lost")
    return both.select(*keep, "raw", "counted", click.alias("click")).select(
        *keep, outcome.alias("outcome"), "click.page_url", "click.event_time", F.when(F.col("click").isNull(), F.col("raw")).alias("raw")
    )


def visits(clicks: DataFrame) -> DataFrame:
    """Clicks summed per visitor, minute, page, address and agent: ``n``, ``first_seen``, ``last_seen``.

    Visitor profiles need several groupings; all can start from this smaller table.
    """
    minute = F.date_trunc("minute", "event_time").alias("minute")
    return clicks.groupBy("user_id", minute, "page_url", "ip_address", "user_agent").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


def unique_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks without resends: of those sharing an event id, the one with the smallest ``msg_id``.

    Clicks without an event id cannot be matched and all stay.  One grouping
    serves both, and its partial step already drops resends within a task.
    """
    key = [F.col("event_id"), F.when(F.col("event_id").isNull(), F.col("msg_id")).alias("_msg")]
    first = F.min_by(F.struct(*clicks.columns), "msg_id").alias("_first")
    return clicks.groupBy(*key).agg(first).select("_first.*")


def distinct_counts(clicks: DataFrame, keys: Sequence[Column | str], values: dict[str, str]) -> DataFrame:
    """``clicks`` per key, and for each name in ``values`` how many different values its column has.

    Counting several columns' values at once copies each row for every column, so
    clicks with the same key and values are first summed.
    """
    by = [F.col(k) if isinstance(k, str) else k for k in keys]
    summed = clicks.groupBy(*by, *[F.col(c).alias(f"_{name}") for name, c in values.items()]).agg(F.count(F.lit(1)).alias("_n"))
    names = [c for c in summed.columns if not c.startswith("_")]
    return summed.groupBy(*names).agg(
        F.sum("_n").alias("clicks"), *[F.countDistinct(f"_{name}").alias(name) for name in values]
    )
