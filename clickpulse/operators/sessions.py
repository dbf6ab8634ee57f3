"""Sessionisation and click neighbours per visitor, safe for hot visitors.

A session is a run of one visitor's clicks, ordered by event time then
msg_id, with no gap over 30 minutes.  A plain window partitioned by visitor
would put a crawler's whole history into one task, so each visitor's
timeline is cut into chunks of ``grain_seconds`` of event time.  Windows run
per (visitor, chunk); one summary row per chunk (first and last click, the
latest session start seen inside it, its last two clicks) is then scanned in
chunk order per visitor, which is bounded by the number of active chunks,
not by click volume.  Joining the summaries back gives every click its
session start and its neighbours across chunk borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.schema import SESSION_GAP_SECONDS

US = 1_000_000

# Long enough that an ordinary visit fits into one or two chunks, short enough
# that the busiest crawler's chunk stays a small share of its clicks.
GRAIN_SECONDS = 600


def _chunked(clicks: DataFrame, grain_seconds: int, user: str, ts: str) -> DataFrame:
    """Clicks with ``_us`` and ``_b`` (time and chunk), partitioned by visitor and chunk.

    The rows cross the shuffle as one struct that the optimiser cannot prune,
    so the clicks and their chunk summaries read the same shuffle and what
    comes before it, such as parsing, runs once.
    """
    us = F.unix_micros(F.col(ts))
    chunk = F.coalesce(F.floor(us / F.lit(int(grain_seconds) * US)), F.lit(0)).cast("long")
    rest = F.struct(*[F.col(c) for c in clicks.columns if c != user], us.alias("_us"))
    packed = clicks.select(user, chunk.alias("_b"), rest.alias("_row")).repartition(user, "_b")
    return packed.select(user, "_b", F.inline(F.array("_row")))


def with_sessions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, grain_seconds: int = GRAIN_SECONDS,
                  user: str = "user_id", ts: str = "event_time", tiebreak: str = "msg_id",
                  page: str = "page_url") -> DataFrame:
    """Add ``session_start``, ``prev_time``, ``prev_page``, ``prev2_time``,
    ``prev2_page`` and ``next_time`` to every click.

    ``prev*`` are the visitor's previous clicks and ``next_time`` the next
    one, whatever the gap; a click starts a session when ``prev_time`` is
    null or more than ``gap_seconds`` earlier.
    """
    gap = F.lit(int(gap_seconds) * US)
    c = _chunked(clicks, grain_seconds, user, ts)
    w = Window.partitionBy(user, "_b").orderBy("_us", tiebreak)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = c.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.lag("_us", 1).over(w).alias("_p1_us"),
        F.lag(page, 1).over(w).alias("_p1_page"),
        F.lag("_us", 2).over(w).alias("_p2_us"),
        F.lag(page, 2).over(w).alias("_p2_page"),
        F.lead("_us", 1).over(w).alias("_n1_us"),
    )
    local_start = F.when((F.col("_rn") > 1) & (F.col("_us") - F.col("_p1_us") > gap), F.col("_us"))
    c = c.withColumn("_ls", F.max(local_start).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    s = c.groupBy(user, "_b").agg(
        F.min(F.struct("_us", tiebreak)).alias("_first"),
        F.max(F.struct("_us", tiebreak)).alias("_last"),
        F.max(local_start).alias("_lls"),
        F.sort_array(
            F.collect_list(F.when(F.col("_rn") > F.col("_n") - 2, F.struct("_rn", "_us", F.col(page).alias("pg"))))
        ).alias("_tail"),
    )
    ws = Window.partitionBy(user).orderBy("_b")
    s = s.select(
        user,
        "_b",
        "_first",
        "_lls",
        F.lag(F.col("_last")["_us"]).over(ws).alias("_prev_last_us"),
        F.lead(F.col("_first")["_us"]).over(ws).alias("_next_first_us"),
        F.flatten(F.collect_list("_tail").over(ws.rowsBetween(-2, -1))).alias("_before"),
    )
    first_us = F.col("_first")["_us"]
    first_is_start = F.col("_prev_last_us").isNull() | (first_us - F.col("_prev_last_us") > gap)
    s = s.withColumn("_fis", first_is_start).withColumn(
        "_cand", F.greatest(F.when(F.col("_fis"), first_us), F.col("_lls"))
    )
    s = s.withColumn("_end_sess", F.max("_cand").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    s = s.withColumn(
        "_entry_sess", F.when(F.col("_fis"), first_us).otherwise(F.lag("_end_sess").over(ws))
    ).select(user, "_b", "_entry_sess", "_before", "_next_first_us")

    j = c.join(s, [user, "_b"])
    b1 = F.try_element_at(F.col("_before"), F.lit(-1))
    b2 = F.try_element_at(F.col("_before"), F.lit(-2))
    rn = F.col("_rn")
    prev_us = F.when(rn >= 2, F.col("_p1_us")).otherwise(b1["_us"])
    prev_page = F.when(rn >= 2, F.col("_p1_page")).otherwise(b1["pg"])
    prev2_us = F.when(rn >= 3, F.col("_p2_us")).when(rn == 2, b1["_us"]).otherwise(b2["_us"])
    prev2_page = F.when(rn >= 3, F.col("_p2_page")).when(rn == 2, b1["pg"]).otherwise(b2["pg"])
    next_us = F.when(rn < F.col("_n"), F.col("_n1_us")).otherwise(F.col("_next_first_us"))
    out = j.select(
        *[F.col(name) for name in clicks.columns],
        F.timestamp_micros(F.coalesce(F.col("_ls"), F.col("_entry_sess"))).alias("session_start"),
        F.timestamp_micros(prev_us).alias("prev_time"),
        prev_page.alias("prev_page"),
        F.timestamp_micros(prev2_us).alias("prev2_time"),
        prev2_page.alias("prev2_page"),
        F.timestamp_micros(next_us).alias("next_time"),
    )
    return out


def with_latest(clicks: DataFrame, marks: dict[str, Column], grain_seconds: int = GRAIN_SECONDS,
                user: str = "user_id", ts: str = "event_time", tiebreak: str = "msg_id") -> DataFrame:
    """Add for each name the visitor's latest non-null value, up to and with this click.

    ``marks`` maps new column names to values; clicks without one are null.
    Values are carried across chunks by one summary row per chunk, so a hot
    visitor's clicks stay spread over many tasks.
    """
    c = _chunked(clicks.select("*", *[v.alias(n) for n, v in marks.items()]), grain_seconds, user, ts)
    order = F.struct("_us", tiebreak)
    upto = Window.partitionBy(user, "_b").orderBy("_us", tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(user).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    chunks = c.groupBy(user, "_b").agg(
        *[F.max_by(n, F.when(F.col(n).isNotNull(), order)).alias(f"_{n}") for n in marks]
    )
    carried = chunks.select(user, "_b", *[F.last(f"_{n}", ignorenulls=True).over(before).alias(f"_{n}") for n in marks])
    here = c.select(*clicks.columns, "_b", *[F.last(n, ignorenulls=True).over(upto).alias(n) for n in marks])
    return here.join(carried, [user, "_b"]).select(
        *clicks.columns, *[F.coalesce(n, f"_{n}").alias(n) for n in marks]
    )


def within(gap_seconds: int, later: str, earlier: str) -> F.Column:
    """True when ``later - earlier`` is at most the gap (both non-null)."""
    diff = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return diff.isNotNull() & (diff <= F.lit(int(gap_seconds) * US))


def session_table(sessionized: DataFrame, user: str = "user_id", ts: str = "event_time",
                  tiebreak: str = "msg_id", page: str = "page_url") -> DataFrame:
    """One row per session: start, end, clicks, distinct pages, entry and exit page."""
    order = F.struct(F.col(ts), F.col(tiebreak))
    return sessionized.groupBy(user, "session_start").agg(
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct(page).alias("pages"),
        F.min_by(page, order).alias("entry_page"),
        F.max_by(page, order).alias("exit_page"),
    )
