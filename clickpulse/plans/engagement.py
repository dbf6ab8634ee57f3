"""Engagement: sessions, flows, funnels and page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.urls import query_value, url_path
from clickpulse.operators.clicks import timed_clicks, unique_clicks
from clickpulse.operators.graph import pagerank
from clickpulse.operators.overlap import peak_per_hour
from clickpulse.operators.sessions import session_table, with_latest, with_sessions, within
from clickpulse.schema import SESSION_GAP_SECONDS
from clickpulse.session import checkpointed, use_utc
from clickpulse.sources.tables import click_messages

GAP = SESSION_GAP_SECONDS

# Checkout funnel steps, in order, as normalised paths.
FUNNEL_STEPS = ("/cart", "/checkout", "/checkout/payment", "/checkout/confirmation")


def sessionized(spark: SparkSession, root: str, gap_seconds: int = GAP) -> DataFrame:
    """Valid timed clicks with session start and neighbours."""
    use_utc(spark)
    clicks = timed_clicks(click_messages(spark, root)).select("msg_id", "user_id", "page_url", "event_time")
    return with_sessions(clicks, gap_seconds=gap_seconds)


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = GAP) -> DataFrame:
    """One row per session: start, end, clicks, distinct pages, entry and exit page."""
    return session_table(sessionized(spark, root, gap_seconds)).select(
        "user_id", "session_start", "session_end", "clicks", "pages", "entry_page", "exit_page"
    )


def session_stats_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, visitors, depth and duration."""
    s = user_sessions(spark, root)
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return s.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.avg("clicks").alias("avg_clicks"),
        F.avg(duration).alias("avg_duration_s"),
        F.max(duration).alias("max_duration_s"),
        F.sum(F.when(F.col("clicks") == 1, 1).otherwise(0)).cast("long").alias("single_click"),
    )


def transitions(sz: DataFrame, gap_seconds: int = GAP) -> DataFrame:
    """Consecutive click pairs of a visitor at most ``gap_seconds`` apart."""
    return sz.where(within(gap_seconds, "event_time", "prev_time")).select(
        "user_id", F.col("prev_page").alias("from_page"), F.col("page_url").alias("to_page")
    )


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors move from one page to another within a session."""
    return transitions(sessionized(spark, root)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users")
    )


def _pos(ts: str = "event_time", tiebreak: str = "msg_id") -> F.Column:
    return F.struct(F.col(ts), F.col(tiebreak))


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per day reaching cart, checkout, payment and confirmation in that order.

    Step ``s`` is matched at the earliest click on its path after the match
    of step ``s-1``; each step is one aggregation over that step's clicks
    joined to the previous step's match, one row per session.
    """
    sz = sessionized(spark, root).withColumn("path", url_path(F.col("page_url")))
    key = ["user_id", "session_start"]
    # Funnel clicks and each session's first click (a small share of all
    # clicks) are stored, so the step matches and the day list do
    # not each redo the sessionisation.
    keep = sz.where(F.col("path").isin(list(FUNNEL_STEPS)) | (F.col("event_time") == F.col("session_start")))
    keep = keep.select(*key, "path", _pos().alias("pos"), (F.col("event_time") == F.col("session_start")).alias("first"))
    small = checkpointed(keep)
    steps = small.where(F.col("path").isin(list(FUNNEL_STEPS)))
    reached = None
    for i, path in enumerate(FUNNEL_STEPS, start=1):
        hits = steps.where(F.col("path") == path)
        if reached is not None:
            hits = hits.join(reached, key).where(F.col("pos") > F.col("prev_pos"))
        reached = hits.groupBy(*key).agg(F.min("pos").alias("prev_pos"))
        counted = reached.groupBy(F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
        counted = counted.select("day", F.lit(i).alias("step"), F.lit(path).alias("step_path"), "sessions")
        result = counted if i == 1 else result.unionByName(counted)
    days = small.where("first").select(F.to_date("session_start").alias("day")).distinct()
    grid = days.select(
        "day", F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(p).alias("step_path"))
                                  for i, p in enumerate(FUNNEL_STEPS, start=1)]))
    )
    out = grid.join(result, ["day", "step", "step_path"], "left")
    return out.select("day", "step", "step_path", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a cart click and no order confirmation after the last one."""
    sz = sessionized(spark, root).withColumn("path", url_path(F.col("page_url")))
    cart = F.col("path") == FUNNEL_STEPS[0]
    done = F.col("path") == FUNNEL_STEPS[-1]
    s = sz.groupBy("user_id", "session_start").agg(
        F.sum(F.when(cart, 1).otherwise(0)).cast("long").alias("cart_clicks"),
        F.max(F.when(cart, _pos())).alias("_last_cart"),
        F.max(F.when(done, _pos())).alias("_last_done"),
        F.max_by("page_url", _pos()).alias("last_page"),
    )
    abandoned = (F.col("cart_clicks") > 0) & (F.col("_last_done").isNull() | (F.col("_last_done") < F.col("_last_cart")))
    return s.where(abandoned).select("user_id", "session_start", "cart_clicks", "last_page")


def entry_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    """Entries, exits and bounces per page."""
    s = user_sessions(spark, root)
    roles = F.array(
        F.struct(F.col("entry_page").alias("page_url"), F.lit(1).alias("e"), F.lit(0).alias("x"),
                 F.when(F.col("clicks") == 1, 1).otherwise(0).alias("b")),
        F.struct(F.col("exit_page").alias("page_url"), F.lit(0).alias("e"), F.lit(1).alias("x"), F.lit(0).alias("b")),
    )
    g = s.select(F.inline(roles)).groupBy("page_url").agg(
        F.sum("e").cast("long").alias("entries"), F.sum("x").cast("long").alias("exits"),
        F.sum("b").cast("long").alias("bounces"),
    )
    rate = F.when(F.col("entries") > 0, F.col("bounces") / F.col("entries"))
    return g.withColumn("bounce_rate", rate)


def page_dwell_time(spark: SparkSession, root: str, gap_seconds: int = GAP) -> DataFrame:
    """Mean and longest time on a page before the visitor's next click in the session."""
    sz = sessionized(spark, root, gap_seconds)
    dwell = (F.unix_micros("next_time") - F.unix_micros("event_time")) / F.lit(1e6)
    d = sz.where(within(gap_seconds, "next_time", "event_time")).select("page_url", dwell.alias("d"))
    return d.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("views"), F.avg("d").alias("avg_dwell_s"), F.max("d").alias("max_dwell_s")
    )


def top_page_paths(spark: SparkSession, root: str, k: int = 50, gap_seconds: int = GAP) -> DataFrame:
    """The ``k`` most common three-page paths within sessions."""
    sz = sessionized(spark, root, gap_seconds)
    ok = within(gap_seconds, "event_time", "prev_time") & within(gap_seconds, "prev_time", "prev2_time")
    paths = sz.where(ok).groupBy(
        F.col("prev2_page").alias("page_1"), F.col("prev_page").alias("page_2"), F.col("page_url").alias("page_3")
    ).agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("page_1"), F.col("page_2"), F.col("page_3")]
    top = paths.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "page_1", "page_2", "page_3", "occurrences",
    )


def conversion_by_landing_page(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions that reach order confirmation, by landing page."""
    sz = sessionized(spark, root).withColumn("path", url_path(F.col("page_url")))
    s = sz.groupBy("user_id", "session_start").agg(
        F.min_by("page_url", _pos()).alias("landing_page"),
        F.max(F.when(F.col("path") == FUNNEL_STEPS[-1], 1).otherwise(0)).alias("conv"),
    )
    g = s.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("conv").cast("long").alias("converted")
    )
    return g.withColumn("rate", F.col("converted") / F.col("sessions"))


def page_transition_rank(spark: SparkSession, root: str, damping: float = 0.85, tol: float = 1e-10,
                         max_iter: int = 300) -> DataFrame:
    """Weighted PageRank of pages over the visitors' within-session transitions."""
    sz = checkpointed(sessionized(spark, root).select("user_id", "event_time", "prev_time", "prev_page", "page_url"))
    edges = transitions(sz).groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    visits = sz.groupBy(F.col("page_url").alias("node")).agg(F.count(F.lit(1)).alias("v"))
    total = visits.agg(F.sum("v").alias("t")).first()["t"] or 1
    # Visit shares are close to the stationary distribution of navigation,
    # so they make a good starting vector.
    init = visits.select("node", (F.col("v") / F.lit(float(total))).alias("rank"))
    ranks = pagerank(visits.select("node"), edges, damping=damping, tol=tol, max_iter=max_iter, init=init)
    return ranks.select(F.col("node").alias("page_url"), "rank")


def _unique(spark: SparkSession, root: str) -> DataFrame:
    """Valid timed clicks, resent ones once."""
    use_utc(spark)
    return unique_clicks(timed_clicks(click_messages(spark, root)).select(
        "msg_id", "event_id", "user_id", "page_url", "event_time"
    )).drop("event_id")


def problem_sessions(spark: SparkSession, root: str, reloads: int = 3, payments: int = 2,
                     gap_seconds: int = GAP) -> DataFrame:
    """Sessions that load one page ``reloads`` times in a row, or try to pay
    ``payments`` times after their last confirmed order.

    Each click learns when its run of clicks on one path began and where the
    visitor's last confirmation was.  Sessions are then summed from runs and
    from the stretches between confirmations, never read as a whole.
    """
    paths = _unique(spark, root).withColumn("page_url", url_path(F.col("page_url")))
    sz = with_sessions(paths, gap_seconds=gap_seconds)
    goes_on = within(gap_seconds, "event_time", "prev_time") & F.col("prev_page").eqNullSafe(F.col("page_url"))
    marked = with_latest(
        sz.select("msg_id", "user_id", "page_url", "event_time", "session_start", (~goes_on).alias("turns")),
        {"run": F.when(F.col("turns"), _pos()),
         "done": F.when(F.col("turns") & (F.col("page_url") == FUNNEL_STEPS[-1]), _pos())},
    )
    # A confirmation of an earlier session does not count in this one.
    done = F.when(F.col("done")["event_time"] >= F.col("session_start"), F.col("done"))
    key = ["user_id", "session_start"]
    runs = marked.groupBy(*key, done.alias("done"), "run").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("page_url") == FUNNEL_STEPS[2], 1)).alias("paid")
    )
    parts = runs.groupBy(*key, "done").agg(
        F.sum("n").alias("clicks"), F.max("n").alias("same_page"), F.sum("paid").alias("paid")
    )
    last = F.max(F.struct(F.col("done").isNotNull(), "done", "paid"))["paid"]
    s = parts.groupBy(*key).agg(
        F.sum("clicks").alias("clicks"), F.max("same_page").alias("same_page"), last.alias("payment_tries")
    )
    return s.where((F.col("same_page") >= reloads) | (F.col("payment_tries") >= payments))


def campaign_orders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Clicks, visitors and orders per campaign source.

    An order is credited to the visitor's latest campaign click at or before
    it, unless that is more than ``days`` old.
    """
    source = query_value(F.col("page_url"), "utm_source")
    clicks = _unique(spark, root).select(
        "msg_id", "user_id", "event_time", F.when(source != "", source).alias("source"),
        (url_path(F.col("page_url")) == FUNNEL_STEPS[-1]).alias("ordered"),
    ).where(F.col("source").isNotNull() | F.col("ordered"))
    seen = with_latest(clicks, {"last": F.when(F.col("source").isNotNull(), F.struct("event_time", "source"))})
    credited = F.col("ordered") & within(days * 24 * 3600, "event_time", "last.event_time")
    none = F.lit(None).cast("string")
    parts = F.array(
        F.struct(F.col("source").alias("source"), F.col("user_id").alias("visitor"), F.lit(0).alias("o")),
        F.struct(F.when(credited, F.col("last.source")).alias("source"), none.alias("visitor"), F.lit(1).alias("o")),
    )
    return seen.select(F.inline(parts)).where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count("visitor").alias("clicks"), F.countDistinct("visitor").alias("visitors"), F.sum("o").alias("orders")
    )


def peak_visitors_online(spark: SparkSession, root: str, gap_seconds: int = GAP) -> DataFrame:
    """The most visitors on the site at one moment of each hour, and the first such moment."""
    sessions = sessionized(spark, root, gap_seconds).groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end")
    )
    return peak_per_hour(sessions, "session_start", "session_end")
