"""Bot detection: rate rules, visitor profiles and analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.urls import url_path
from clickpulse.operators.clicks import distinct_counts, timed_clicks, unique_clicks, visits
from clickpulse.session import checkpointed, use_utc
from clickpulse.sources.tables import click_messages, reviewed_users


def _minute() -> F.Column:
    return F.date_trunc("minute", "event_time")


def _timed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return timed_clicks(click_messages(spark, root))


def bot_suspects_by_ip(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """(minute, IP) pairs with at least ``threshold`` clicks."""
    t = _timed(spark, root).where(F.col("ip_address").isNotNull())
    g = distinct_counts(t, [_minute().alias("window_start"), "ip_address"], {"users": "user_id", "pages": "page_url"})
    return g.where(F.col("clicks") >= threshold)


def bot_suspects_by_user(spark: SparkSession, root: str, per_minute: int = 20, per_day: int = 2000) -> DataFrame:
    """Visitors whose busiest minute or day passes the rate or volume rule."""
    per_min = _timed(spark, root).groupBy("user_id", _minute().alias("m")).agg(F.count(F.lit(1)).alias("c"))
    per_day_ = per_min.groupBy("user_id", F.to_date("m").alias("d")).agg(
        F.sum("c").alias("dc"), F.max("c").alias("mc")
    )
    u = per_day_.groupBy("user_id").agg(
        F.sum("dc").cast("long").alias("clicks"),
        F.max("mc").alias("max_per_minute"),
        F.max("dc").cast("long").alias("max_per_day"),
    )
    rate = F.col("max_per_minute") >= per_minute
    volume = F.col("max_per_day") >= per_day
    reason = F.concat_ws(",", F.when(rate, F.lit("rate")), F.when(volume, F.lit("volume")))
    return u.where(rate | volume).select("user_id", "clicks", "max_per_minute", "max_per_day", reason.alias("reason"))


def user_click_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One behaviour profile per visitor: volume, breadth, rate and page mix."""
    v = checkpointed(visits(_timed(spark, root)))
    per_min = v.groupBy("user_id", "minute").agg(F.sum("n").alias("c"))
    rate = per_min.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_minutes"), F.max("c").alias("max_per_minute")
    )

    def flag(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    prof = v.groupBy("user_id").agg(
        F.sum("n").alias("clicks"),
        F.countDistinct("page_url").alias("pages"),
        F.countDistinct("ip_address").alias("ips"),
        F.countDistinct("user_agent").alias("agents"),
        flag(F.col("page_url").contains("/item/")).alias("_items"),
        flag(F.col("page_url").contains("/cart")).alias("cart_clicks"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return prof.join(rate, "user_id").select(
        "user_id", "clicks", "pages", "ips", "agents", "active_minutes", "max_per_minute",
        (F.col("_items") / F.col("clicks")).alias("item_share"),
        "cart_clicks", "first_seen", "last_seen",
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Current verdict per visitor: the review with the greatest (reviewed_at, review_id)."""
    order = F.struct("reviewed_at", "review_id")
    return reviews.groupBy("user_id").agg(
        F.max_by(F.struct("verdict", "reviewed_at"), order).alias("_l"),
        F.count(F.lit(1)).alias("reviews"),
        (F.countDistinct("verdict") > 1).alias("conflicting"),
    ).select(
        "user_id", F.col("_l")["verdict"].alias("verdict"), F.col("_l")["reviewed_at"].alias("reviewed_at"),
        "reviews", "conflicting",
    )


def latest_user_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The current analyst verdict per reviewed visitor."""
    use_utc(spark)
    return latest_verdicts(reviewed_users(spark, root))


def rate_flagged_users(clicks: DataFrame, per_minute: int = 20) -> DataFrame:
    """Visitors with at least ``per_minute`` clicks in some UTC minute."""
    per_min = clicks.groupBy("user_id", _minute().alias("m")).agg(F.count(F.lit(1)).alias("c"))
    return per_min.where(F.col("c") >= per_minute).select("user_id").distinct()


def bot_rule_agreement(spark: SparkSession, root: str, per_minute: int = 20) -> DataFrame:
    """Users per (latest verdict, rate-rule flag), leaving out 'unsure'."""
    verdicts = latest_user_verdicts(spark, root).where(F.col("verdict") != "unsure").select("user_id", "verdict")
    flagged = rate_flagged_users(_timed(spark, root), per_minute).withColumn("_f", F.lit(True))
    j = verdicts.join(flagged, "user_id", "left").withColumn("flagged", F.coalesce("_f", F.lit(False)))
    return j.groupBy("verdict", "flagged").agg(F.count(F.lit(1)).alias("users"))


def human_page_traffic(spark: SparkSession, root: str, per_minute: int = 20) -> DataFrame:
    """Clicks and visitors per UTC day and page, people told apart from bots.

    Resent clicks count once.  The latest review decides where it says ``bot``
    or ``human``; any other visitor with ``per_minute`` clicks in some minute
    is a bot.
    """
    clicks = unique_clicks(_timed(spark, root).select("msg_id", "event_id", "user_id", "page_url", "event_time"))
    path = url_path(F.col("page_url"))
    page = F.when(path == "", F.lit("/")).otherwise(path)
    # The rate rule and the page counts both read this smaller table.
    seen = checkpointed(
        clicks.groupBy("user_id", _minute().alias("m"), page.alias("page")).agg(F.count(F.lit(1)).alias("c"))
    )
    fast = seen.groupBy("user_id", "m").agg(F.sum("c").alias("c")).where(F.col("c") >= per_minute)
    reviewed = latest_verdicts(reviewed_users(spark, root)).where(F.col("verdict").isin("bot", "human"))
    bots = fast.select("user_id").distinct().join(reviewed, "user_id", "left_anti").unionByName(
        reviewed.where(F.col("verdict") == "bot").select("user_id")
    )
    daily = seen.groupBy("user_id", F.to_date("m").alias("day"), "page").agg(F.sum("c").alias("c"))
    told = daily.join(bots.withColumn("_bot", F.lit(True)), "user_id", "left")
    human = F.col("_bot").isNull()
    return told.groupBy("day", "page").agg(
        F.sum(F.when(human, F.col("c")).otherwise(0)).alias("human_clicks"),
        F.sum(F.when(human, 0).otherwise(F.col("c"))).alias("bot_clicks"),
        F.count(F.when(human, 1)).alias("human_visitors"),
    )
