"""Event time versus arrival: clock skew, lateness and the watermark's cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.clicks import parsed_messages, timed_clicks
from clickpulse.operators.lateness import DEFAULT_BATCH, flag_late, window_end, with_batch_id
from clickpulse.operators.ordering import with_prior_max
from clickpulse.session import use_utc
from clickpulse.sources.tables import click_messages

US = 1_000_000

# Candidate watermark delays, in minutes.
CANDIDATE_DELAYS = (1, 2, 5, 10, 30)


def _delay_us() -> F.Column:
    return F.unix_micros("broker_ts") - F.unix_micros("event_time")


def clock_skew_events(spark: SparkSession, root: str, ahead_minutes: int = 10, behind_minutes: int = 24 * 60) -> DataFrame:
    """Valid clicks whose event time is far ahead of, or far behind, broker arrival."""
    use_utc(spark)
    t = timed_clicks(click_messages(spark, root))
    skew_us = F.unix_micros("event_time") - F.unix_micros("broker_ts")
    ahead = skew_us > F.lit(ahead_minutes * 60 * US)
    behind = skew_us < F.lit(-behind_minutes * 60 * US)
    return t.where(ahead | behind).select(
        "msg_id", "event_time", "broker_ts",
        (skew_us / F.lit(US)).cast("long").alias("skew_seconds"),
        F.when(ahead, F.lit("ahead")).otherwise(F.lit("behind")).alias("kind"),
    )


def late_arrivals_per_hour(spark: SparkSession, root: str, delay_minutes: int = 2) -> DataFrame:
    """Per arrival hour: timed valid clicks, how many came later than the delay, the worst delay."""
    use_utc(spark)
    t = timed_clicks(click_messages(spark, root)).withColumn("_d", _delay_us())
    g = t.groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.when(F.col("_d") > F.lit(delay_minutes * 60 * US), 1).otherwise(0)).cast("long").alias("late"),
        F.max("_d").alias("_max"),
    )
    return g.select("hour_start", "clicks", "late", F.floor(F.col("_max") / F.lit(US)).cast("long").alias("max_delay_seconds"))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quantiles per arrival hour, to choose a watermark delay."""
    use_utc(spark)
    t = timed_clicks(click_messages(spark, root)).withColumn("_d", _delay_us() / F.lit(float(US)))
    q = F.percentile_approx("_d", [0.5, 0.95, 0.99, 0.999], 10000)
    g = t.groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"), q.alias("q")
    )
    return g.select("hour_start", "clicks", *[F.col("q")[i].alias(n) for i, n in
                                              enumerate(["p50_s", "p95_s", "p99_s", "p999_s"])])


def watermark_loss_by_delay(spark: SparkSession, root: str, delays=CANDIDATE_DELAYS) -> DataFrame:
    """Share of valid timed clicks each candidate delay would drop as late.

    A click is late for ``d`` when its window ends at or before the latest
    event time among earlier messages (msg_id order) minus ``d``; the running
    maximum is computed per range slice of msg_id, not in one task.
    """
    use_utc(spark)
    t = timed_clicks(click_messages(spark, root)).select("msg_id", "event_time")
    pm = with_prior_max(t, "msg_id", "event_time", "_prior")
    end = window_end(F.col("event_time"))
    flags = [
        F.sum(F.when(end <= F.col("_prior") - F.expr(f"INTERVAL {int(d)} MINUTES"), 1).otherwise(0)).alias(f"l{d}")
        for d in delays
    ]
    g = pm.agg(F.count(F.lit(1)).alias("clicks"), *flags)
    rows = F.array(*[F.struct(F.lit(int(d)).alias("delay_minutes"), F.col(f"l{d}").cast("long").alias("late"))
                     for d in delays])
    out = g.select("clicks", F.inline(rows))
    return out.select(
        "delay_minutes", "clicks", "late",
        F.when(F.col("clicks") > 0, F.col("late") / F.col("clicks")).alias("late_share"),
    )


def streamed_clicks(messages: DataFrame, batch_size: int = DEFAULT_BATCH, delay_minutes: int = 2) -> DataFrame:
    """Timed valid clicks with the micro-batch they arrive in and their late flag.

    All messages are numbered, but of each only what the late rule needs.
    """
    valid = F.col("is_valid")
    narrow = parsed_messages(messages).select(
        "msg_id", F.when(valid, F.col("event_time")).alias("event_time"), F.when(valid, F.col("page_url")).alias("page_url")
    )
    return flag_late(with_batch_id(narrow, batch_size).where(F.col("event_time").isNotNull()), delay_minutes)


def stream_batch_reconcile(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Windows where the streamed count (late clicks dropped) differs from a batch recount."""
    use_utc(spark)
    s = streamed_clicks(click_messages(spark, root), batch_size)
    g = s.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "page_url").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.sum(F.when(F.col("is_late"), 0).otherwise(1)).cast("long").alias("stream_count"),
    )
    return g.where(F.col("batch_count") != F.col("stream_count")).withColumn(
        "missing", F.col("batch_count") - F.col("stream_count")
    )


def late_clicks(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Every valid timed click the streaming count would discard as late."""
    use_utc(spark)
    s = streamed_clicks(click_messages(spark, root), batch_size)
    return s.where(F.col("is_late")).select("msg_id", "batch_id", "event_time", "page_url", "window_end", "threshold")
