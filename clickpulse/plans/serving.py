"""Dashboard queries over the serving log of per-minute running totals.

Every query first collapses the log to its latest totals; summing the raw
log would count a key once per batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators import series
from clickpulse.operators.changelog import KEY, in_range, latest_counts
from clickpulse.operators.topk import top_k_per_group
from clickpulse.session import use_utc
from clickpulse.sources.tables import page_catalog, window_counts_log


def _latest(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return latest_counts(window_counts_log(spark, root))


def latest_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """One true count per one-minute window and page."""
    return _latest(spark, root)


def clicks_per_page(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Total clicks per page over ``start <= window_start < end`` (open by default)."""
    return in_range(_latest(spark, root), start, end).groupBy("page_url").agg(
        F.sum("click_count").cast("long").alias("clicks")
    )


def last_minute_clicks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Clicks per page in the newest window at or before ``as_of`` (newest overall by default)."""
    use_utc(spark)
    log = window_counts_log(spark, root)
    candidates = log if as_of is None else log.where(F.col("window_start") <= F.lit(as_of).cast("timestamp"))
    newest = candidates.agg(F.max("window_start")).first()[0]
    return latest_counts(log.where(F.col("window_start") == F.lit(newest))).select("window_start", "page_url", "click_count")


def _minute_changes(spark: SparkSession, root: str, pages: Sequence[str] | None, min_prev: int) -> DataFrame:
    """(window_start, page_url, click_count, prev_count) with absent minutes as 0.

    The log's newest minute is left out as still open.
    """
    latest = _latest(spark, root)
    lo, hi = series.span(window_counts_log(spark, root))
    if pages is not None:
        latest = latest.where(F.col("page_url").isin(list(pages)))
    if lo is None:
        return latest.select("window_start", "page_url", "click_count", F.lit(None).cast("long").alias("prev_count"))
    if min_prev > 0:
        pairs = series.previous_minute_pairs(latest, hi=hi - 1)
        return pairs.where(F.col("m") > F.lit(lo)).select("window_start", "page_url", "click_count", "prev_count")
    grid = series.dense_series(latest, "page_url", lo, hi - 1)
    counts = latest.select("page_url", series.minute_index(F.col("window_start")).alias("m"), "click_count")
    filled = grid.join(counts, ["page_url", "m"], "left").withColumn(
        "click_count", F.coalesce("click_count", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("page_url").orderBy("m")
    out = filled.withColumn("prev_count", F.lag("click_count").over(w)).where(F.col("m") > F.lit(lo))
    return out.select(series.index_to_ts(F.col("m")).alias("window_start"), "page_url", "click_count", "prev_count")


def page_click_drops(spark: SparkSession, root: str, pages: Sequence[str] | None = None,
                     ratio: float = 0.5, min_prev: int = 10) -> DataFrame:
    """Minutes where a page's clicks fell to at most ``ratio`` of the minute before."""
    ch = _minute_changes(spark, root, pages, min_prev)
    return ch.where((F.col("prev_count") >= min_prev) & (F.col("click_count") <= F.lit(ratio) * F.col("prev_count")))


def page_traffic_spikes(spark: SparkSession, root: str, pages: Sequence[str] | None = None,
                        ratio: float = 2.0, min_prev: int = 10) -> DataFrame:
    """Minutes where a page's clicks rose to at least ``ratio`` times the minute before."""
    ch = _minute_changes(spark, root, pages, min_prev)
    return ch.where((F.col("prev_count") >= min_prev) & (F.col("click_count") >= F.lit(ratio) * F.col("prev_count")))


def changelog_overcount_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page, how far summing the raw log overstates the latest totals."""
    use_utc(spark)
    log = window_counts_log(spark, root)
    per_key = log.groupBy(*KEY).agg(
        F.max_by("click_count", "batch_id").alias("latest"),
        F.sum("click_count").alias("summed"),
        F.count(F.lit(1)).alias("rows"),
    )
    g = per_key.groupBy("page_url").agg(
        F.sum("summed").cast("long").alias("summed_clicks"),
        F.sum("latest").cast("long").alias("latest_clicks"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
    )
    return g.select(
        "page_url", "summed_clicks", "latest_clicks",
        (F.col("summed_clicks") - F.col("latest_clicks")).alias("overcount"), "rows", "keys",
    )


def hourly_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest per-minute counts rolled up to hours and days, in one shuffle."""
    latest = _latest(spark, root)
    grains = F.array(
        F.struct(F.lit("hour").alias("grain"), F.date_trunc("hour", "window_start").alias("period_start")),
        F.struct(F.lit("day").alias("grain"), F.date_trunc("day", "window_start").alias("period_start")),
    )
    both = latest.select("page_url", "click_count", F.inline(grains))
    return both.groupBy("grain", "period_start", "page_url").agg(
        F.sum("click_count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("minutes")
    )


def _catalog_by_url(spark: SparkSession, root: str) -> DataFrame:
    cat = page_catalog(spark, root)
    return cat.groupBy("page_url").agg(
        F.min("page_group").alias("page_group"), F.max(F.col("is_critical").cast("int")).alias("_crit")
    )


def critical_page_silent_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a critical catalog page received no clicks at all."""
    use_utc(spark)
    log = window_counts_log(spark, root)
    lo, hi = series.span(log)
    critical = _catalog_by_url(spark, root).where(F.col("_crit") == 1).select("page_url")
    if lo is None:
        return critical.select("page_url", F.lit(None).cast("timestamp").alias("window_start")).limit(0)
    grid = series.dense_series(critical, "page_url", lo, hi)
    seen = log.select("page_url", series.minute_index(F.col("window_start")).alias("m"))
    silent = grid.join(seen, ["page_url", "m"], "left_anti")
    return silent.select("page_url", series.index_to_ts(F.col("m")).alias("window_start"))


def page_group_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and pages per page group and hour; pages outside the catalog are 'other'."""
    latest = _latest(spark, root).join(_catalog_by_url(spark, root).select("page_url", "page_group"), "page_url", "left")
    return latest.groupBy(
        F.date_trunc("hour", "window_start").alias("hour_start"),
        F.coalesce("page_group", F.lit("other")).alias("page_group"),
    ).agg(F.sum("click_count").cast("long").alias("clicks"), F.countDistinct("page_url").alias("pages"))


def top_pages_per_hour(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked pages of every hour (ties by page_url)."""
    hourly = _latest(spark, root).groupBy(F.date_trunc("hour", "window_start").alias("hour_start"), "page_url").agg(
        F.sum("click_count").cast("long").alias("clicks")
    )
    ranked = top_k_per_group(hourly, ["hour_start"], [F.col("clicks").desc(), F.col("page_url").asc()], k, "page_url")
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "page_url", "clicks")


def traffic_anomaly_scores(spark: SparkSession, root: str, history: int = 60, z_min: float = 4.0,
                           mean_min: float = 5.0) -> DataFrame:
    """Page-minutes whose count is ``z_min`` deviations from the trailing ``history`` minutes."""
    latest = _latest(spark, root)
    lo, hi = series.span(window_counts_log(spark, root))
    if lo is None:
        return latest.select("window_start", "page_url", "click_count",
                             *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "z")])
    # A page with fewer clicks in all never has that mean; this keeps rare pages from being filled with zeros.
    total = F.sum("click_count").over(Window.partitionBy("page_url"))
    latest = latest.withColumn("_total", total).where(F.col("_total") >= mean_min * history).drop("_total")
    stats = series.trailing_stats(latest, history).where(
        (F.col("m") >= F.lit(lo + history)) & (F.col("m") <= F.lit(hi))
    )
    n = float(history)
    var_num = F.lit(history) * F.col("s2") - F.col("s1") * F.col("s1")
    mean = F.col("s1") / F.lit(n)
    std = F.sqrt(var_num.cast("double")) / F.lit(n)
    scored = stats.where((var_num > 0) & (mean >= F.lit(mean_min))).select(
        series.index_to_ts(F.col("m")).alias("window_start"), "page_url", "click_count",
        mean.alias("mean"), std.alias("std"), ((F.col("click_count") - mean) / std).alias("z"),
    )
    return scored.where(F.abs("z") >= F.lit(z_min))


def page_slow_declines(spark: SparkSession, root: str, history: int = 64, share: float = 0.75,
                       least: float = 25.0, times_expected: float = 5.0) -> DataFrame:
    """Critical pages minute by minute, with the clicks each has lost so far against its last ``history`` minutes.

    A page that sinks slowly never falls sharply from one minute to the next, but
    its losses add up.  ``alarm`` is raised once they reach ``least`` clicks and
    ``times_expected`` minutes' worth.  The log's newest minute is left out as still open.
    """
    use_utc(spark)
    log = window_counts_log(spark, root)
    critical = page_catalog(spark, root).where("is_critical").select("page_url").distinct()
    lo, hi = series.span(log)
    lo, hi = (0, 0) if lo is None else (lo, hi)
    if hi - 1 < lo + history:  # too short a log to say anything
        critical, hi = critical.limit(0), lo + history + 1
    latest = latest_counts(log.join(critical, "page_url", "left_semi"))
    rows = series.shortfall(latest, critical, lo, hi - 1, history, share)
    alarm = (F.col("missing") >= least) & (F.col("missing") >= times_expected * F.col("expected"))
    return rows.withColumn("alarm", alarm)


def trending_pages(spark: SparkSession, root: str, as_of=None, half_life_minutes: float = 60.0) -> DataFrame:
    """Current interest in each page: its clicks, each counting half after every ``half_life_minutes``.

    ``as_of`` is the newest minute of the log by default.  Scores of separate
    parts of the log add up, so tasks hand on one number per page.
    """
    use_utc(spark)
    log = window_counts_log(spark, root)
    as_of = F.lit(log.agg(F.max("window_start")).first()[0] if as_of is None else as_of).cast("timestamp")
    latest = latest_counts(log.where(F.col("window_start") <= as_of))
    age = (F.unix_micros(as_of) - F.unix_micros("window_start")) / F.lit(float(series.MINUTE_US))
    score = F.sum(F.col("click_count") * F.pow(F.lit(0.5), age / F.lit(float(half_life_minutes))))
    return latest.groupBy("page_url").agg(score.alias("score"))
