"""Per-page minute series with absent minutes counted as zero.

A page with no clicks in a minute has no row, so comparisons with the
previous minute and trailing statistics must treat absence as zero.  These
operators do that without materialising the dense page x minute grid
wherever the rule allows: a minute can only qualify when a nearby minute had
clicks, so candidates are generated from the rows that exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60 * 1000 * 1000


def minute_index(ts) -> F.Column:
    """Whole minutes since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(MINUTE_US)).cast("long")


def index_to_ts(idx) -> F.Column:
    return F.timestamp_micros(idx * F.lit(MINUTE_US))


def span(df: DataFrame, ts: str = "window_start") -> tuple:
    """Earliest and newest minute index present (one scalar row)."""
    row = df.agg(F.min(minute_index(F.col(ts))).alias("lo"), F.max(minute_index(F.col(ts))).alias("hi")).first()
    return row["lo"], row["hi"]


def previous_minute_pairs(counts: DataFrame, key: str = "page_url", value: str = "click_count",
                          lo: int | None = None, hi: int | None = None) -> DataFrame:
    """(minute, key, count, prev_count) for every minute whose previous minute has a row.

    ``count`` is 0 when the minute itself has no row.  Minutes after ``hi``
    are not generated.  This is exactly the set of minutes where
    ``prev_count > 0``.
    """
    base = counts.select(F.col(key), minute_index(F.col("window_start")).alias("m"), F.col(value).alias("c"))
    prev = base.select(key, (F.col("m") + 1).alias("m"), F.col("c").alias("prev_count"))
    if hi is not None:
        prev = prev.where(F.col("m") <= F.lit(hi))
    pairs = prev.join(base, [key, "m"], "left")
    return pairs.select(
        index_to_ts(F.col("m")).alias("window_start"),
        F.col(key),
        F.coalesce(F.col("c"), F.lit(0)).cast("long").alias(value),
        F.col("prev_count").cast("long"),
        F.col("m"),
    )


def dense_series(keys: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """Every (key, minute) for minutes lo..hi, generated per key by ``sequence``."""
    return keys.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long"))).alias("m")
    )


def trailing_stats(counts: DataFrame, history: int, key: str = "page_url", value: str = "click_count") -> DataFrame:
    """Minutes with clicks in the ``history`` minutes before, with the sum and sum of squares of those.

    Each row also stands for the absent minutes after it, up to the next row
    and ``history`` minutes at most; all others have nothing before them.  A
    key has one row for a minute at most, however many clicks it gets.
    """
    base = counts.select(F.col(key), minute_index(F.col("window_start")).alias("m0"), F.col(value).cast("long").alias("c"))
    last = F.col("m0") + history
    upto = F.least(F.coalesce(F.lead("m0").over(Window.partitionBy(key).orderBy("m0")) - 1, last), last)
    filled = base.select(key, "m0", "c", upto.alias("upto")).select(
        key, F.explode(F.sequence("m0", "upto")).alias("m"), "m0", "c"
    )
    filled = filled.select(key, "m", F.when(F.col("m") == F.col("m0"), F.col("c")).otherwise(0).alias(value))
    before = Window.partitionBy(key).orderBy("m").rangeBetween(-history, -1)
    sums = {"s1": F.sum(value), "s2": F.sum(F.col(value) * F.col(value))}
    return filled.select("*", *[F.coalesce(x.over(before), F.lit(0)).alias(n) for n, x in sums.items()])


def shortfall(counts: DataFrame, keys: DataFrame, lo: int, hi: int, history: int, share: float,
              chunk: int = 1440, key: str = "page_url", value: str = "click_count") -> DataFrame:
    """How far each key has fallen behind its own recent past: one row per key and minute ``lo + history`` to ``hi``.

    ``expected`` is the mean of the ``history`` minutes before, absent ones as
    zero.  ``missing`` grows each minute by what lacks to ``share`` of it, shrinks
    by what exceeds it, and never falls below zero.  With running sums that is
    the sum so far less the lowest sum so far.

    The time is cut into chunks, each with the minutes that its means look back
    on, and one row per chunk carries sum and lowest sum across.  ``history``
    should be a power of two and ``share`` a short binary fraction: all sums are
    then exact, and the cuts change nothing.
    """
    first, last, step = [F.lit(n).cast("long") for n in (lo + history, hi, chunk)]
    pieces = keys.select(key).distinct().select(key, F.explode(F.sequence(first, last, step)).alias("chunk"))
    last = F.least(F.col("chunk") + chunk - 1, last)
    grid = pieces.select(key, "chunk", F.explode(F.sequence(F.col("chunk") - history, last)).alias("m"))
    known = counts.select(key, minute_index(F.col("window_start")).alias("m"), F.col(value).cast("long").alias("c"))
    filled = grid.join(known, [key, "m"], "left").withColumn(value, F.coalesce("c", F.lit(0)).cast("long"))
    within = Window.partitionBy(key, "chunk").orderBy("m")
    expected = (F.sum(value).over(within.rowsBetween(-history, -1)) / F.lit(float(history))).alias("expected")
    rows = filled.select(key, "chunk", "m", value, expected).where(F.col("m") >= F.col("chunk"))
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_sum", F.sum(F.lit(share) * F.col("expected") - F.col(value)).over(upto))
    rows = rows.withColumn("_low", F.min("_sum").over(upto))
    ends = rows.groupBy(key, "chunk").agg(F.max_by("_sum", "m").alias("_sum"), F.min("_low").alias("_low"))
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)))
    ends = ends.select(key, "chunk", "_base", F.least(F.min(F.col("_base") + F.col("_low")).over(before), F.lit(0.0)).alias("_floor"))
    total = F.col("_base") + F.col("_sum")
    return rows.join(ends, [key, "chunk"]).select(
        key, index_to_ts(F.col("m")).alias("window_start"), value, "expected",
        (total - F.least("_floor", F.col("_base") + F.col("_low"))).alias("missing"),
    )
