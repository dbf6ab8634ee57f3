"""A click store laid out for lookups by page, by time or by both.

Clicks are sorted along a curve that takes turns between page and time (a Z-order),
so each file covers a small range of both.  An index with one row per file says
which ranges; a lookup reads the index, then only the files that can hold a match.

Pages are placed by a hash.  Both directions are cut where the clicks are, not in
equal steps, so busy pages and hours get finer cuts than quiet ones and a
click dated years ahead widens nothing.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.clicks import timed_clicks
from clickpulse.session import scratch_path, use_utc
from clickpulse.sources.sinks import use_micros_timestamps
from clickpulse.sources.tables import click_messages

CUT_BITS = 6  # each direction is cut into 64 parts
LEAST_FILES = 64
FILE_ROWS = 1_000_000
CLICKS = "msg_id bigint, event_time timestamp, page_url string, user_id string, ip_address string, place bigint"


def _place(page: Column) -> Column:
    return F.xxhash64(page)


def _part(value: Column, cuts: list[float]) -> Column:
    """Number of cuts at or below a value."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= value))


def _interleaved(a: Column, b: Column, bits: int) -> Column:
    """Bits of two small numbers in turn, the highest first."""
    turns = [F.shiftleft(F.shiftright(x, i).bitwiseAND(F.lit(1)), 2 * i + odd) for i in range(bits) for odd, x in ((1, a), (0, b))]
    return sum(turns[1:], turns[0])


def store_clicks(messages: DataFrame, path: str, least_files: int = LEAST_FILES, file_rows: int = FILE_ROWS) -> None:
    """Write all valid timed clicks to ``path``/clicks and the index of files to ``path``/files."""
    spark = messages.sparkSession
    use_micros_timestamps(spark)
    clicks = timed_clicks(messages).select(
        "msg_id", "event_time", "page_url", "user_id", "ip_address", _place(F.col("page_url")).alias("place")
    )
    cuts = [k / 2**CUT_BITS for k in range(1, 2**CUT_BITS)]
    seconds = F.col("event_time").cast("long").cast("double")
    ends = clicks.select(F.col("place").cast("double").alias("place"), seconds.alias("time"))
    n, places, times = ends.agg(
        F.count(F.lit(1)), F.percentile_approx("place", cuts, 1000), F.percentile_approx("time", cuts, 1000)
    ).first()
    cell = _interleaved(_part(F.col("place").cast("double"), places or []), _part(seconds, times or []), CUT_BITS)
    files = max(least_files, math.ceil(n / file_rows))
    # The time and number of a click split cells that are larger than a file.
    order = [cell, F.col("event_time"), F.col("msg_id")]
    clicks.repartitionByRange(files, *order).sortWithinPartitions("place", "event_time").write.mode("overwrite").parquet(f"{path}/clicks")
    stored = spark.read.schema(CLICKS).parquet(f"{path}/clicks")
    ranges = [f(c).alias(f"{n}_{c}") for c in ("place", "event_time") for n, f in (("least", F.min), ("most", F.max))]
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ranges).coalesce(1).write.mode("overwrite").parquet(f"{path}/files")


def matching_files(spark: SparkSession, path: str, page: str | None = None, start=None, end=None) -> DataFrame:
    """The index with a column ``needed``: whether a file can hold clicks on ``page`` at ``start <= event time < end``."""
    needed = F.lit(True)
    if page is not None:
        needed &= _place(F.lit(page)).between(F.col("least_place"), F.col("most_place"))
    if start is not None:
        needed &= F.col("most_event_time") >= F.lit(start).cast("timestamp")
    if end is not None:
        needed &= F.col("least_event_time") < F.lit(end).cast("timestamp")
    return spark.read.parquet(f"{path}/files").withColumn("needed", needed)


def find_clicks(spark: SparkSession, path: str, page: str | None = None, start=None, end=None) -> DataFrame:
    """Stored clicks on exactly ``page`` at ``start <= event time < end``, from the needed files alone."""
    files = [r["file"] for r in matching_files(spark, path, page, start, end).where("needed").select("file").collect()]
    rows = spark.read.schema(CLICKS).parquet(*files) if files else spark.createDataFrame([], CLICKS)
    if page is not None:
        rows = rows.where((F.col("place") == _place(F.lit(page))) & (F.col("page_url") == page))
    if start is not None:
        rows = rows.where(F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("event_time") < F.lit(end).cast("timestamp"))
    return rows.drop("place")


def stored_click_lookup(spark: SparkSession, root: str, page: str = "http://shop.example/cart", day: str = "2026-03-31",
                        out: str | None = None) -> DataFrame:
    """Store the topic's clicks, then look up those on one page over one UTC day; says how many files that took."""
    use_utc(spark)
    out = out or scratch_path(spark, "stored_click_lookup")
    store_clicks(click_messages(spark, root), out)
    next_day = str(dt.date.fromisoformat(day) + dt.timedelta(days=1))
    read, stored = matching_files(spark, out, page, day, next_day).agg(F.count_if("needed"), F.count(F.lit(1))).first()
    print(f"reading {read} of {stored} files")
    return find_clicks(spark, out, page, day, next_day).select("msg_id", "event_time", "user_id", "ip_address")
