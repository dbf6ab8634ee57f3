"""Structured Streaming jobs of the click pipeline.

The counting job keeps valid clicks, puts a two-minute watermark on event
time and counts clicks per page per one-minute window.  In update mode every
trigger emits the new running total of each changed (window, page); the
sinks below store that changelog so that replaying a batch or restarting
from the checkpoint changes nothing.  Readers collapse it with the
latest-total rule.

Every job takes a streaming DataFrame of messages (Kafka or stored files),
so the same code runs against a live topic or a replay of a stored one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.parsing import month_key
from clickpulse.operators.clicks import parsed_messages, quarantine, timed_clicks
from clickpulse.operators.windows import serving_projection, window_counts
from clickpulse.schema import WATERMARK_DELAY, WINDOW

SORT = ("window_start", "page_url")


def punctual_clicks(messages: DataFrame, max_ahead: str | None = None, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Valid timed clicks under a watermark.

    A click dated years ahead moves the watermark there, and all ordinary
    clicks after it are dropped as late.  ``max_ahead``, such as ``1 hour``,
    leaves out clicks dated further ahead of the broker's clock than that.
    """
    clicks = timed_clicks(messages)
    if max_ahead:
        clicks = clicks.where(F.col("event_time") <= F.col("broker_ts") + F.expr(f"INTERVAL {max_ahead}"))
    return clicks.withWatermark("event_time", delay)


def watermarked_counts(messages: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW,
                       keys=("page_url",), max_ahead: str | None = None) -> DataFrame:
    """Valid timed clicks under a watermark, counted per event-time window and keys."""
    clicks = punctual_clicks(messages, max_ahead, delay)
    return window_counts(clicks, size=size, keys=keys)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries started inside copy this setting; the session then has its own value again."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def batch_parts(spark: SparkSession) -> int:
    """Shuffle partitions of a micro-batch: one for each task that can run at once, or the session's if fewer.

    Every partition of a stateful job loads and saves its state in every
    batch, however few rows it gets.  The session's number suits its largest
    table; a batch stays small while the stream grows.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def start(df: DataFrame, checkpoint: str, name: str | None = None, output_mode: str = "update",
          batch_writer: Callable[[DataFrame, int], None] | None = None, sink_format: str | None = None,
          path: str | None = None, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a named query with its checkpoint; ``available_now`` drains what is there and stops.

    Its batches are shuffled into ``batch_parts`` partitions.  A stateful query
    that goes on from a checkpoint keeps the number it began with.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if batch_writer is not None:
        w = w.foreachBatch(batch_writer)
    elif sink_format:
        w = w.format(sink_format)
        if path:
            w = w.option("path", path)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    with _setting(df.sparkSession, "spark.sql.shuffle.partitions", str(batch_parts(df.sparkSession))):
        return w.start()


@contextmanager
def without_empty_batches(spark: SparkSession) -> Iterator[None]:
    """Queries started inside run no batch without new messages.

    An empty batch after the last message would close minutes early, and what
    is late would then depend on when the job was stopped.  A query copies
    its settings when it starts.
    """
    with _setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        yield


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch_partitions(df: DataFrame, path: str, partitions=("month", "batch_id"), sort=SORT) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite), sorted inside files."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    (
        df.sortWithinPartitions(*partitions, *sort)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def preview(df: DataFrame, batch_id: int, n: int = 20) -> None:
    """Print the batch id and the batch's first ``n`` rows in the order of their columns, untruncated."""
    print(f"batch {batch_id}")
    df.orderBy(*df.columns).show(n, truncate=False)


def changelog_writer(path: str | None = None, show_rows: int = 0, table: str | None = None,
                     files: int = 4) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer storing one update-mode batch under month=/batch_id=.

    The rows go to the folder ``path``, or to ``table``, which then knows the
    new partitions at once.  A month of a batch gets ``files`` files at most.
    The batch is persisted because it has more than one consumer; writing
    the same batch id again replaces its partitions, so a replay after a
    failure leaves the table unchanged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = serving_projection(batch).withColumn("month", month_key(F.col("window_start"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        rows = rows.repartition("month", F.pmod(F.xxhash64("page_url"), F.lit(files))).persist()
        try:
            if show_rows:
                preview(rows, batch_id, show_rows)
            if table:
                rows.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
                rows.sortWithinPartitions("month", "batch_id", *SORT).write.insertInto(table, overwrite=True)
            else:
                write_batch_partitions(rows, path)
        finally:
            rows.unpersist()

    return write


def jdbc_writer(url: str, table: str, user: str | None, password: str | None, driver: str | None = None,
                show_rows: int = 20, options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer appending each batch's changed totals to a JDBC table.

    Delivery is at least once: a replayed batch appends again, which the
    latest-total read absorbs because its rows carry the same batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = serving_projection(batch).withColumn("month", month_key(F.col("window_start"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).persist()
        try:
            if show_rows:
                preview(rows, batch_id, show_rows)
            w = rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
            if user is not None:
                w = w.option("user", user)
            if password is not None:
                w = w.option("password", password)
            if driver:
                w = w.option("driver", driver)
            for k, v in (options or {}).items():
                w = w.option(k, v)
            w.save()
        finally:
            rows.unpersist()

    return write


def ensure_serving_table(spark: SparkSession, name: str, location: str, add_stored: bool = True) -> None:
    """Create the typed serving changelog table if missing, and make all stored batches visible in it.

    Call it again after a job has written to the folder, to add its new batches.
    Without ``add_stored`` a table that exists is left as it is.
    """
    if not add_stored and spark.catalog.tableExists(name):
        return
    columns = ("window_start TIMESTAMP, window_end TIMESTAMP, page_url STRING, click_count BIGINT, "
               "month INT, batch_id BIGINT")
    # Appending no rows makes the folder where it is missing and leaves stored batches alone.
    spark.createDataFrame([], columns).write.mode("append").partitionBy("month", "batch_id").parquet(location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (month, batch_id) "
        f"LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)


def window_counts_to_parquet(messages: DataFrame, path: str, checkpoint: str, name: str = "click_window_counts",
                             available_now: bool = True, show_rows: int = 0,
                             max_ahead: str | None = None) -> StreamingQuery:
    """The counting job writing its changelog to a month/batch-partitioned Parquet table.

    ``show_rows`` prints that many rows of each batch; for ``max_ahead`` see
    ``punctual_clicks``.
    """
    return start(watermarked_counts(messages, max_ahead=max_ahead), checkpoint, name, "update",
                 changelog_writer(path, show_rows), available_now=available_now)


def serve_window_counts(messages: DataFrame, name: str, location: str, checkpoint: str, max_ahead: str = "10 minutes",
                        show_rows: int = 20, available_now: bool = True) -> StreamingQuery:
    """The counting job with its totals readable by name while it runs.

    Each batch adds its changed totals to the typed table ``<name>_changes``
    at ``location``, created if missing.  Readers use the view ``name``: one
    row per window and page with the total of the newest finished batch.  A
    filter on ``month`` reads only that month; ``compaction`` keeps months small.
    Clicks dated over ``max_ahead`` ahead of the broker's clock are left out.
    Start it again with the same arguments to go on after a stop.
    """
    spark = messages.sparkSession
    changes = f"{name}_changes"
    # This job adds its batches to the table itself, and compaction takes some out.
    ensure_serving_table(spark, changes, location, add_stored=False)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT window_start, first(window_end) AS window_end, page_url, "
        f"max_by(click_count, batch_id) AS click_count, month FROM {changes} GROUP BY month, window_start, page_url"
    )
    with without_empty_batches(spark):
        return start(watermarked_counts(messages, max_ahead=max_ahead), checkpoint, name, "update",
                     changelog_writer(show_rows=show_rows, table=changes), available_now=available_now)


def window_counts_to_jdbc(messages: DataFrame, checkpoint: str, url: str, table: str, user: str | None,
                          password: str | None, driver: str | None = None, name: str = "click_window_counts_jdbc",
                          available_now: bool = False) -> StreamingQuery:
    """The counting job appending changed totals to a JDBC table (credentials passed in)."""
    writer = jdbc_writer(url, table, user, password, driver)
    return start(watermarked_counts(messages), checkpoint, name, "update", writer, available_now=available_now)


def append_window_counts(messages: DataFrame, path: str, checkpoint: str, name: str = "click_window_counts_final",
                         available_now: bool = True) -> StreamingQuery:
    """Final per-minute counts, each window written once after the watermark closes it."""
    counts = serving_projection(watermarked_counts(messages))
    return start(counts, checkpoint, name, "append", sink_format="parquet", path=path, available_now=available_now)


def quarantine_to_parquet(messages: DataFrame, path: str, checkpoint: str, name: str = "click_quarantine",
                          available_now: bool = True) -> StreamingQuery:
    """Rejected messages with raw text and reasons, exactly once through the file sink."""
    return start(quarantine(messages), checkpoint, name, "append", sink_format="parquet", path=path,
                 available_now=available_now)


STATS_SCHEMA = (
    "batch_id bigint, messages bigint, valid bigint, quarantined bigint, untimed bigint, late bigint, counted bigint, "
    "max_event_time timestamp, latest_so_far timestamp, duration_s double, rows_per_second double"
)


def monitor_writer(counts_path: str, stats_path: str, late_path: str,
                   delay_minutes: int = 2) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of each batch's counts, of its late clicks and of its metrics.

    The counts are those of the batch alone, so a window's total is their
    sum.  They come from the same rows as the late clicks: the two always
    add up to all timed valid clicks, also after a restart.

    Batch ``n`` drops a click when its window ends at or before the latest
    event time of batches ``0 .. n-2`` minus the delay.  Each batch stores
    one row of statistics with the latest event time so far, so only the rows
    of the two batches before are read.  All outputs are partitioned by batch
    id and replaced on replay.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        began = time.time()
        spark = batch.sparkSession
        parsed = parsed_messages(batch, keep=("msg_id",)).persist()
        try:
            before = [read_batch(spark, stats_path, STATS_SCHEMA, b) for b in (batch_id - 2, batch_id - 1)]
            latest = dict(before[0].unionByName(before[1]).select("batch_id", "latest_so_far").collect())
            prior = latest.get(batch_id - 2)
            threshold = F.lit(prior).cast("timestamp") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
            end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 MINUTE")
            timed = F.col("is_valid") & F.col("event_time").isNotNull()
            late = timed & (end <= threshold) if prior is not None else F.lit(False)
            flagged = parsed.withColumn("_late", late)
            counts = serving_projection(window_counts(flagged.where(timed & ~F.col("_late"))))
            write_batch_partitions(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), counts_path, ("batch_id",))
            late_rows = flagged.where("_late").select(
                "msg_id", F.lit(batch_id).cast("long").alias("batch_id"), "event_time", "page_url",
                end.alias("window_end"), threshold.alias("threshold"),
            )
            write_batch_partitions(late_rows, late_path, partitions=("batch_id",), sort=("msg_id",))
            stats = flagged.agg(
                F.count(F.lit(1)).alias("messages"),
                F.sum(F.col("is_valid").cast("int")).cast("long").alias("valid"),
                F.sum((F.col("is_valid") & F.col("event_time").isNull()).cast("int")).cast("long").alias("untimed"),
                F.sum(F.col("_late").cast("int")).cast("long").alias("late"),
                F.max(F.when(F.col("is_valid"), F.col("event_time"))).alias("max_event_time"),
            ).first()
            elapsed = time.time() - began
            messages = stats["messages"] or 0
            valid = stats["valid"] or 0
            untimed = stats["untimed"] or 0
            n_late = stats["late"] or 0
            times = [t for t in (latest.get(batch_id - 1), stats["max_event_time"]) if t is not None]
            out = spark.createDataFrame(
                [(batch_id, messages, valid, messages - valid, untimed, n_late, valid - untimed - n_late,
                  stats["max_event_time"], max(times, default=None), elapsed,
                  (messages / elapsed) if elapsed > 0 else None)],
                STATS_SCHEMA,
            ).withColumn("late_threshold", threshold if prior is not None else F.lit(None).cast("timestamp"))
            write_batch_partitions(out, stats_path, partitions=("batch_id",), sort=())
        finally:
            parsed.unpersist()

    return write


def monitored_counts(messages: DataFrame, counts_path: str, stats_path: str, late_path: str, checkpoint: str,
                     name: str = "click_monitored_counts", available_now: bool = True) -> StreamingQuery:
    """A counting job that also keeps the clicks it leaves out as late, and figures on each batch.

    It counts the same clicks as ``window_counts_to_parquet``, but stores what
    each batch adds instead of running totals.
    """
    return start(messages, checkpoint, name, "append", monitor_writer(counts_path, stats_path, late_path),
                 available_now=available_now)


def keyed_changelog_writer(path: str, key_cols, extra=None) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer storing an update-mode aggregate with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if extra is not None:
            rows = extra(rows)
        write_batch_partitions(rows, path, partitions=("batch_id",), sort=tuple(key_cols))

    return write


def ip_alerts(messages: DataFrame, path: str, checkpoint: str, threshold: int = 30,
              name: str = "click_ip_alerts", available_now: bool = True) -> StreamingQuery:
    """IP addresses reaching ``threshold`` clicks in a minute, emitted as they cross it."""
    clicks = timed_clicks(messages).where(F.col("ip_address").isNotNull()).withWatermark("event_time", WATERMARK_DELAY)
    counts = clicks.groupBy(F.window("event_time", WINDOW).alias("window"), "ip_address").count()
    hot = counts.where(F.col("count") >= threshold).select(
        F.col("window.start").alias("window_start"), "ip_address", F.col("count").alias("clicks")
    )
    return start(hot, checkpoint, name, "update", keyed_changelog_writer(path, ("window_start", "ip_address")),
                 available_now=available_now)


def approx_users_per_minute(messages: DataFrame, path: str, checkpoint: str, rsd: float = 0.01,
                            name: str = "click_users_per_minute", available_now: bool = True) -> StreamingQuery:
    """Clicks and approximate distinct visitors per minute; each window keeps one sketch in state."""
    clicks = timed_clicks(messages).withWatermark("event_time", WATERMARK_DELAY)
    agg = clicks.groupBy(F.window("event_time", WINDOW).alias("window")).agg(
        F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    ).select(F.col("window.start").alias("window_start"), "clicks", "users")
    return start(agg, checkpoint, name, "update", keyed_changelog_writer(path, ("window_start",)),
                 available_now=available_now)


def dedup_counts(messages: DataFrame, path: str, checkpoint: str, name: str = "click_dedup_counts",
                 available_now: bool = True) -> StreamingQuery:
    """Per-minute page counts after dropping resent event ids within the watermark.

    Clicks without an event id cannot be matched, so each keeps its own key.
    """
    clicks = timed_clicks(messages).withWatermark("event_time", WATERMARK_DELAY)
    key = F.coalesce(F.concat(F.lit("e:"), F.col("event_id")), F.concat(F.lit("m:"), F.col("msg_id").cast("string")))
    unique = clicks.withColumn("_key", key).dropDuplicatesWithinWatermark(["_key"])
    counts = serving_projection(window_counts(unique))
    return start(counts, checkpoint, name, "update", keyed_changelog_writer(path, SORT), available_now=available_now)


def user_sessions_stream(messages: DataFrame, path: str, checkpoint: str, gap: str = "30 minutes",
                         name: str = "click_sessions", available_now: bool = True) -> StreamingQuery:
    """Visitor sessions with a 30-minute gap, each written once when the watermark closes it."""
    clicks = timed_clicks(messages).withWatermark("event_time", WATERMARK_DELAY)
    order = F.struct("event_time", "msg_id")
    sessions = clicks.groupBy("user_id", F.session_window("event_time", gap).alias("s")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.min_by("page_url", order).alias("entry_page"),
        F.max_by("page_url", order).alias("exit_page"),
    ).drop("s")
    return start(sessions, checkpoint, name, "append", sink_format="parquet", path=path, available_now=available_now)


LOG_KEY = ("query_name", "window_start", "page_url")


def _latest_rows(df: DataFrame) -> DataFrame:
    """Highest-batch row per (query_name, window_start, page_url); equal copies collapse."""
    best = F.max_by(F.struct("window_end", "click_count", "month", "batch_id"), "batch_id")
    return df.groupBy(*LOG_KEY).agg(best.alias("r")).select(
        *LOG_KEY, "r.window_end", "r.click_count", "r.month", "r.batch_id"
    )


def upsert_writer(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer merging log rows into a keyed table partitioned by hour.

    Rows may come in any order.  Only the hours a batch touches are read, merged with the batch (the
    higher batch_id wins, so older or repeated rows change nothing), cut
    from their lineage by a checkpoint and written back by dynamic partition
    overwrite, one rename per hour.  A log in order of time thus rewrites an hour
    a few times only, however many batches there are.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = _latest_rows(batch).persist()
        try:
            hour = F.date_format("window_start", "yyyy-MM-dd-HH")
            hours = [r["hour"] for r in incoming.select(hour.alias("hour")).distinct().collect()]
            if not hours:
                return
            table = incoming.withColumn("hour", hour)
            current = read_output(spark, target, ", ".join(f"{n} {t}" for n, t in table.dtypes)).where(F.col("hour").isin(hours))
            merged = _latest_rows(current.select(*incoming.columns).unionByName(incoming)).withColumn("hour", hour)
            write_batch_partitions(merged.repartition("hour").checkpoint(), target, partitions=("hour",), sort=SORT)
        finally:
            incoming.unpersist()

    return write


def upsert_window_counts(log_stream: DataFrame, target: str, checkpoint: str, name: str = "serving_upsert",
                         available_now: bool = True) -> StreamingQuery:
    """Stream serving-log rows into a table with one current total per key."""
    from clickpulse.session import checkpoint_root, ensure_checkpoint_dir

    ensure_checkpoint_dir(log_stream.sparkSession, checkpoint_root(log_stream.sparkSession))
    return start(log_stream, checkpoint, name, "append", upsert_writer(target), available_now=available_now)


LATE_SCHEMA = ("msg_id bigint, event_time timestamp, page_url string, window_end timestamp, "
               "threshold timestamp, batch_id bigint")


def read_output(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A job's output table, empty with the given schema when no batch has written rows yet.

    Spark itself looks for the path, in whatever store it is.  Only a path
    that does not exist counts as empty; any other failure is raised.
    """
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def read_batch(spark: SparkSession, path: str, ddl: str, batch_id: int | None) -> DataFrame:
    """The rows that one batch wrote to a table partitioned by batch id; none if it wrote nothing.

    Only that batch's own folder is listed, so it takes no longer after many batches.
    """
    rows = read_output(spark, f"{path}/batch_id={batch_id}", ddl)
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


ALERT_SCHEMA = "window_start timestamp, page_url string, click_count bigint, prev_count bigint, batch_id bigint"


CLOSED_SCHEMA = "window_start timestamp, window_end timestamp, page_url string, click_count bigint, batch_id bigint"


def drop_alert_writer(closed_path: str, alerts_path: str, ratio: float = 0.5,
                      min_prev: int = 10) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer raising drop alerts from final per-minute totals.

    A batch holds the minutes that the watermark has just closed, all later
    than those of earlier batches.  They are stored under the batch id and
    compared minute over minute, absent minutes as zero; of earlier batches
    only the newest closed minute is needed.  Each batch hands on, beside
    ``closed_path``, which batch holds it, so that none looks through the earlier
    ones.  ``min_prev`` is at least 1.
    """
    from clickpulse.operators import series

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = serving_projection(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            _, newest = series.span(closed)
            mark = read_batch(spark, f"{closed_path}_newest", "batch_id bigint, holder bigint", batch_id - 1).select("holder").first()
            last_batch = mark[0] if mark else None
            holder = last_batch if newest is None else batch_id
            now = spark.createDataFrame([(batch_id, holder)], "batch_id bigint, holder bigint")
            write_batch_partitions(now, f"{closed_path}_newest", partitions=("batch_id",), sort=())
            if newest is None:
                return
            write_batch_partitions(closed, closed_path, partitions=("batch_id",), sort=SORT)
            before = read_batch(spark, closed_path, CLOSED_SCHEMA, last_batch)
            _, seen = series.span(before)
            minute = series.minute_index(F.col("window_start"))
            known = closed.unionByName(before.where(minute == F.lit(seen)).select(*closed.columns))
            pairs = series.previous_minute_pairs(known, hi=newest)
            alerts = pairs.where(
                (F.col("prev_count") >= min_prev) & (F.col("click_count") <= F.lit(ratio) * F.col("prev_count"))
            ).select("window_start", "page_url", "click_count", "prev_count", F.lit(batch_id).cast("long").alias("batch_id"))
            write_batch_partitions(alerts, alerts_path, partitions=("batch_id",), sort=SORT)
        finally:
            closed.unpersist()

    return write


def critical_drop_alerts(messages: DataFrame, critical_pages: DataFrame, closed_path: str, alerts_path: str,
                         checkpoint: str, ratio: float = 0.5, min_prev: int = 10, name: str = "critical_drop_alerts",
                         available_now: bool = True, max_ahead: str | None = "1 hour") -> StreamingQuery:
    """Sharp-drop alerts on critical pages, each raised once when the watermark closes its minute.

    ``critical_pages`` (column ``page_url``) is a static table joined to the
    stream before the watermarked count, so only watched pages keep state.
    ``max_ahead`` keeps a click with a wrong clock from closing minutes that
    are still filling, which would look like drops.
    """
    clicks = punctual_clicks(messages, max_ahead).join(critical_pages.select("page_url").distinct(), "page_url")
    return start(window_counts(clicks), checkpoint, name, "append",
                 drop_alert_writer(closed_path, alerts_path, ratio, min_prev), available_now=available_now)
