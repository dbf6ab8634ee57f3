"""Folds the many small batches of a live serving table together while it is written and read.

The counting job adds a partition for every month and batch.  Compaction writes
the newest totals of a month's finished batches to a folder of its own, points the
highest of those batches at it, and then takes the others out of the table.
Each step leaves the newest total of every window in place, so readers of the
served view see the same rows before, between and after.

Files that are no longer in the table stay for readers that began earlier.  A
catalog that is made anew from the stored folders finds all old batches again;
the totals are the same, and compaction can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickpulse.schema import SERVING_SCHEMA
from clickpulse.sources.sinks import use_micros_timestamps

_COLUMNS = SERVING_SCHEMA.names


def stored_batches(spark: SparkSession, table: str) -> dict[int, list[int]]:
    """The batches of each month that the table's catalog entry lists, lowest first."""
    months: dict[int, list[int]] = {}
    for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        month, batch = [int(part.split("=")[1]) for part in partition.split("/")]
        months.setdefault(month, []).append(batch)
    return {month: sorted(batches) for month, batches in months.items()}


def compact_batches(spark: SparkSession, name: str, location: str, least_batches: int = 16, files: int = 4) -> dict[int, int]:
    """Fold the finished batches of the serving table ``name``; returns how many each compacted month had.

    ``location`` is a folder for the compacted rows, outside the table's own.
    The newest batch of all is left alone, as the job may write it again after
    a failure.  Months with fewer than ``least_batches`` others are left as they are.
    """
    use_micros_timestamps(spark)
    table = f"{name}_changes"
    months = stored_batches(spark, table)
    newest = max((batches[-1] for batches in months.values()), default=0)
    folded = {}
    for month, batches in months.items():
        finished = [b for b in batches if b < newest]
        if len(finished) < max(2, least_batches):
            continue
        rows = spark.table(table).where((F.col("month") == month) & (F.col("batch_id") <= finished[-1]))
        totals = rows.groupBy("window_start", "page_url").agg(
            F.first("window_end").alias("window_end"), F.max_by("click_count", "batch_id").alias("click_count")
        )
        path = f"{location}/{uuid.uuid4().hex}"
        totals.select(_COLUMNS).repartitionByRange(files, *_COLUMNS[::2]).sortWithinPartitions(*_COLUMNS[::2]).write.parquet(path)
        spark.sql(f"ALTER TABLE {table} PARTITION (month={month}, batch_id={finished[-1]}) SET LOCATION '{path}'")
        gone = ", ".join(f"PARTITION (month={month}, batch_id={b})" for b in finished[:-1])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {gone}")
        folded[month] = len(finished)
    return folded
