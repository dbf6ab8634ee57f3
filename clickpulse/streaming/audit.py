"""Checks a running count against the table it serves, from the count's own saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``window_start``, ``page_url`` and ``saved_count`` of all windows that the counting job still holds.

    The state is that after the job's last finished batch, whether it runs or not.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        F.col("key.window.start").alias("window_start"), "key.page_url", F.col("value.count").alias("saved_count")
    )


def count_differences(spark: SparkSession, checkpoint: str, served: DataFrame) -> DataFrame:
    """Open windows whose served ``click_count`` is not the saved one; 0 where nothing is served.

    ``served`` has one row per window and page.  A difference means that a
    batch was counted but its write was lost.
    """
    totals = served.select("window_start", "page_url", F.col("click_count").alias("served_count"))
    both = saved_totals(spark, checkpoint).join(totals, ["window_start", "page_url"], "left")
    both = both.withColumn("served_count", F.coalesce("served_count", F.lit(0).cast("bigint")))
    return both.where("saved_count <> served_count")
