"""Positions and running values in a global order, computed without one task.

A window with no partition key would pull every row into a single task.
Instead the rows are range-partitioned on the order column; each partition
works on its own slice and a table with one row per partition (its size is
the partition count, chosen here) carries what earlier slices contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root, ensure_checkpoint_dir


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return int(parts)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_slices(df: DataFrame, order_col: str, parts: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order_col`` with its slice number in ``_slice``."""
    return df.repartitionByRange(_parts(df, parts), order_col).withColumn("_slice", F.spark_partition_id())


def with_ordinal(df: DataFrame, order_col: str, name: str = "ordinal", parts: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order (values unique).

    One range shuffle; inside a sorted slice the position is the row index
    that ``monotonically_increasing_id`` encodes in its low 33 bits, and the
    slice offsets come from a table with one row per slice.  The sliced rows
    are checkpointed once, so slice sizes and positions come from the same
    materialised partitioning (adaptive execution may otherwise coalesce
    two evaluations differently), and a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark))
    sliced = range_slices(df, order_col, parts).sortWithinPartitions(order_col)
    ranked = sliced.withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    ranked = ranked.checkpoint()
    sizes = ranked.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_slice")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_slice", "_pos", "_offset")
    )


def with_prior_max(df: DataFrame, order_col: str, value_col: str, name: str, parts: int | None = None) -> DataFrame:
    """Add the greatest ``value_col`` over all rows strictly before each row."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark))
    sliced = range_slices(df, order_col, parts).checkpoint()
    before_in_slice = Window.partitionBy("_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_in_slice", F.max(value_col).over(before_in_slice))
    slice_max = local.groupBy("_slice").agg(F.max(value_col).alias("_m"))
    prefix = slice_max.select(
        "_slice",
        F.max("_m").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return (
        local.join(F.broadcast(prefix), "_slice")
        .withColumn(name, F.greatest("_before", "_in_slice"))
        .drop("_slice", "_in_slice", "_before")
    )
