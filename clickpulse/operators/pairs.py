"""How many groups two values share, without working on a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shared_pairs(rows: DataFrame, group: Sequence[str], value: str, least: int = 2, part_values: int = 256) -> DataFrame:
    """Pairs of values ``a < b`` found together in at least ``least`` groups, and in how many: ``shared``.

    Rows with a null group or value count for nothing.  Values in fewer than
    ``least`` groups cannot be part of such a pair and leave first.  A group's
    values are dealt to parts of about ``part_values``, and each part meets the
    whole group in a task of its own.
    """
    distinct = rows.select(*group, value).distinct()
    common = distinct.groupBy(value).agg(F.count(F.lit(1)).alias("_groups")).where(F.col("_groups") >= least)
    kept = distinct.join(common.select(value), value)
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*group)) / F.lit(part_values))
    dealt = kept.select(*group, value, parts.cast("int").alias("_parts"))
    left = dealt.select(*group, F.pmod(F.xxhash64(value), F.col("_parts")).cast("int").alias("_part"), F.col(value).alias("a"))
    right = dealt.select(*group, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col(value).alias("b"))
    met = left.join(right, [*group, "_part"]).where(F.col("a") < F.col("b"))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least)
