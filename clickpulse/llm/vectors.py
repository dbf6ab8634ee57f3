"""Vectors as whole numbers, for results that are exact however the work is split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 1 << 25  # of a scaled component; sums of products of 2,048 such components still fit 64 bits


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column) -> Column:
    """``floor(1024 * x)`` of each component; beyond ``LARGEST`` either way they count as that."""
    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    return F.transform(vector, whole)
