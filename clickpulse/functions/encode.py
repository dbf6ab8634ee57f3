"""Shaping rows into click messages in the wire format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schema import WIRE_FIELDS


def encode_json(fields: dict[str, Column], write_nulls: bool = True) -> Column:
    """One JSON object per row with the keys in the given order.

    With ``write_nulls`` a null value is written as JSON null; otherwise the
    key is left out.
    """
    options = {"ignoreNullFields": "false" if write_nulls else "true"}
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), options)


def wire_event(columns: dict[str, Column], write_nulls: bool = True) -> Column:
    """The six wire fields, in wire order, as a JSON message text."""
    missing = set(WIRE_FIELDS) - set(columns)
    if missing:
        raise ValueError(f"missing wire fields: {sorted(missing)}")
    return encode_json({name: columns[name].cast("string") for name in WIRE_FIELDS}, write_nulls)


def weighted_assign(draw: Column, weights: Sequence[tuple[str, int]]) -> Column:
    """Category for each row in proportion to integer weights.

    ``draw`` is a non-negative integer column; it is reduced modulo the total
    weight and matched against the cumulative weights in the given order.
    """
    total = sum(w for _, w in weights)
    slot = F.pmod(draw, F.lit(total))
    expr = None
    upper = 0
    for category, weight in weights[:-1]:
        upper += weight
        cond = slot < F.lit(upper)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)
