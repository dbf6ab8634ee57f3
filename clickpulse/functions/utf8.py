"""Counting the bytes of a payload that are not well-formed UTF-8.

Spark decides validity on the JVM (``is_valid_utf8``); only the rare invalid
payloads reach this vectorised helper, which measures the ill-formed parts
the way the Unicode standard delimits them (each maximal ill-formed subpart
counted by its length; overlong forms and surrogates are ill-formed).
Python's UTF-8 decoder reports exactly those subparts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bad_byte_count(data) -> int | None:
    """Number of bytes outside well-formed UTF-8 sequences."""
    if data is None:
        return None
    data = bytes(data)
    total, start = 0, 0
    while True:
        try:
            data[start:].decode("utf-8")
            return total
        except UnicodeDecodeError as err:
            total += err.end - err.start
            start += err.end


def _make_udf():
    def count_bad(values: pd.Series) -> pd.Series:
        return values.map(bad_byte_count).astype("Int64")

    return F.pandas_udf(count_bad, T.LongType())


# Defined inside a factory so the worker receives the code itself and needs
# no import of this package.
bad_utf8_bytes = _make_udf()


def is_valid_utf8(value: Column) -> Column:
    """JVM-side validity check of raw bytes."""
    return F.is_valid_utf8(value.cast("string"))
