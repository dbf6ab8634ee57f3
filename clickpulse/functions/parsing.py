"""Decoding and parsing of click payloads, all as JVM-side column expressions.

Spark's JSON reader already has the leniency the topic needs: single quotes
and text after the closing brace are accepted, keys match exactly, a repeated
key keeps its last value, and a non-string value is kept as its compact JSON
text.  A corrupt-record column tells objects apart from everything else
(arrays, ``null``, junk, truncated text) in the same single parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schema import REQUIRED_FIELDS, WIRE_SCHEMA

CORRUPT = "_corrupt_record"

PARSE_SCHEMA = T.StructType(list(WIRE_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType())])

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# ISO-8601 forms accepted as event time: a date alone (midnight), or a date,
# 'T' or a space, HH:mm:ss with an optional fraction and an optional Z or
# +-HH:MM offset.  Spark's own cast is more lenient ('2026', '12:00:00'), so
# the text must match this first.  '\z' is the very end; '$' would allow a
# line break after it.
DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_LOCAL_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
ISO_OFFSET_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
ISO_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
EPOCH_SECONDS_RE = r"^\d{10}\z"
JSON_NUMBER_RE = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def decode_payload(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 passes through unchanged."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse text against the six-field schema plus the corrupt-record slot."""
    return F.from_json(text, PARSE_SCHEMA, PARSE_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when the payload was a JSON object (possibly empty)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text in UTC as a timestamp; anything else is null."""
    return F.when(text.rlike(ISO_RE), text.try_cast("timestamp"))


def present(field: Column) -> Column:
    """A required field is present when non-null and not the empty string."""
    return field.isNotNull() & (field != F.lit(""))


def is_valid(user_id: Column, page_url: Column) -> Column:
    """Validation rule: user_id and page_url present; ' ' counts as present."""
    return present(user_id) & present(page_url)


def reject_reasons(user_id: Column, page_url: Column) -> Column:
    """Comma-separated names of the required fields that failed, in order."""
    checks = {"user_id": user_id, "page_url": page_url}
    assert tuple(checks) == REQUIRED_FIELDS
    return F.concat_ws(",", *[F.when(~present(c), F.lit(name)) for name, c in checks.items()])


def timestamp_form(ts_text: Column, ts_number: Column) -> Column:
    """Shape in which the client sent its event time.

    ``ts_number`` is the same key parsed as a double, non-null only when the
    JSON value was a number.
    """
    return (
        F.when(ts_text.isNull(), F.lit("missing"))
        .when(ts_number.isNotNull() & ts_text.rlike(JSON_NUMBER_RE), F.lit("number"))
        .when(ts_text == F.lit(""), F.lit("empty"))
        .when(ts_text.rlike(DATE_RE), F.lit("date"))
        .when(ts_text.rlike(ISO_LOCAL_RE), F.lit("iso_local"))
        .when(ts_text.rlike(ISO_OFFSET_RE), F.lit("iso_offset"))
        .otherwise(F.lit("other"))
    )


def timestamp_as_number(text: Column) -> Column:
    """The payload's timestamp key read as a JSON number (null otherwise)."""
    return F.from_json(text, "timestamp double")["timestamp"]


def month_key(ts: Column) -> Column:
    """yyyymm of a timestamp as an integer partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def iso_text(ts: Column) -> Column:
    """Timestamp as wire text, microseconds, no offset (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
