"""Schemas of the wire format, the serving table and the stored changelog."""

from pyspark.sql import types as T

# The six fields every click message carries, all as text on the wire.
WIRE_FIELDS = ("event_id", "user_id", "page_url", "ip_address", "user_agent", "timestamp")

WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in WIRE_FIELDS])

# Fields a click must carry, non-null and non-empty, to be counted.
REQUIRED_FIELDS = ("user_id", "page_url")

# Serving table of per-minute counts: one row per (window, page) and batch.
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), False),
        T.StructField("window_end", T.TimestampType(), False),
        T.StructField("page_url", T.StringType(), False),
        T.StructField("click_count", T.LongType(), False),
    ]
)

# Stored changelog: serving columns plus the partition keys.
CHANGELOG_COLUMNS = ("window_start", "window_end", "page_url", "click_count", "month", "batch_id")

# Columns of the raw message table (a stored copy of the click topic).
MESSAGE_COLUMNS = ("msg_id", "topic", "topic_partition", "msg_offset", "msg_key", "value", "broker_ts")

# Paths of the cart and of an order's confirmation.
CART_PATH, ORDER_PATH = "/cart", "/checkout/confirmation"

WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"
SESSION_GAP_SECONDS = 30 * 60
