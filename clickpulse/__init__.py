"""clickpulse: clickstream analytics on Spark.

Reads JSON click messages from a topic or a stored copy of one, validates
them, counts clicks per page in event-time windows under a watermark, keeps
the counts in month-partitioned tables and answers dashboard, quality,
engagement and bot-detection questions over them.  Every job is a plain
DataFrame plan, so the same functions serve batch backfills and Structured
Streaming queries.
"""

__all__ = ["session", "schema"]
