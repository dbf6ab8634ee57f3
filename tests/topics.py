"""Small made-up click topics, stored as one file per batch for streams to replay."""

import datetime as dt
import json
import os
import time

from clickpulse.sources.streams import MESSAGE_SCHEMA

START = dt.datetime(2026, 3, 31, 12)


def message(msg_id, user, page, event_time, broker_ts, **fields):
    payload = {"event_id": f"e{msg_id}", "user_id": user, "page_url": page, "timestamp": event_time.isoformat(), **fields}
    return (msg_id, "web-clicks", 0, msg_id, None, json.dumps(payload).encode(), broker_ts)


def stage_batch(spark, folder, n, rows):
    """Store a batch so that a folder stream reads it as the ``n``-th."""
    path = f"{folder}/b{n:03}"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(f"{path}/{f}", (time.time() - 10_000 + n,) * 2)


def counted_clicks(batches, late=lambda event_time, threshold: event_time <= threshold):
    """(batch, msg_id, user, page, event time) of the clicks that a watermarked job takes from these batches.

    The plain form of the rule: clicks over 10 minutes ahead are left out, and
    so are those ``late`` for the latest time of all batches but the last one,
    minus 2 minutes.  Also returns the final threshold.
    """
    seen, latest, taken = [], None, []
    for n, batch in enumerate(batches):
        threshold = max(seen[: n - 1], default=None) if n > 1 else None
        times = []
        for msg_id, _, _, _, _, value, broker_ts in batch:
            click = json.loads(value)
            event_time = dt.datetime.fromisoformat(click["timestamp"])
            if event_time <= broker_ts + dt.timedelta(minutes=10):
                times.append(event_time)
                if threshold is None or not late(event_time, threshold - dt.timedelta(minutes=2)):
                    taken.append((n, msg_id, click["user_id"], click["page_url"], event_time))
        latest = max([*times, *([latest] if latest else [])], default=None)
        seen.append(latest or dt.datetime.min)
    return taken, latest - dt.timedelta(minutes=2)
