import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def message_rows(payloads, start_ts="2026-03-31 12:00:00"):
    """Rows shaped like the stored topic for a list of payloads (bytes, str or None)."""
    import datetime as dt

    base = dt.datetime.fromisoformat(start_ts)
    rows = []
    for i, p in enumerate(payloads, start=1):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((i, "web-clicks", 0, i - 1, None, value, base + dt.timedelta(seconds=i)))
    return rows


MESSAGE_DDL = (
    "msg_id bigint, topic string, topic_partition int, msg_offset bigint, msg_key binary, "
    "value binary, broker_ts timestamp"
)


def messages_df(spark, payloads, start_ts="2026-03-31 12:00:00"):
    return spark.createDataFrame(message_rows(payloads, start_ts), MESSAGE_DDL)
