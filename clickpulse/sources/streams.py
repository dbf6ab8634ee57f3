"""Streaming sources of click messages: a Kafka topic, or a folder of stored messages."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a stored copy of the topic (one row per message).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)


def kafka_options(servers: str, topic: str, starting: str = "earliest", max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Reader options for one topic, read from ``starting`` with an optional rate limit."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                   max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Stream of topic messages in the stored-message shape.

    Kafka metadata maps onto the stored columns; a message number is made
    from partition and offset so downstream jobs can key on it.
    """
    raw = spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, starting, max_offsets_per_trigger, min_partitions)
    ).load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("broker_ts"),
    )


def folder_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of stored messages from Parquet files arriving in ``folder``.

    Files are taken in modification-time order, ``max_files_per_trigger``
    per micro-batch, with the declared message schema (no inference).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def folder_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a Parquet table's files, whether ``path`` is a folder of them or one file.

    A folder may be partitioned; its layout then gives the partition columns.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    path = path.rstrip("/")
    stored = spark.read.schema(schema).parquet(path).inputFiles()
    if len(stored) == 1 and unquote(stored[0]).rsplit("/", 1)[-1] == path.rsplit("/", 1)[-1]:
        # Streams take folders or patterns; this pattern fits the one file alone.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
