"""Writers for the serving table, the landed click table and published messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Microsecond timestamps get Parquet min/max statistics and so filter
# pushdown; the legacy INT96 encoding does not.
PARQUET_TIME_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def use_micros_timestamps(spark: SparkSession) -> None:
    for key, value in PARQUET_TIME_CONF.items():
        spark.conf.set(key, value)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str],
                      mode: str = "overwrite", dynamic: bool = False, parts: int | None = None) -> None:
    """Parquet partitioned by ``partition_cols``, each file sorted by ``sort_cols``.

    Rows are range-partitioned on (partitions, sort keys), so a large month
    is written by many tasks, each file holding one sorted slice, and range
    reads can skip files and row groups by their statistics.  With
    ``dynamic`` only the partitions present in ``df`` are replaced, each in
    one rename at commit.
    """
    spark = df.sparkSession
    use_micros_timestamps(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *partition_cols, *sort_cols).sortWithinPartitions(*partition_cols, *sort_cols)
    writer = ranged.write.mode(mode).partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_text_messages(df: DataFrame, path: str) -> None:
    """Publish a ``value`` column as a folder of text files, one message per line."""
    df.select("value").write.mode("overwrite").text(path)


def write_kafka_messages(df: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Publish a ``value`` column as keyless messages to a Kafka topic."""
    w = df.selectExpr("CAST(value AS BINARY) AS value").write.format("kafka")
    w = w.option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
