"""Stored tables: the click topic copy, the serving log, catalog and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored below ``root``."""
    return spark.read.parquet(table_path(root, name))


def click_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_messages")


def window_counts_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_counts_log")


def page_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_catalog")


def reviewed_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviewed_users")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")
