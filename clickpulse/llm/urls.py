"""Allow and block rules for URLs, matched by a sorted sweep.

A host with its labels in reverse, ``com.example.www.``, begins with the
reversed name of every domain above it, so a rule for a domain covers one
interval of sorted hosts, and the intervals of different rules are nested or
apart.  Rules and pages are sorted together; each place where an interval
begins or ends carries the stack of rules active from there on, and a page
takes the longest rule of the stack whose path its own path starts with.

The sweep runs in range slices, split within a host where needed, so a host
with a third of all pages is spread over tasks.  Only DataFrame functions are
used.  Null URLs, and those without ``://``, have an empty host and path.  The
stack of one host has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored

_STACK = "array<struct<length:int,rule:string,verdict:string,path:string>>"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host (user and port included) and path without query or fragment."""
    rest = F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)
    host = lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes: (key, kind, stack), kind 0 for an end and 1 for a beginning.

    ``rules`` has host, path and verdict; rows with a null host are left out,
    and of equal rules with different verdicts ``block`` wins.
    """
    known = rules.where("host is not null").select(
        reversed_host(lower_ascii(F.col("host"))).alias("key"),
        F.struct(
            F.length(F.concat("host", F.coalesce("path", F.lit("")))).alias("length"),
            F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
            "verdict",
            F.coalesce("path", F.lit("")).alias("path"),
        ).alias("entry"),
    ).distinct()
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit("."))
    )
    nested = (
        known.select("key").distinct().select("key", F.explode(above).alias("above"))
        .join(known.select(F.col("key").alias("above"), "entry"), "above")
        .groupBy("key")
        .agg(
            F.collect_list("entry").alias("inside"),
            F.collect_list(F.when(F.col("above") != F.col("key"), F.col("entry"))).alias("outside"),
        )
    )
    begins = nested.select("key", F.lit(1).alias("kind"), F.col("inside").alias("stack"))
    # All keys of the interval start with "com.example."; the next possible one is "com.example/".
    after = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return begins.unionByName(nested.select(after.alias("key"), F.lit(0).alias("kind"), F.col("outside").alias("stack")))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Each page's id, host, path, deciding ``rule`` (null if none fits) and ``verdict``."""
    host, path = url_parts(F.col(quoted(url_col)))
    asked = pages.select(F.col(quoted(id_col)).alias("id"), host.alias("host"), path.alias("path"))
    asked = asked.select("*", reversed_host(F.col("host")).alias("key"), F.lit(2).alias("kind"), F.xxhash64("id", "path").alias("spread"))
    events = rule_events(rules).withColumn("spread", F.lit(0).cast("bigint"))
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    swept = stored(
        asked.unionByName(events, allowMissingColumns=True)
        .repartitionByRange(slices, "key", "kind", "spread")
        .withColumn("slice", F.spark_partition_id()),
        "urls",
    )
    # The stack with which each slice begins: the last one set before it.
    last = swept.where("kind < 2").groupBy("slice").agg(F.max_by("stack", F.struct("key", "kind")).alias("stack"))
    last = swept.select("slice").distinct().join(last, "slice", "left")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    entering = last.select("slice", F.last("stack", ignorenulls=True).over(earlier).alias("entering"))
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(sweep), "entering", F.array().cast(_STACK))
    best = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    return (
        swept.join(entering, "slice")
        .withColumn("active", active)
        .where("kind = 2")
        .withColumn("best", best)
        .select(
            F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        )
    )
