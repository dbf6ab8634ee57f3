"""How many time spans overlap at once, hour by hour, without one task sweeping over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import checkpointed


def peak_per_hour(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``hour_start``, ``peak`` and ``peak_at`` for each hour that a span touches; both ends belong to a span.

    The number of open spans can only be highest where one starts, or at an
    hour's start.  Starts and ends are summed per moment, then swept minute by
    minute; one row per minute carries the number of open spans on.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = F.date_trunc("hour", start), F.date_trunc("hour", end)
    full_hours = F.when(first < last, F.sequence(first + hour, last, hour)).otherwise(F.array().cast("array<timestamp>"))

    def moment(at, opened: int, closed: int, counts: bool) -> F.Column:
        return F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), F.lit(counts).alias("counts"))

    ends = F.array(moment(F.col(start), 1, 0, True), moment(F.col(end), 0, 1, False))
    moments = spans.select(F.inline(F.concat(ends, F.transform(full_hours, lambda h: moment(h, 0, 0, True)))))
    moments = checkpointed(moments.groupBy("at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("counts").alias("counts")
    ).withColumn("minute", F.date_trunc("minute", "at")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("minute").agg(F.sum(F.col("opened") - F.col("closed")).alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open")
    )
    here = Window.partitionBy("minute").orderBy("at")
    opened = F.sum("opened").over(here.rowsBetween(Window.unboundedPreceding, 0))
    closed = F.coalesce(F.sum("closed").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    swept = moments.withColumn("within", opened - closed).where("counts").join(carried, "minute")
    now = F.struct((F.col("open") + F.col("within")).alias("peak"), (-F.unix_micros("at")).alias("early"))
    best = swept.groupBy(F.date_trunc("hour", "at").alias("hour_start")).agg(F.max(now).alias("best"))
    return best.select("hour_start", "best.peak", F.timestamp_micros(-F.col("best.early")).alias("peak_at"))
