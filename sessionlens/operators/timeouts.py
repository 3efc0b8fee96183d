"""Compare idle timeouts on archived requests before one of them is changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compare_session_timeouts(archived: DataFrame, timeouts: Sequence[int] = (1200, 1800)) -> DataFrame:
    """Sessions and their durations per carrier-day under each of several idle timeouts (seconds).

    ``archived`` has a row per request: carrier_id, log_date, user_id, epoch_s.  Returns
    (carrier_id, log_date, timeout_s, sessions, duration_s, avg_duration_s), the mean truncated.

    All timeouts are judged in one pass over the idle gaps of each user's day.  Requests less than
    the shortest timeout apart share a session under every one, so they are merged first, before
    the shuffle, and a hot user's day has no more rows than it has such spans.
    """
    timeouts = sorted({int(x) for x in timeouts})
    scope = ["carrier_id", "log_date", "user_id"]
    spans = archived.groupBy(*scope, F.floor(F.col("epoch_s") / (timeouts[0] + 1)).alias("span")).agg(
        F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"))
    gap = F.col("first") - F.lag("last").over(Window.partitionBy(*scope).orderBy("span"))
    gaps = spans.select(*scope[:2], (F.col("last") - F.col("first")).alias("inside"), gap.alias("gap"))
    per_timeout = [F.struct(
        F.lit(x).cast("bigint").alias("timeout_s"),
        F.count_if(F.col("gap").isNull() | (F.col("gap") > x)).alias("sessions"),
        F.sum(F.col("inside") + F.when(F.col("gap") <= x, F.col("gap")).otherwise(0)).alias("duration_s")) for x in timeouts]
    return (gaps.groupBy("carrier_id", "log_date").agg(F.array(*per_timeout).alias("t"))
            .select("carrier_id", "log_date", F.inline("t"))
            .withColumn("avg_duration_s", F.expr("duration_s div sessions")))
