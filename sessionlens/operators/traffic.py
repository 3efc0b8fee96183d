"""Hourly traffic beside what is usual at that hour, which shows outages and missing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.session import materialize


def hourly_traffic(requests: DataFrame, days: int = 7) -> DataFrame:
    """Requests per carrier, date and hour, beside the median of that hour on the ``days`` dates before.

    ``requests`` has carrier_id and ts.  Returns (carrier_id, date, hour, requests, usual_requests)
    for every carrier, every date on which any carrier has a request, and each of the 24 hours, so a
    silent hour shows as 0.  Earlier dates without any request are left out of the median, which is
    null where none is left.  Everything after the first count runs on one row per carrier and hour.
    """
    counts = materialize(requests.groupBy("carrier_id", F.col("ts").cast("date").alias("date"), F.hour("ts").alias("hour")).agg(
        F.count("*").alias("requests")), "hourly-requests")
    dates = counts.select(F.collect_set("date").alias("dates")).scalar()
    silent = (counts.select("carrier_id").distinct().select("carrier_id", F.explode(dates).alias("date"))
              .select("carrier_id", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(0).alias("requests")))
    hours = counts.union(silent).groupBy("carrier_id", "date", "hour").agg(F.sum("requests").alias("requests"))
    before = Window.partitionBy("carrier_id", "hour").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    seen = hours.withColumn("seen", F.sort_array(F.collect_list("requests").over(before)))
    n = F.size("seen")
    middle = (F.get("seen", F.floor((n - 1) / 2).cast("int")) + F.get("seen", F.floor(n / 2).cast("int"))) / 2
    return seen.select("carrier_id", "date", "hour", "requests", F.when(n > 0, middle).alias("usual_requests"))
