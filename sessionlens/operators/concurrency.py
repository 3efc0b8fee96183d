"""How many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.timecols import epoch_seconds
from sessionlens.session import materialize


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per carrier and start date, the most sessions open at a moment when one starts, and the earliest such moment.

    A session is open from ``session_start`` for ``duration_s`` seconds, both ends included; one
    without a duration, or with a negative one, is open for an instant.  Repeated rows count
    each time; sessions without a start are left out.

    Starts and ends are first summed up per instant.  Running counts are then taken within
    hours, to which the sessions still open from earlier hours are added, so the largest sort
    holds one carrier's instants of an hour however many sessions it has.
    """
    length = F.greatest(F.coalesce("duration_s", F.lit(0)), F.lit(0))
    end = F.col("session_start") + F.expr("INTERVAL '1' SECOND") * length
    events = (sessions.where(F.col("session_start").isNotNull())
              .select("carrier_id", F.explode(F.array(
                  F.struct(F.col("session_start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                  F.struct(end.alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e"))
              .groupBy("carrier_id", F.floor(epoch_seconds(F.col("e.at")) / 3600).alias("hour"), F.col("e.at").alias("at"))
              .agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed")))
    events = materialize(events, "session-events")

    by_hour = Window.partitionBy("carrier_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("carrier_id", "hour").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"))
             .select(F.col("carrier_id").alias("_carrier"), F.col("hour").alias("_hour"),
                     F.coalesce(F.sum("change").over(by_hour), F.lit(0)).alias("carried")))
    within = Window.partitionBy("carrier_id", "hour").orderBy("at")
    # A session that ends at an instant is still open then.
    opened = F.sum("opened").over(within.rowsBetween(Window.unboundedPreceding, 0))
    closed = F.coalesce(F.sum("closed").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = events.withColumn("here", opened - closed).where("opened > 0")
    counted = counted.join(hours, F.col("carrier_id").eqNullSafe(F.col("_carrier")) & (F.col("hour") == F.col("_hour")))
    top = F.min(F.struct((-F.col("here") - F.col("carried")).alias("most"), "at"))
    return (counted.groupBy("carrier_id", F.col("at").cast("date").alias("date")).agg(top.alias("top"))
            .select("carrier_id", "date", (-F.col("top.most")).alias("peak_sessions"), F.col("top.at").alias("peak_at")))
