"""Aggregates of sessions and pageviews with stated error bounds, one method at every size.

* Distinct users per carrier-day come from HyperLogLog sketches with 2**14 registers:
  exact for small groups, within about 1% for large ones.
* Duration quantiles are taken from counts per distinct duration, of which a
  carrier has few, and are exact nearest ranks.
* Pageviews per day and page are counted with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
SKETCH_BITS = 14


def approx_unique_users(sessions: DataFrame, keys: Sequence[str] = ("carrier_id", "log_date"),
                        bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct users per partition."""
    return sessions.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(bits))).alias("users_estimate"))


def approx_duration_quantiles(sessions: DataFrame, probs: Sequence[float] = QUANTILES) -> DataFrame:
    """Duration at the rank nearest to ``q * n`` per carrier, one row per probability."""
    counts = sessions.groupBy("carrier_id", "duration_s").agg(F.count(F.lit(1)).alias("_n"))
    carrier = Window.partitionBy("carrier_id")
    upto = counts.select("carrier_id", "duration_s",
                         F.sum("_n").over(carrier.orderBy("duration_s")).alias("_upto"),
                         F.sum("_n").over(carrier).alias("_all"))
    ranked = upto.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    rank = F.greatest(F.lit(1), F.floor(F.col("q") * F.col("_all") + F.lit(0.5)))
    return (ranked.where(F.col("_upto") >= rank).groupBy("carrier_id", "q")
            .agg(F.min("duration_s").cast("bigint").alias("duration_s")))


def approx_top_pages(requests_with_page: DataFrame) -> DataFrame:
    """Pageviews of every page per day."""
    pv = requests_with_page.where(F.col("page").isNotNull()).withColumn("date", F.to_date("ts"))
    return pv.groupBy("date", "page").agg(F.count(F.lit(1)).alias("views_estimate"))
