"""Group users by what they use the site for."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.constants import PAGE_COLUMNS
from sessionlens.session import materialize


def behaviour_clusters(sessions: DataFrame, k: int = 8, starts: int = 8, seed: int = 1) -> DataFrame:
    """Cluster users by the shares that the page counters have in their total: (user_id, cluster).

    Users without a counted page are left out.  The grouping with the least sum of squared
    distances out of ``starts`` seedings is taken.  If there are no more than ``k`` different
    users, each kind is a cluster of its own.

    Users with equal shares are one weighted point, so learning works on kinds of behaviour
    rather than on users.
    """
    totals = sessions.groupBy("user_id").agg(*[F.sum(x).alias(x) for x in PAGE_COLUMNS])
    total = sum((F.coalesce(x, F.lit(0)) for x in PAGE_COLUMNS[1:]), F.coalesce(PAGE_COLUMNS[0], F.lit(0)))
    users = materialize(totals.withColumn("total", total).where("total > 0").select(
        "user_id", F.array(*[F.coalesce(x, F.lit(0)) / F.col("total") for x in PAGE_COLUMNS]).alias("shares")), "user-shares")
    kinds = users.groupBy("shares").agg(F.count("*").cast("double").alias("weight"))
    kinds = materialize(kinds.withColumn("features", array_to_vector("shares")), "behaviour-kinds")
    if len(kinds.limit(k + 1).take(k + 1)) <= k:
        numbered = {tuple(x.shares): i for i, x in enumerate(kinds.select("shares").orderBy("shares").collect())}
        number = F.coalesce(*[F.when(F.col("shares") == F.array(*map(F.lit, x)), i) for x, i in numbered.items()], F.lit(0))
        return users.select("user_id", number.cast("int").alias("cluster"))
    learner = KMeans(k=k, weightCol="weight", maxIter=100, tol=1e-6, initSteps=5)
    best = max((learner.copy({learner.seed: seed + i}).fit(kinds) for i in range(starts)), key=_quality)
    grouped = best.transform(kinds).select("shares", F.col("prediction").alias("cluster"))
    return users.join(grouped, "shares").select("user_id", "cluster")


def _quality(model: KMeansModel) -> tuple[int, float]:
    """More clusters with members are better, then less distance."""
    return sum(x > 0 for x in model.summary.clusterSizes), -model.summary.trainingCost
