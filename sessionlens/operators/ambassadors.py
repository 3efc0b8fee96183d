"""Choose the few users who together reach the most people through their friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.suggestions import friend_pairs
from sessionlens.session import materialize


def choose_ambassadors(friendships: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` of ``candidates`` (a column ``id``), each the one who reaches the most new people.

    A candidate reaches themselves and all their friends.  Returns (position, user_id, reach,
    new_people, total_people) in order of choice; among equals the smaller id is chosen.  It ends
    early when nobody reaches anyone new.

    Whom each candidate reaches is stored once.  A choice is one job over it that leaves out the
    people reached so far, and only the chosen one comes to the driver.
    """
    spark = friendships.sparkSession
    ids = candidates.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    reached = materialize(friend_pairs(friendships).join(ids, "user_id").select("user_id", F.col("friend").alias("person"))
                          .union(ids.select("user_id", "user_id")), "reached-people")
    chosen: dict[str, int] = {}
    while len(chosen) < k:
        so_far = reached.where(F.col("user_id").isin(*chosen)).select("person").distinct()
        new = reached.join(so_far, "person", "left_anti") if chosen else reached
        best = new.groupBy("user_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "user_id").first()
        if best is None:
            break
        chosen[best["user_id"]] = best["n"]
    reach = dict(map(tuple, reached.where(F.col("user_id").isin(*chosen)).groupBy("user_id").count().collect()))
    rows, total = [], 0
    for position, (user, n) in enumerate(chosen.items(), 1):
        total += n
        rows.append((position, user, reach[user], n, total))
    return spark.createDataFrame(rows, "position int, user_id string, reach long, new_people long, total_people long")
