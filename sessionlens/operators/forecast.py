"""Forecast which users come back within a week, learned from the week before."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.session import materialize

HORIZON_DAYS = 7
FEATURES = ("sessions", "recent_sessions", "idle_days")


def _history_until(end: dt.date, date: Column) -> list[Column]:
    """What is known of a user before the date ``end``: sessions, those of the last week, and days since the last."""
    known = date < F.lit(end)
    return [F.count_if(known).alias("sessions"),
            F.count_if(known & (date >= F.lit(end - dt.timedelta(HORIZON_DAYS)))).alias("recent_sessions"),
            F.datediff(F.lit(end), F.max(F.when(known, date))).alias("idle_days")]


def _shift_to_mean(scores: list[tuple[float, int]], mean: float) -> float:
    """What to add to log-odds, given with how many users have each, so that the chances have this mean."""
    users = sum(n for _, n in scores)
    low, high = -60.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        if sum(n / (1 + math.exp(-max(-500, s + middle))) for s, n in scores) < mean * users:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def return_forecast(sessions: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Each earlier user's chance of a session on ``cutoff`` or the six dates after it.

    Returns (user_id, chance) for users with a session before ``cutoff``, by default six days before
    the latest date.  Only rows before ``cutoff`` matter.  A logistic regression learns from the
    seven dates before it who came back, given each user's sessions until then.  The chances are
    then moved so that their mean is the share of users who came back in those seven dates, held
    between 1% and 99%.  Where all or none did, or nobody was there to come back, those with more
    sessions get the higher chance; without any earlier user, the mean is one half.

    The model is fitted on one weighted row per distinct history, not per user.
    """
    date = F.col("session_start").cast("date")
    if cutoff is None:
        latest = sessions.agg(F.max(date)).first()[0]
        cutoff = (latest or dt.date.today()) - dt.timedelta(HORIZON_DAYS - 1)
    start = cutoff - dt.timedelta(HORIZON_DAYS)
    users = materialize(sessions.where(date < F.lit(cutoff)).groupBy("user_id").agg(
        F.struct(*_history_until(start, date)).alias("then"), F.struct(*_history_until(cutoff, date)).alias("now"),
        F.max(date >= F.lit(start)).cast("double").alias("label")), "user-histories")

    logs = [F.log1p(F.col(x)).alias(x) for x in FEATURES]
    histories = users.where("then.sessions > 0").groupBy("then", "label").agg(F.count("*").cast("double").alias("users"))
    histories = materialize(histories.select("then.*", "label", "users").select(*logs, "label", "users"), "weighted-histories")
    seen, back = histories.agg(F.coalesce(F.sum("users"), F.lit(0.0)), F.coalesce(F.sum(F.col("users") * F.col("label")), F.lit(0.0))).first()
    weights = [1.0, 0.0, 0.0]
    if 0 < back < seen:
        table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(histories)
        weights = LogisticRegression(weightCol="users", maxIter=50, regParam=1e-4).fit(table).coefficients.toArray().tolist()

    score = sum((F.log1p(F.col(f"now.{x}")) * w for x, w in zip(FEATURES, weights)), F.lit(0.0))
    scores = users.groupBy(F.round(score, 2)).count().collect()  # bounded: scores differ by 0.01 at least
    rate = min(max(back / seen, 0.01), 0.99) if seen else 0.5
    shift = _shift_to_mean([tuple(x) for x in scores], rate)
    return users.select("user_id", (1 / (1 + F.exp(-(score + shift)))).alias("chance"))
