"""Trends over weeks: user retention by cohort, and error rates beside those of the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.pages import page_of_path


def monday_of(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(date, F.weekday(date))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """How many of a carrier's users first seen in a week have a session in it and in each later week.

    Returns (carrier_id, cohort_week, weeks_later, cohort_users, users, retention_pct).  Weeks are
    those of ``session_start`` and begin on Monday.  Repeated rows change nothing; sessions
    without a start are left out.  A user is held as the set of their weeks.
    """
    week = monday_of(F.col("session_start").cast("date"))
    users = sessions.where(F.col("session_start").isNotNull()).groupBy("carrier_id", "user_id").agg(
        F.collect_set(week).alias("weeks"))
    active = users.select("carrier_id", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy("carrier_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
                             ).agg(F.count("*").alias("users"))
    # Everyone is there in the first week, which is the largest count.
    cohort = F.max("users").over(Window.partitionBy("carrier_id", "cohort_week"))
    return counted.select("carrier_id", "cohort_week", "weeks_later", cohort.alias("cohort_users"), "users",
                          (100 * F.col("users") / cohort).alias("retention_pct"))


def page_error_trend(requests: DataFrame, days: int = 7) -> DataFrame:
    """Daily requests and errors per page category, beside the error rate of the ``days`` dates before.

    Returns (date, page, requests, client_errors, server_errors, error_pct, previous_error_pct);
    ``page`` is '' for requests that are no pageview.  The earlier rate is over all requests of
    those dates together, and null where there were none.  The window runs over daily totals.
    """
    page = F.coalesce(page_of_path(F.col("path")), F.lit(""))
    daily = requests.groupBy(F.col("ts").cast("date").alias("date"), page.alias("page")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
    before = Window.partitionBy("page").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    errors = F.col("client_errors") + F.col("server_errors")
    return daily.select("date", "page", "requests", "client_errors", "server_errors",
                        (100 * errors / F.col("requests")).alias("error_pct"),
                        (100 * F.sum(errors).over(before) / F.sum("requests").over(before)).alias("previous_error_pct"))
