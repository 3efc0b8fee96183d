"""Session metrics: counts, integer means, segments, totals and histograms.

Each is one ``agg`` over session or request rows, so Spark aggregates
partially on every partition and shuffles at most one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.pages import page_of_path

from sessionlens.constants import UNKNOWN_USER


def _div(num: str, den: str) -> Column:
    """Truncating integer division of two long columns (null on zero)."""
    return F.expr(f"`{num}` div nullif(`{den}`, 0)")


def session_averages(sessions: DataFrame) -> DataFrame:
    """Session count and truncated integer means; minutes from the truncated mean.

    Zero-length sessions count.  Empty input gives 0 sessions and null means.
    """
    agg = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_s").alias("_dur"),
        F.sum("bytes").alias("_bytes"),
        F.sum("pageviews").alias("_pv"),
    )
    avg_dur = _div("_dur", "sessions")
    return agg.select(
        "sessions",
        avg_dur.alias("avg_duration_s"),
        F.round(avg_dur / F.lit(60.0), 2).alias("avg_minutes"),
        _div("_bytes", "sessions").alias("avg_bytes"),
        _div("_pv", "sessions").alias("avg_pageviews"),
    )


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Sessions per calendar date of ``session_start``, in date order."""
    return (sessions.groupBy(F.to_date("session_start").alias("date"))
            .agg(F.count(F.lit(1)).alias("num_sessions")).orderBy("date"))


def unique_users(sessions: DataFrame) -> DataFrame:
    """The exact number of distinct ``user_id`` values."""
    return sessions.agg(F.count_distinct("user_id").alias("users"))


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    """Session rows per user."""
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))


def segment_members(segment: DataFrame) -> DataFrame:
    """Distinct segment ids, compared exactly (no trimming or case folding)."""
    return segment.select("user_id").distinct()


def segment_sessions(sessions: DataFrame, segment: DataFrame) -> DataFrame:
    """Sessions whose user is in the segment; each session row at most once.

    A left-semi join: duplicate segment entries never multiply sessions, and
    Spark picks broadcast or shuffle by the segment's measured size.
    """
    return sessions.join(segment.select("user_id"), "user_id", "left_semi")


def segment_coverage(segment: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct segment users, those with a session, and their percentage."""
    members = segment_members(segment)
    seen = sessions.select("user_id").distinct().withColumn("_active", F.lit(True))
    counts = members.join(seen, "user_id", "left").agg(
        F.count(F.lit(1)).alias("segment_users"),
        F.count_if(F.coalesce(F.col("_active"), F.lit(False))).alias("active_users"))
    return counts.select(
        "segment_users", "active_users",
        (F.lit(100.0) * F.col("active_users") / F.nullif(F.col("segment_users"), F.lit(0))).alias("coverage_pct"),
    )


def metric_totals(sessions: DataFrame, column: str = "bytes") -> DataFrame:
    """Per-user sums of a numeric session column, plus one grand-total row."""
    return sessions.rollup("user_id").agg(
        F.sum(column).cast("bigint").alias("total"),
        F.grouping("user_id").alias("_g"),
    ).select("user_id", "total", (F.col("_g") == 1).alias("is_total"))


# Session duration bands (upper bounds in seconds, exclusive) and their labels;
# durations of an hour or more fall in the last band.
DURATION_BANDS = ((1, "0s"), (60, "<1m"), (300, "<5m"), (1800, "<30m"), (3600, "<60m"))
LAST_BAND = ">=60m"


def duration_band(duration_s: Column) -> Column:
    """The label of the duration band a session falls in."""
    out = F.when(duration_s < F.lit(DURATION_BANDS[0][0]), F.lit(DURATION_BANDS[0][1]))
    for upper, label in DURATION_BANDS[1:]:
        out = out.when(duration_s < F.lit(upper), F.lit(label))
    return out.otherwise(F.lit(LAST_BAND))


def session_duration_histogram(sessions: DataFrame) -> DataFrame:
    """Session rows per carrier, month of the partition date and duration band.

    Every band appears for every carrier-month, with zero where no session
    falls in it: the band list is a fixed literal crossed with the (small)
    set of carrier-months after aggregation.
    """
    labels = [label for _, label in DURATION_BANDS] + [LAST_BAND]
    counts = sessions.groupBy("carrier_id", F.trunc("log_date", "month").alias("month"),
                              duration_band(F.col("duration_s")).alias("band")).agg(
        F.count(F.lit(1)).alias("sessions"))
    months = counts.select("carrier_id", "month").distinct()
    grid = months.select("carrier_id", "month", F.explode(F.array(*[F.lit(x) for x in labels])).alias("band"))
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("band")).cast("int")
    return grid.join(counts, ["carrier_id", "month", "band"], "left").select(
        "carrier_id", "month", order.alias("band_order"), "band",
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"))


def monthly_session_count(sessions: DataFrame) -> DataFrame:
    """Session rows per carrier and month of the partition date."""
    return sessions.groupBy("carrier_id", F.trunc("log_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"))


def landing_page_report(sessions: DataFrame) -> DataFrame:
    """Sessions and mean duration per landing page category, carrier and month of the partition date.

    Landing pages without a category, such as assets and ``/``, count under an empty name.
    """
    page = F.coalesce(page_of_path(F.col("landing_page")), F.lit(""))
    return (sessions.groupBy("carrier_id", F.trunc("log_date", "month").alias("month"), page.alias("page"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.expr("sum(duration_s) div count(1)").alias("avg_duration_s")))


def pageviews_by_page(requests_with_page: DataFrame) -> DataFrame:
    """Pageviews per page category (null pages are not pageviews)."""
    return (requests_with_page.where(F.col("page").isNotNull())
            .groupBy("page").agg(F.count(F.lit(1)).alias("pageviews")))


def pageviews_by_hour(spark: SparkSession, requests_with_page: DataFrame) -> DataFrame:
    """A 24-row histogram of pageviews by wall-clock hour, zero hours included."""
    counts = (requests_with_page.where(F.col("page").isNotNull())
              .groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("pageviews")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("pageviews"), F.lit(0)).alias("pageviews"))


def user_activity(local_sessions: DataFrame) -> DataFrame:
    """Per user: first session start, pageviews, sessions and total duration."""
    return local_sessions.groupBy("user_id").agg(
        F.min("session_start").alias("first_seen"),
        F.sum("pageviews").alias("pageviews"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_s").alias("duration_s"),
    )


def unknown_user_share(requests: DataFrame, unknown: str = UNKNOWN_USER) -> DataFrame:
    """Total requests, those of the unknown user, and their share."""
    agg = requests.agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(F.col("user_id") == unknown).alias("unknown"))
    return agg.select("requests", "unknown",
                      (F.col("unknown") / F.nullif(F.col("requests"), F.lit(0))).alias("share"))
