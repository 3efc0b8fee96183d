"""Jobs over stored sessions: dashboard metrics, segments, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import approx, behaviour, concurrency, forecast, metrics, ranking, retention
from sessionlens.sources import sessions as session_io
from sessionlens.sources.sinks import replace_table
from sessionlens.sources.tables import read_table

SEGMENT_SESSION_COLUMNS = ("carrier_id", "log_date", "user_id", "session_start", "duration_s", "bytes",
                           "pageviews", "landing_page", "user_agent", "ip")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_history")


def segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_members")


def session_scan(spark: SparkSession, data_dir: str, carrier_id: str | None = None, dates=None) -> DataFrame:
    """Metric columns of the stored sessions of a carrier and period."""
    return session_io.session_scan(history(spark, data_dir), carrier_id, dates)


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per start date, in date order."""
    return metrics.sessions_per_day(history(spark, data_dir))


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct session users."""
    return metrics.unique_users(session_scan(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user."""
    return metrics.sessions_per_user(history(spark, data_dir))


def session_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and integer means."""
    return metrics.session_averages(session_scan(spark, data_dir))


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions of the uploaded segment's users."""
    return metrics.segment_sessions(history(spark, data_dir), segment(spark, data_dir)).select(
        *SEGMENT_SESSION_COLUMNS)


def segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session averages over the segment's sessions."""
    return metrics.session_averages(metrics.segment_sessions(history(spark, data_dir), segment(spark, data_dir)))


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct segment users with a session."""
    return metrics.segment_coverage(segment(spark, data_dir), history(spark, data_dir))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and mean duration per landing page category, carrier and month."""
    return metrics.landing_page_report(history(spark, data_dir))


def metric_totals(spark: SparkSession, data_dir: str, column: str = "bytes") -> DataFrame:
    """Per-user sums of a session column plus a grand total."""
    return metrics.metric_totals(history(spark, data_dir), column)


def monthly_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows per carrier and month."""
    return metrics.monthly_session_count(history(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions per carrier, month and duration band, empty bands as zero."""
    return metrics.session_duration_histogram(history(spark, data_dir))


def top_users_by_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most sessions."""
    per_user = metrics.sessions_per_user(history(spark, data_dir))
    return ranking.top_k(per_user, [F.desc("sessions"), F.asc("user_id")], k).select(
        "rank", "user_id", "sessions")


# A top-k list of at most this many users is broadcast to pick their sessions.
MAX_BROADCAST_RANKED = 100_000


def top_user_sessions(spark: SparkSession, data_dir: str, min_pageviews: int = 0,
                      limit: int | None = None) -> DataFrame:
    """Users by total pageviews, each with its sessions in time order."""
    h = history(spark, data_dir)
    totals = h.groupBy("user_id").agg(F.sum("pageviews").alias("total_pageviews")).where(
        F.col("total_pageviews") >= F.lit(int(min_pageviews)))
    order = [F.desc("total_pageviews"), F.asc("user_id")]
    if limit is not None:
        ranked = ranking.top_k(totals, order, limit, rank="user_rank")
        if limit <= MAX_BROADCAST_RANKED:
            ranked = F.broadcast(ranked)
    else:
        ranked = ranking.numbered_sort(totals, order, seq="user_rank").withColumn(
            "user_rank", F.col("user_rank").cast("int"))
    out = h.join(ranked, "user_id", "inner")
    return out.select("user_rank", "user_id", "total_pageviews", "session_start", "duration_s", "bytes",
                      "pageviews", "landing_page").orderBy("user_rank", "session_start", "duration_s")


def session_preview(spark: SparkSession, data_dir: str, carrier_id: str | None = None, dates=None,
                    n: int = 5) -> DataFrame:
    """The first n sessions of a carrier and period."""
    h = session_io.restrict_sessions(history(spark, data_dir), carrier_id, dates)
    order = [F.col(c) for c in ("session_start", "user_id", "duration_s", "bytes", "landing_page", "ip",
                                "user_agent")]
    return ranking.top_k(h, order, n, rank="seq").select(
        "seq", "carrier_id", "log_date", "user_id", "session_start", "duration_s", "bytes", "pageviews",
        "landing_page")


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per carrier and day."""
    return approx.approx_unique_users(history(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles per carrier."""
    return approx.approx_duration_quantiles(history(spark, data_dir))


def metric_table_sink(spark: SparkSession, data_dir: str, table: str = "sessions_per_day") -> DataFrame:
    """Replace the sessions-per-day catalog table and read it back."""
    return replace_table(spark, metrics.sessions_per_day(history(spark, data_dir)), table)


DASHBOARD_METRICS = ("sessions", "unique_users", "avg_duration_s", "avg_minutes", "avg_bytes",
                     "avg_pageviews", "segment_sessions", "segment_avg_duration_s", "segment_avg_minutes",
                     "segment_avg_bytes", "segment_avg_pageviews", "segment_coverage_pct")


def session_dashboard(spark: SparkSession, data_dir: str, carrier_id: str | None = None, dates=None,
                      table: str = "sessions_per_day", top_users_table: str | None = "top_users_by_sessions"
                      ) -> DataFrame:
    """The dashboard: per-day table, unique users, top users, averages and the segment.

    Side effects: the sessions-per-day catalog table is replaced, and the top
    10 users by sessions are written as a catalog table.
    """
    h = session_io.restrict_sessions(history(spark, data_dir), carrier_id, dates)
    seg = segment(spark, data_dir)
    replace_table(spark, metrics.sessions_per_day(h), table)
    if top_users_table:
        top = ranking.top_k(metrics.sessions_per_user(h), [F.desc("sessions"), F.asc("user_id")], 10)
        replace_table(spark, top.select("rank", "user_id", "sessions"), top_users_table)
    avg = metrics.session_averages(h)
    seg_avg = metrics.session_averages(metrics.segment_sessions(h, seg)).select(
        *[F.col(c).alias(f"segment_{c}") for c in
          ("sessions", "avg_duration_s", "avg_minutes", "avg_bytes", "avg_pageviews")])
    users = metrics.unique_users(h).withColumnRenamed("users", "unique_users")
    cov = metrics.segment_coverage(seg, h).select(F.col("coverage_pct").alias("segment_coverage_pct"))
    wide = avg.select("sessions", "avg_duration_s", "avg_minutes", "avg_bytes", "avg_pageviews",
                      users.scalar().alias("unique_users"),
                      *[seg_avg.select(c).scalar().alias(c) for c in seg_avg.columns],
                      cov.scalar().alias("segment_coverage_pct"))
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in DASHBOARD_METRICS
    ])).alias("_m")).select("_m.metric", "_m.value")


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at once per carrier and day, and when."""
    return concurrency.peak_concurrent_sessions(history(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each weekly cohort come back in later weeks, per carrier."""
    return retention.weekly_retention(history(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Users grouped by the pages they use."""
    return behaviour.behaviour_clusters(history(spark, data_dir), k)


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's chance of coming back within the next seven days."""
    return forecast.return_forecast(history(spark, data_dir))
