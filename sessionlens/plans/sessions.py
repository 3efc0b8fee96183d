"""Jobs that build, stitch and roll up sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.constants import (DEFAULT_STITCH_GAP_S, DEFAULT_TIMEOUT_S, PAGE_COLUMNS,
                                   REQUEST_COLUMNS, SESSION_COLUMNS)
from sessionlens.operators import filters, flow, metrics, sessionize, stitching
from sessionlens.plans.logs import requests, saved_requests
from sessionlens.session import run_dir
from sessionlens.sources import sessions as session_io
from sessionlens.sources.sinks import write_report
from sessionlens.sources.tables import read_table

LOCAL_SESSION_COLUMNS = ("user_id", "session_start", "duration_s", "bytes", "ip", "pageviews", "variety",
                         "landing_page", "device", *PAGE_COLUMNS, "user_agent")
STITCHED_COLUMNS = (*SESSION_COLUMNS, "sessions")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_history")


def assign_sessions(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Saved requests numbered into per-user sessions."""
    rq = saved_requests(spark, data_dir).select(*REQUEST_COLUMNS)
    return sessionize.assign_sessions(rq, ["user_id"], timeout).select(*REQUEST_COLUMNS, "session_seq")


def sessions(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """One row per session of the saved requests (the cluster session layout)."""
    rq = saved_requests(spark, data_dir)
    return sessionize.build_sessions(rq, ["user_id"], timeout).select(*SESSION_COLUMNS)


def session_page_counts(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Views of every page category per session."""
    return sessionize.session_page_counts(saved_requests(spark, data_dir), ["user_id"], timeout).select(
        "user_id", "session_start", "page", "views")


def sessions_compact(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Compact sessions of the saved requests with the exact profile rule."""
    s = sessionize.build_sessions(saved_requests(spark, data_dir), ["user_id"], timeout, exact_profile=True)
    return s.select("user_id", "session_start", "duration_s", "bytes", *PAGE_COLUMNS, "pageviews")


def local_sessions(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S,
                   pageviews: DataFrame | None = None) -> DataFrame:
    if pageviews is None:
        pageviews = filters.filter_pageviews(requests(spark, data_dir, strict=True))
    return sessionize.build_pageview_sessions(pageviews, ["user_id"], timeout)


def sessions_pageview_only(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Local sessions of strictly parsed pageviews (raw user ids)."""
    return local_sessions(spark, data_dir, timeout).select(*LOCAL_SESSION_COLUMNS)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user first session, pageviews, sessions and duration of local sessions."""
    return metrics.user_activity(local_sessions(spark, data_dir))


def session_csv_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write local sessions as a report with one header; return its rows (short landing page)."""
    rows = session_io.csv_report_lines(local_sessions(spark, data_dir)).checkpoint(eager=True)
    write_report(rows, target or f"{run_dir(spark, 'session_csv_report')}/report")
    return rows.select("msisdn", "session_start", "duration", "bytes", "ip", "pageviews", "variety",
                       "landing", "device", "useragent")


def session_csv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenated local session reports as one typed table."""
    return session_io.session_csv_union(read_table(spark, data_dir, "report_lines"))


def daily_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions collapsed per user and start day, durations added."""
    return stitching.daily_user_rollup(history(spark, data_dir))


def stitch_sessions_by_start(spark: SparkSession, data_dir: str, gap: int = DEFAULT_STITCH_GAP_S) -> DataFrame:
    """Stored sessions stitched into groups measured from the group's first start."""
    return stitching.stitch_sessions(history(spark, data_dir), gap, by="start").select(*STITCHED_COLUMNS)


def stitch_sessions_by_end(spark: SparkSession, data_dir: str, gap: int = DEFAULT_STITCH_GAP_S) -> DataFrame:
    """Stored sessions stitched while they start before the first session's end plus the gap."""
    return stitching.stitch_sessions(history(spark, data_dir), gap, by="end").select(*STITCHED_COLUMNS)


def page_flow(spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Moves between page categories within the sessions of saved requests, with entries and exits."""
    return flow.page_flow(saved_requests(spark, data_dir), ["user_id"], timeout)
