"""The batch pipelines: daily backfill, replay, sinks and the local campaign report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.constants import DEFAULT_STITCH_GAP_S, DEFAULT_TIMEOUT_S, PAGE_COLUMNS, SESSION_COLUMNS
from sessionlens.functions.joins import bounded_broadcast, spread
from sessionlens.functions.pages import page_of_path
from sessionlens.operators import filters, parsing, privacy, sessionize, stitching
from sessionlens.operators.traffic import hourly_traffic
from sessionlens.plans.privacy import seed_dictionary
from sessionlens.session import materialize, run_dir
from sessionlens.sources import archive, carriers, logs, sinks
from sessionlens.sources import sessions as session_io
from sessionlens.sources.tables import read_table

OUTPUT_SESSION_COLUMNS = ("carrier_id", "log_date", "user_id", "session_start", "duration_s", "bytes",
                          "pageviews", "landing_page", "user_agent", "ip")
SCOPE = ("carrier_id", "log_date", "user_id")


def _partition_frame(spark: SparkSession, parts: list) -> DataFrame:
    return spark.createDataFrame([(c, d) for c, d in parts], "carrier_id string, log_date date")


def _only(df: DataFrame, spark: SparkSession, parts: list) -> DataFrame:
    """Rows of the given carrier-days; the literal filters let the scan skip all other folders."""
    carrier_ids, days = ({x[i] for x in parts} for i in (0, 1))
    near = df.where(F.col("carrier_id").isin(*carrier_ids) & F.col("log_date").isin(*days))
    return near.join(F.broadcast(_partition_frame(spark, parts)), ["carrier_id", "log_date"], "left_semi")


def routed_lines(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Non-blank log lines of a period with their country, file day and carrier."""
    disc = logs.discover_logs(spread(logs.log_scan(read_table(spark, data_dir, "access_lines"))), period=period)
    return logs.attach_carrier(disc, carriers.carrier_dimension(read_table(spark, data_dir, "carriers")))


def accepted_per_day(parsed: DataFrame) -> dict:
    """Accepted lines per carrier-day, also of days that have rejected lines only."""
    counts = parsed.groupBy("carrier_id", "log_date").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("n"))
    return {(r["carrier_id"], r["log_date"]): r["n"] for r in counts.collect()}


def lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routed lines stored in a folder per file day, for jobs that take one day after the other."""
    path = run_dir(spark, "lines-by-day")
    lines = routed_lines(spark, data_dir)
    lines.write.partitionBy("log_date").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def request_sink(spark: SparkSession, data_dir: str, target: str | None = None,
                 period: str | None = None, by_day: DataFrame | None = None) -> DataFrame:
    """Archive a period's pseudonymized requests per carrier and day; return the archive read back.

    Every carrier-day with input lines is replaced; one whose lines are all rejected is left empty.
    With the lines stored ``by_day`` (see :func:`lines_by_day`), only the period's are read.
    """
    root = target or f"{run_dir(spark, 'request_sink')}/requests"
    if by_day is None:
        lines = routed_lines(spark, data_dir, period)
    else:
        lines = spread(by_day if period is None else by_day.where(session_io.date_filter("log_date", period)))
    parsed = materialize(parsing.parse_log_lines(lines), "request-sink-parsed")
    counts = accepted_per_day(parsed)
    requests = privacy.pseudonymize_requests(parsed.where(F.col("reason").isNull()))
    sinks.write_request_archive(requests, root, list(counts), counts)
    return sinks.read_request_archive(spark, root)


def session_sink(spark: SparkSession, data_dir: str, target: str | None = None,
                 partitions: list | None = None) -> DataFrame:
    """Write stored sessions per carrier and day and read the table back."""
    root = target or f"{run_dir(spark, 'session_sink')}/sessions"
    h = read_table(spark, data_dir, "session_history")
    sinks.write_sessions(h, root, partitions)
    return sinks.read_sessions(spark, root, h).select(*OUTPUT_SESSION_COLUMNS)


def partition_compaction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite each carrier-day partition as one file at the target and compare counts."""
    root = target or f"{run_dir(spark, 'partition_compaction')}/published"
    report = sinks.compact_partitions(read_table(spark, data_dir, "session_history"), root)
    return report.select("carrier_id", "log_date", "source_rows", "target_rows", "matched")


def daily_backfill(spark: SparkSession, data_dir: str, period: str | None = None,
                   target: str | None = None, timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The daily batch for a day, a month or every day present.

    Per carrier and file day: quarantine rejected lines, record new
    pseudonyms, archive pseudonymized requests, and replace the session
    partitions built from the archive (sessions never cross a carrier or a
    file day).  Every write replaces only the carrier-days that have input
    lines, so a rerun -- also after a stop midway -- leaves the same rows, and
    days without input keep their old output.
    """
    root = target or run_dir(spark, "daily_backfill")
    parsed = materialize(parsing.parse_log_lines(routed_lines(spark, data_dir, period)), "daily-backfill-parsed")
    counts = parsed.groupBy("carrier_id", "log_date").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reason")).alias("rejected")).collect()
    parts = sorted(((r["carrier_id"], r["log_date"]) for r in counts), key=str)
    if not parts:  # no input in this period: nothing to write
        nothing = sessionize.build_sessions(privacy.pseudonymize_requests(parsed), SCOPE, timeout)
        return nothing.select(*OUTPUT_SESSION_COLUMNS)
    accepted_rows = {(r["carrier_id"], r["log_date"]): r["accepted"] for r in counts}
    rejected_rows = {(r["carrier_id"], r["log_date"]): r["rejected"] for r in counts}

    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason", "carrier_id",
                                                                "log_date")
    sinks.write_rejected(rejected, f"{root}/rejected", parts, rejected_rows)

    accepted = parsed.where(F.col("reason").isNull())
    seed_dictionary(spark, data_dir, f"{root}/pseudonyms")
    privacy.append_pseudonyms(accepted, f"{root}/pseudonyms")

    tokens = privacy.pseudonymize_requests(accepted)
    sinks.write_request_archive(tokens, f"{root}/requests", parts, accepted_rows)
    archived = _only(sinks.archive_as_requests(sinks.read_request_archive(spark, f"{root}/requests")),
                     spark, parts)
    sess = sessionize.build_sessions(archived, SCOPE, timeout)
    sinks.write_sessions(sess, f"{root}/sessions", parts)
    back = sinks.read_sessions(spark, f"{root}/sessions", sess.select(*SCOPE[:2], *SESSION_COLUMNS))
    return _only(back, spark, parts).select(*OUTPUT_SESSION_COLUMNS)


def carrier_day_summary(spark: SparkSession, data_dir: str, period: str | None = None,
                        timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """One row per carrier and file day: lines, requests, pageviews, users and sessions.

    ``lines`` counts the non-blank lines routed to the carrier-day,
    ``requests`` the accepted ones, ``pageviews`` those with a page category,
    ``users`` the distinct subscribers and ``sessions`` the sessions cut per
    carrier-day and user.  The parse is staged once and feeds both the
    counters and the sessionizer.
    """
    parsed = materialize(parsing.parse_log_lines(routed_lines(spark, data_dir, period)), "carrier-day-parsed")
    keys = ["carrier_id", "log_date"]
    accepted = parsed.where(F.col("reason").isNull())
    counts = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("requests"),
        F.count(F.when(F.col("reason").isNull() & page_of_path(F.col("path")).isNotNull(), 1)).alias("pageviews"))
    users = accepted.groupBy(*keys).agg(F.count_distinct("user_id").alias("users"))
    sess = sessionize.session_buckets(accepted, SCOPE, timeout).groupBy(*keys).agg(
        F.count_distinct("user_id", "session_seq").alias("sessions"))
    return (counts.join(users, keys, "left").join(sess, keys, "left")
            .select(*keys, "lines", "requests", "pageviews",
                    F.coalesce(F.col("users"), F.lit(0)).alias("users"),
                    F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions")))


def replay_sessions(spark: SparkSession, data_dir: str, target: str | None = None,
                    timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Rebuild sessions from archived requests where a country-day has them, else from raw logs.

    Every carrier-day with input is replaced; one without accepted requests is left empty.
    """
    root = target or run_dir(spark, "replay_sessions")
    saved = archive.request_scan(read_table(spark, data_dir, "archive_lines")).withColumn(
        "iso", F.lower("iso"))
    raw = logs.discover_logs(spread(logs.log_scan(read_table(spark, data_dir, "access_lines"))))
    archived_days = saved.select("iso", "log_date").distinct()
    raw_only = raw.join(archived_days, ["iso", "log_date"], "left_anti")
    parsed = materialize(parsing.parse_log_lines(raw_only), "replay-parsed")
    fresh = privacy.pseudonymize_requests(parsed.where(F.col("reason").isNull()))
    cols = ["iso", "log_date", "user_id", "ts", "status", "bytes", "ip", "user_agent", "path"]
    reqs = saved.select(*cols).unionByName(fresh.select(*cols))
    dim = carriers.carrier_dimension(read_table(spark, data_dir, "carriers")).select("iso", "carrier_id")
    dim = bounded_broadcast(dim, max_rows=10_000)
    days = archived_days.union(parsed.select("iso", "log_date")).join(dim, "iso").select("carrier_id", "log_date")
    parts = [tuple(x) for x in days.distinct().collect()]
    sess = sessionize.build_sessions(reqs.join(dim, "iso", "inner"), SCOPE, timeout)
    sinks.write_sessions(sess, f"{root}/sessions", parts)
    back = sinks.read_sessions(spark, f"{root}/sessions", sess.select(*SCOPE[:2], *SESSION_COLUMNS))
    return _only(back, spark, parts).select(*OUTPUT_SESSION_COLUMNS)


def rebuild_period(spark: SparkSession, archive_root: str, sessions_root: str, period: str | None = None,
                   timeout: int = 1200) -> DataFrame:
    """Cut a period's sessions anew from archived requests, with another idle timeout; return the whole store.

    ``period`` is a day or a month (default: the latest archived day with requests).  Only its
    archive is read, and of the store only carrier-days with archived requests are replaced.  A
    second run, also after a stop midway, leaves the same rows.
    """
    archived = sinks.read_request_archive(spark, archive_root)
    if period is None:
        days = sorted({day for _, day in sinks.stored_partitions(spark, archive_root, "text")}, reverse=True)
        period = next((day.replace("-", "") for day in days if not archived.where(F.col("log_date") == day).isEmpty()), None)
    stored = sinks.read_sessions(spark, sessions_root)
    if period is not None:
        requests = sinks.archive_as_requests(archived.where(session_io.date_filter("log_date", period)))
        sinks.write_sessions(sessionize.build_sessions(requests, SCOPE, timeout), sessions_root)
        stored = sinks.read_sessions(spark, sessions_root, stored)
    return stored.select(*OUTPUT_SESSION_COLUMNS)


def hourly_traffic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's requests per hour beside what is usual at that hour."""
    return hourly_traffic(parsing.parse_requests(routed_lines(spark, data_dir)))


CAMPAIGN_REPORT_COLUMNS = ("user_id", "session_start", "duration_s", "bytes", "ip", "pageviews", "variety",
                           "landing_page", "device", "user_agent")


def campaign_session_report(spark: SparkSession, data_dir: str, campaign: str = "everything",
                            timeout: int = DEFAULT_TIMEOUT_S, gap: int = DEFAULT_STITCH_GAP_S,
                            target: str | None = None) -> DataFrame:
    """The local campaign job: strict parse, campaign filter, pageview sessions, stitching, report."""
    root = target or run_dir(spark, "campaign_session_report")
    raw = spread(logs.log_scan(read_table(spark, data_dir, "access_lines")))
    rq = filters.campaign_filter(parsing.parse_requests(raw, strict=True),
                                 read_table(spark, data_dir, "campaigns"), campaign)
    local = sessionize.build_pageview_sessions(filters.filter_pageviews(rq), ["user_id"], timeout)
    stitched = stitching.stitch_sessions(
        local, gap, by="start", sum_cols=("bytes", "pageviews", *PAGE_COLUMNS),
        first_cols=("landing_page", "user_agent", "ip", "device")).checkpoint(eager=True)
    sinks.write_report(session_io.csv_report_lines(stitched), f"{root}/report")
    return stitched.select(*CAMPAIGN_REPORT_COLUMNS)
