"""Jobs over raw access-log lines and saved request archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.constants import REQUEST_COLUMNS
from sessionlens.functions.agents import device_family as device_family_col
from sessionlens.functions.joins import spread
from sessionlens.functions.pages import page_of_path, page_of_path_local
from sessionlens.operators import approx, filters, metrics, parsing, ranking, retention
from sessionlens.sources import archive, carriers, logs
from sessionlens.sources.tables import read_table

PARSED_COLUMNS = ("file_name", "user_id", "ts", "status", "bytes", "ip", "user_agent", "path")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines for parsing, which is heavy enough to be spread over all cores."""
    return spread(log_scan(spark, data_dir))


def requests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return parsing.parse_requests(lines(spark, data_dir), strict=strict)


def saved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.request_scan(spread(read_table(spark, data_dir, "archive_lines")))


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank access-log line with its file."""
    return logs.log_scan(read_table(spark, data_dir, "access_lines"))


def log_discovery(spark: SparkSession, data_dir: str, iso: str | None = None,
                  period: str | None = None) -> DataFrame:
    """Lines selected by the country and day of their file name."""
    return logs.discover_logs(log_scan(spark, data_dir), iso, period)


def carrier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned country-to-carrier dimension."""
    return carriers.carrier_dimension(read_table(spark, data_dir, "carriers"))


def carrier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries dropped from the dimension for naming several carrier codes."""
    return carriers.carrier_conflicts(read_table(spark, data_dir, "carriers"))


def carrier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries' log lines reach a carrier, and which are lost to missing or conflicting codes."""
    return carriers.carrier_audit(read_table(spark, data_dir, "carriers"), log_discovery(spark, data_dir))


def attach_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered lines of all countries and days with their carrier code."""
    return logs.attach_carrier(log_discovery(spark, data_dir), carrier_dimension(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log lines as requests, with dialect and reported UTC offset."""
    return requests(spark, data_dir).select(*PARSED_COLUMNS, "dialect", "utc_offset")


def parse_requests_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines accepted by the strict local grammar."""
    return requests(spark, data_dir, strict=True).select(*PARSED_COLUMNS, "dialect")


def resolve_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber of every accepted line, with its dialect and gateway."""
    return parsing.resolve_subscriber(lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines no dialect accepts, with a reason code."""
    return parsing.rejected_lines(lines(spark, data_dir))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests in the saved 7-field layout."""
    return parsing.normalize_requests(requests(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of blank, accepted, rejected and repeated lines."""
    return parsing.log_quality_report(spread(read_table(spark, data_dir, "access_lines")))


def request_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved archive lines parsed back into requests."""
    return saved_requests(spark, data_dir)


def campaign_filter(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests kept by each campaign's allow-lists."""
    kept = filters.campaign_filter(requests(spark, data_dir, strict=True),
                                   read_table(spark, data_dir, "campaigns"), campaign)
    return kept.select("campaign", *REQUEST_COLUMNS)


def _one_allow_list(spark: SparkSession, data_dir: str, field: str, campaign: str | None) -> DataFrame:
    kept = filters.allow_list_filter(requests(spark, data_dir, strict=True),
                                     read_table(spark, data_dir, "campaigns"), field, campaign)
    return kept.select("campaign", *REQUEST_COLUMNS)


def filter_hours(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests in each campaign's wall-clock hours."""
    return _one_allow_list(spark, data_dir, "hours", campaign)


def filter_users(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests of each campaign's listed users."""
    return _one_allow_list(spark, data_dir, "users", campaign)


def filter_status(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests with one of each campaign's statuses."""
    return _one_allow_list(spark, data_dir, "statuses", campaign)


def filter_min_bytes(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests of at least each campaign's minimum bytes."""
    return _one_allow_list(spark, data_dir, "min_bytes", campaign)


def filter_ips(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests from each campaign's listed ips."""
    return _one_allow_list(spark, data_dir, "ips", campaign)


def filter_user_agents(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests whose agent holds one of each campaign's substrings."""
    return _one_allow_list(spark, data_dir, "agent_substrings", campaign)


def filter_path_prefixes(spark: SparkSession, data_dir: str, campaign: str | None = None) -> DataFrame:
    """Strictly parsed requests whose path starts with one of each campaign's prefixes."""
    return _one_allow_list(spark, data_dir, "path_prefixes", campaign)


def filter_reserved_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests without internal subscriber ids below 1000."""
    return filters.filter_reserved_users(requests(spark, data_dir)).select(*PARSED_COLUMNS)


def sample_users(spark: SparkSession, data_dir: str, pct: int = 100) -> DataFrame:
    """A stable percentage of users, whole."""
    return filters.sample_users(requests(spark, data_dir), pct).select(*PARSED_COLUMNS)


def classify_pages(spark: SparkSession, data_dir: str, exact_profile: bool = False) -> DataFrame:
    """Page category of every distinct saved request path."""
    paths = saved_requests(spark, data_dir).select("path").distinct()
    return paths.select("path", page_of_path(F.col("path"), exact_profile).alias("page"))


def classify_pages_query_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-rule page category of every distinct strictly parsed path."""
    paths = requests(spark, data_dir, strict=True).select("path").distinct()
    return paths.select("path", page_of_path_local(F.col("path")).alias("page"))


def device_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device family of every distinct user agent."""
    agents = requests(spark, data_dir).select("user_agent").distinct()
    return agents.select("user_agent", device_family_col(F.col("user_agent")).alias("device"))


def filter_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed requests that are local-rule pageviews, with their page."""
    return filters.filter_pageviews(requests(spark, data_dir, strict=True)).select(*REQUEST_COLUMNS, "page")


def _with_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(spark, data_dir).withColumn("page", page_of_path(F.col("path")))


def pageviews_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews per page category."""
    return metrics.pageviews_by_page(_with_page(spark, data_dir))


def pageviews_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews per wall-clock hour, all 24 hours."""
    return metrics.pageviews_by_hour(spark, _with_page(spark, data_dir))


def unknown_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, those of the unknown user, and their share."""
    return metrics.unknown_user_share(requests(spark, data_dir))


def sort_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed requests sorted by user, time and path (binary), numbered."""
    rq = requests(spark, data_dir, strict=True).select(*REQUEST_COLUMNS)
    order = [F.col(c) for c in ("user_id", "ts", "path", "status", "bytes", "ip", "user_agent")]
    return ranking.numbered_sort(rq, order).select("seq", *REQUEST_COLUMNS)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page categories with a notable share of each day's pageviews."""
    return approx.approx_top_pages(_with_page(spark, data_dir))


def page_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error rate of each page category beside that of the week before."""
    return retention.page_error_trend(requests(spark, data_dir))
