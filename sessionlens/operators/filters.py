"""Request filters: campaign allow-lists, reserved users, user sampling, pageviews.

In every allow-list an empty list keeps every row, and tests are compared on
raw values, before pseudonymization.  Requests are joined with the campaigns
table, so any number of campaigns and list entries will do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.pages import page_of_path_local


# The single allow-lists of a campaign, by column of the campaigns table.
ALLOW_LISTS = ("hours", "users", "statuses", "min_bytes", "ips", "agent_substrings", "path_prefixes")


def _given(field: str) -> Column:
    return F.coalesce(F.size(f"_{field}"), F.lit(0)) > 0


def _test(field: str) -> Column:
    """Whether a request passes one allow-list (``_<field>``) of the campaign beside it."""
    allowed = F.col(f"_{field}")
    if field == "min_bytes":
        return allowed.isNull() | F.coalesce(F.col("bytes") >= allowed, F.lit(False))
    if field == "agent_substrings":
        fits = F.exists(allowed, lambda x: F.col("user_agent").contains(x))
    elif field == "path_prefixes":
        fits = F.exists(allowed, lambda x: F.col("path").startswith(x))
    else:
        value = {"hours": F.hour("ts").cast("bigint"), "statuses": F.col("status").cast("bigint"),
                 "users": F.col("user_id"), "ips": F.col("ip")}[field]
        fits = F.array_contains(allowed, value)
    return ~_given(field) | F.coalesce(fits, F.lit(False))


def _tagging(tag: str) -> Callable[[Column], Column]:
    return lambda value: F.concat(F.lit(f"{tag}:"), value)


def _kept(requests: DataFrame, campaigns: DataFrame, campaign: str | None, fields: Sequence[str]) -> DataFrame:
    """One row per (request, campaign) that passes the campaign's tests of ``fields``.

    Campaigns that list users meet only those users' requests, others that list
    ips only those ips'; a campaign with neither has to be tested on every request.
    """
    chosen = campaigns if campaign is None else campaigns.where(F.col("name") == campaign)
    rules = chosen.select(F.col("name").alias("campaign"), *[F.col(x).alias(f"_{x}") for x in fields])
    request_keys, rule_keys = [F.lit("")], F.array(F.lit(""))
    for field, column in (("ips", "ip"), ("users", "user_id")):
        if field in fields:
            request_keys.append(_tagging(field)(F.col(column)))
            listed = F.transform(F.array_distinct(f"_{field}"), _tagging(field))
            rule_keys = F.when(_given(field), listed).otherwise(rule_keys)
    keyed = requests.select("*", F.explode(F.array(*request_keys)).alias("_key"))
    joined = keyed.join(rules.select("*", F.explode(rule_keys).alias("_key")), "_key")
    for field in fields:
        joined = joined.where(_test(field))
    return joined.select("campaign", *requests.columns)


def campaign_filter(requests: DataFrame, campaigns: DataFrame, campaign: str | None = None) -> DataFrame:
    """One row per (request, campaign) that passes all of the campaign's allow-lists."""
    return _kept(requests, campaigns, campaign, ALLOW_LISTS)


def allow_list_filter(requests: DataFrame, campaigns: DataFrame, field: str,
                      campaign: str | None = None) -> DataFrame:
    """One row per (request, campaign) that passes the campaign's ``field`` test alone.

    An empty list (or a null minimum) keeps every request, as in the full
    campaign filter; the other lists of the campaign are not applied.
    """
    if field not in ALLOW_LISTS:
        raise ValueError(f"unknown allow-list {field!r}")
    return _kept(requests, campaigns, campaign, [field])


def filter_reserved_users(requests: DataFrame, minimum: int = 1000) -> DataFrame:
    """Drop rows whose user id is all ASCII digits with a value below ``minimum``."""
    uid = F.col("user_id")
    digits = uid.rlike("^[0-9]+$")
    # Compare long digit strings without overflow: strip leading zeros first.
    stripped = F.regexp_replace(uid, "^0+", "")
    small = (F.length(stripped) < F.lit(len(str(minimum)))) | (
        (F.length(stripped) == F.lit(len(str(minimum)))) & (stripped < F.lit(str(minimum))))
    return requests.where(~(F.coalesce(digits, F.lit(False)) & small))


def user_sample_bucket(user_id: Column) -> Column:
    """A stable number in 0..99 per user: first 8 hex digits of MD5, mod 100."""
    return F.pmod(F.conv(F.substring(F.md5(user_id), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def sample_users(requests: DataFrame, pct: int = 100) -> DataFrame:
    """Keep every row of a stable ``pct`` percent of users (pct clamped to 1..100)."""
    pct = max(1, min(100, int(pct)))
    return requests.where(user_sample_bucket(F.col("user_id")) < F.lit(pct))


def filter_pageviews(requests: DataFrame) -> DataFrame:
    """Requests that are pageviews under the local page rule, with their ``page``."""
    return requests.withColumn("page", page_of_path_local(F.col("path"))).where(
        F.col("page").isNotNull())
