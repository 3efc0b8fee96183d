"""Campaign allow-lists against a per-row evaluation in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from sessionlens.operators import filters

REQ_SCHEMA = ("user_id string, ts timestamp_ntz, status int, bytes long, ip string, "
              "user_agent string, path string")
CAMP_SCHEMA = ("name string, hours array<long>, users array<string>, statuses array<long>, "
               "min_bytes long, ips array<string>, agent_substrings array<string>, "
               "path_prefixes array<string>")

T = dt.datetime(2025, 3, 1, 0, 0, 0)
# Invented requests: repeated rows, a null agent, a null byte count and a
# prefix that only differs in case, so each test sees its edge cases.
REQUESTS = [
    ("501", T.replace(hour=3), 200, 100, "10.0.0.1", "Mozilla Android 9", "/inbox"),
    ("501", T.replace(hour=3), 200, 100, "10.0.0.1", "Mozilla Android 9", "/inbox"),
    ("502", T.replace(hour=4), 404, 0, "10.0.0.2", "android lower", "/Inbox/x"),
    ("88", T.replace(hour=23), 304, 5000, "10.0.0.3", None, "/home?x=1"),
    ("503", T.replace(hour=0), 200, None, "10.0.0.1", "Opera", "/media/1"),
    ("504", T.replace(hour=12), 500, 999, "10.0.0.9", "Android", ""),
]
CAMPAIGNS = [
    ("everything", [], [], [], None, [], [], []),
    ("night", [0, 3, 23], [], [], None, [], [], []),
    ("few", [], ["501", "88"], [200, 304], 100, ["10.0.0.1", "10.0.0.3"], [], []),
    ("agents", [], [], [], None, [], ["Android", "Opera"], ["/inbox", "/media"]),
]


def _passes(row, camp, only=None):
    user, ts, status, nbytes, ip, agent, path = row
    _, hours, users, statuses, min_bytes, ips, subs, prefixes = camp
    tests = {
        "hours": not hours or ts.hour in hours,
        "users": not users or user in users,
        "statuses": not statuses or status in statuses,
        "min_bytes": min_bytes is None or (nbytes is not None and nbytes >= min_bytes),
        "ips": not ips or ip in ips,
        "agent_substrings": not subs or (agent is not None and any(s in agent for s in subs)),
        "path_prefixes": not prefixes or any(path.startswith(p) for p in prefixes),
    }
    return tests[only] if only else all(tests.values())


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(REQUESTS, REQ_SCHEMA), spark.createDataFrame(CAMPAIGNS, CAMP_SCHEMA))


def _rows(df):
    return Counter((r["campaign"], r["user_id"], r["path"]) for r in df.collect())


def test_campaign_filter_matches_per_row_rule(frames):
    reqs, camps = frames
    got = _rows(filters.campaign_filter(reqs, camps))
    want = Counter((c[0], r[0], r[6]) for c in CAMPAIGNS for r in REQUESTS if _passes(r, c))
    assert got == want
    assert got[("everything", "501", "/inbox")] == 2


@pytest.mark.parametrize("field", filters.ALLOW_LISTS)
def test_single_allow_list_matches_per_row_rule(frames, field):
    reqs, camps = frames
    got = _rows(filters.allow_list_filter(reqs, camps, field))
    want = Counter((c[0], r[0], r[6]) for c in CAMPAIGNS for r in REQUESTS if _passes(r, c, field))
    assert got == want


def test_one_named_campaign_and_unknown_name(frames):
    reqs, camps = frames
    assert set(_rows(filters.campaign_filter(reqs, camps, "night"))) == {
        ("night", "501", "/inbox"), ("night", "88", "/home?x=1"), ("night", "503", "/media/1")}
    assert filters.campaign_filter(reqs, camps, "missing").count() == 0
    with pytest.raises(ValueError):
        filters.allow_list_filter(reqs, camps, "colour")
