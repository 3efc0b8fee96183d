"""Approximate metrics within their stated error, and streams against the batch jobs."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import approx
from sessionlens.plans import logs, metrics, sessions


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_unique_users_within_five_percent(spark, data_dir):
    hist = metrics.history(spark, data_dir)
    exact = {(r[0], r[1]): r[2] for r in hist.groupBy("carrier_id", "log_date").agg(
        F.count_distinct("user_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in metrics.approx_unique_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_unique_users_exact_for_small_groups_of_a_hot_key(spark):
    # Made-up sessions: one partition where a single user holds most rows.
    rows = [("00", "2025-02-01", "hot")] * 500 + [("00", "2025-02-01", f"u{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "carrier_id string, log_date string, user_id string")
    assert approx.approx_unique_users(df).collect()[0]["users_estimate"] == 41


def test_duration_quantiles_rank_within_one_percent(spark, data_dir):
    hist = metrics.history(spark, data_dir)
    by_carrier = {}
    for r in hist.select("carrier_id", "duration_s").collect():
        by_carrier.setdefault(r[0], []).append(r[1])
    got = metrics.approx_duration_quantiles(spark, data_dir).collect()
    assert len(got) == 5 * len(by_carrier)
    for r in got:
        values = sorted(by_carrier[r["carrier_id"]])
        n = len(values)
        assert r["duration_s"] in values
        lo = values.index(r["duration_s"]) + 1
        hi = n - values[::-1].index(r["duration_s"])
        # Some rank of the value lies within 1% of n of q * n; with few rows,
        # where no whole rank may be that close, the nearest rank.
        target, slack = r["q"] * n, max(0.01 * n, 0.5)
        assert lo <= target + slack and hi >= target - slack


def test_top_pages_cover_heavy_pages_with_small_error(spark, data_dir):
    rows = logs._with_page(spark, data_dir).where(F.col("page").isNotNull()).select(
        F.to_date("ts").alias("date"), "page").collect()
    true = Counter((r[0], r[1]) for r in rows)
    day = Counter(r[0] for r in rows)
    got = {(r[0], r[1]): r[2] for r in logs.approx_top_pages(spark, data_dir).collect()}
    for (d, p), n in true.items():
        if n >= 0.01 * day[d]:
            assert (d, p) in got
    for (d, p), est in got.items():
        assert abs(est - true[(d, p)]) <= 0.001 * day[d]


def test_user_activity_adds_up_local_sessions(spark, data_dir):
    local = sessions.local_sessions(spark, data_dir)
    want = {}
    for r in local.select("user_id", "session_start", "pageviews", "duration_s").collect():
        first, pv, n, dur = want.get(r[0], (r[1], 0, 0, 0))
        want[r[0]] = (min(first, r[1]), pv + r[2], n + 1, dur + r[3])
    got = {r[0]: tuple(r[1:]) for r in sessions.user_activity(spark, data_dir).collect()}
    assert got == want


def test_unknown_user_share(spark, data_dir):
    reqs = logs.requests(spark, data_dir).select("user_id").collect()
    row = logs.unknown_user_share(spark, data_dir).collect()[0]
    assert row["requests"] == len(reqs)
    assert row["unknown"] == sum(1 for r in reqs if r[0] == "88")
    assert math.isclose(row["share"], row["unknown"] / row["requests"])
