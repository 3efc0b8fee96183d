"""Reports over sessions and requests, against plain Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sessionlens.constants import PAGE_COLUMNS
from sessionlens.functions.pages import page_of_path
from sessionlens.operators.behaviour import behaviour_clusters
from sessionlens.operators.concurrency import peak_concurrent_sessions
from sessionlens.operators.flow import page_flow
from sessionlens.operators.retention import page_error_trend, weekly_retention

START = dt.datetime(2025, 3, 1)
SESSION = "carrier_id string, session_start timestamp_ntz, duration_s long"


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_zero_length_session_is_open_for_an_instant(spark):
    rows = [("a", after(0), 60), ("a", after(60), 0), ("a", after(61), 5)]
    assert peak_concurrent_sessions(spark.createDataFrame(rows, SESSION)).collect() == [("a", START.date(), 2, after(60))]


def test_peak_sessions_equal_counting_at_every_start(spark):
    pick = random.Random(3)
    rows = [(pick.choice("aaaaab"), after(pick.randrange(0, 200_000, 20)), pick.choice((0, 20, 40, 3600, 90_000))) for _ in range(700)]
    rows += rows[:40] + [(None, after(5), None), (None, after(5), -7), ("a", None, 5)]
    best = {}
    held = [(c, s, s + dt.timedelta(seconds=max(d or 0, 0))) for c, s, d in rows if s]
    for carrier, at, _ in held:
        n = sum(c == carrier and s <= at <= e for c, s, e in held)
        key = (carrier, at.date())
        best[key] = min(best.get(key, (0, at)), (-n, at))
    found = {(r.carrier_id, r.date): (-r.peak_sessions, r.peak_at) for r in
             peak_concurrent_sessions(spark.createDataFrame(rows, SESSION)).collect()}
    assert found == best


REQUEST = "user_id string, ts timestamp_ntz, path string, ip string, user_agent string, status int, bytes long"


def made_up_requests(n=900):
    pick = random.Random(5)
    paths = ["/home", "/inbox", "/img/a.png", "/profile/x/media", "/friends?x=1", "/"]
    rows = [(pick.choice(["88", "88", "1", None]), after(pick.choice((1, 700, 40_000)) * pick.randrange(60)), pick.choice(paths),
             pick.choice("xy"), "agent", pick.choice((200, 200, 404, 503)), 1) for _ in range(n)]
    return rows + rows[:30]


def pages(spark, rows):
    paths = spark.createDataFrame([(x,) for x in {r[2] for r in rows}], "path string")
    return {r[0]: r[1] for r in paths.select("path", page_of_path(paths.path)).collect()}


def test_page_flow_equals_walking_through_each_session(spark):
    rows = made_up_requests()
    page, users, moves = pages(spark, rows), defaultdict(list), Counter()
    for r in rows:
        users[r[0]].append(r)
    for requests in users.values():
        session, last = [], None
        for r in [*sorted(requests, key=lambda x: x[1:5]), None]:
            if last and (r is None or (r[1] - last[1]).total_seconds() > 1800):
                steps = ["", *[p for p in session if p], ""]
                if len(steps) > 2:
                    moves.update(zip(steps, steps[1:]))
                session = []
            if r:
                session.append(page[r[2]])
            last = r
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    found = page_flow(spark.createDataFrame(rows, REQUEST).repartition(4)).collect()
    assert {(r.from_page, r.to_page): r.moves for r in found} == moves
    assert all(math.isclose(r.share_pct, 100 * r.moves / total[r.from_page]) for r in found)
    assert page_flow(spark.createDataFrame([], REQUEST)).count() == 0


def test_error_trend_looks_back_seven_calendar_days(spark):
    rows = [r for r in made_up_requests() if r[1] < after(86_400 * 25)]
    page, daily = pages(spark, rows), defaultdict(list)
    for r in rows:
        daily[r[1].date(), page[r[2]] or ""].append(r[5])
    found = {(r.date, r.page): r for r in page_error_trend(spark.createDataFrame(rows, REQUEST)).collect()}
    assert found.keys() == daily.keys()
    for (date, name), statuses in daily.items():
        r = found[date, name]
        assert (r.requests, r.client_errors, r.server_errors) == (len(statuses), statuses.count(404), statuses.count(503))
        earlier = [s for back in range(1, 8) for s in daily.get((date - dt.timedelta(back), name), [])]
        expected = 100 * sum(s >= 400 for s in earlier) / len(earlier) if earlier else None
        assert r.previous_error_pct == (pytest.approx(expected) if earlier else None)


def test_retention_counts_users_by_first_week(spark):
    pick = random.Random(8)
    rows = [(pick.choice("ab"), str(pick.randrange(30)), after(86_400 * pick.randrange(40))) for _ in range(150)]
    weeks = defaultdict(set)
    for carrier, user, at in rows + rows[:20]:
        weeks[carrier, user].add(at.date() - dt.timedelta(at.weekday()))
    counts = Counter((c, min(w), (x - min(w)).days // 7) for (c, _), w in weeks.items() for x in w)
    found = weekly_retention(spark.createDataFrame(rows + rows[:20], "carrier_id string, user_id string, session_start timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {
        (c, w, later, counts[c, w, 0], n, 100 * n / counts[c, w, 0]) for (c, w, later), n in counts.items()}


def cost(points, centers):
    return ((points[:, None] - centers) ** 2).sum(2).min(1).sum()


def best_grouping(points, k, starts=60):
    pick, best = np.random.default_rng(2), math.inf
    for _ in range(starts):
        centers = points[pick.choice(len(points), k, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([points[near == j].mean(0) if (near == j).any() else centers[j] for j in range(k)])
        best = min(best, cost(points, centers))
    return best


def test_behaviour_clusters_are_near_the_best_grouping(spark):
    pick = np.random.default_rng(4)
    counts = pick.poisson(pick.gamma(0.4, 6, (12, 12))[pick.integers(0, 12, 600)])
    rows = [(f"u{i}", *map(int, x)) for i, x in enumerate(counts)] + [("none", *[0] * 12)]
    found = behaviour_clusters(spark.createDataFrame(rows, ["user_id", *PAGE_COLUMNS]), k=6).collect()
    shares = {f"u{i}": x / x.sum() for i, x in enumerate(counts) if x.sum()}
    assert {r.user_id for r in found} == set(shares)
    points, cluster = np.array([shares[r.user_id] for r in found]), np.array([r.cluster for r in found])
    assert set(cluster) == set(range(6))
    centers = np.array([points[cluster == j].mean(0) for j in range(6)])
    distance = ((points[:, None] - centers) ** 2).sum(2)
    own = distance[np.arange(len(points)), cluster]
    assert (own <= distance.min(1) + 1e-12).mean() >= 0.99
    assert own.sum() <= 1.15 * best_grouping(points, 6)


def test_few_kinds_of_behaviour_are_clusters_of_their_own(spark):
    rows = [("a", 1, *[0] * 11), ("b", 2, *[0] * 11), ("c", *[0] * 11, 5)]
    found = {r.user_id: r.cluster for r in behaviour_clusters(spark.createDataFrame(rows, ["user_id", *PAGE_COLUMNS])).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert behaviour_clusters(spark.createDataFrame(rows, ["user_id", *PAGE_COLUMNS]).limit(0)).count() == 0
