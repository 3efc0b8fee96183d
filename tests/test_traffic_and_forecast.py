"""Hourly traffic beside the usual, and the forecast of returning users."""

import datetime as dt
import random
from collections import Counter
from statistics import median

from sessionlens.operators.forecast import return_forecast
from sessionlens.operators.traffic import hourly_traffic


def test_hourly_traffic_equals_counting_hours(spark):
    pick = random.Random(2)
    days = [dt.date(2025, 3, 1) + dt.timedelta(x) for x in (0, 1, 2, 4, 5, 8, 30)]
    rows = [(pick.choice("ab"), dt.datetime.combine(pick.choice(days), dt.time(pick.choice([0, 5, 23]), 59))) for _ in range(300)]
    rows.append(("c", dt.datetime(2025, 3, 1, 7)))
    counts = Counter((c, t.date(), t.hour) for c, t in rows)
    expected = {}
    for carrier in "abc":
        for day in days:
            before = [x for x in days if 1 <= (day - x).days <= 7]
            for hour in range(24):
                usual = median(counts[carrier, x, hour] for x in before) if before else None
                expected[carrier, day, hour] = (counts[carrier, day, hour], usual)
    found = hourly_traffic(spark.createDataFrame(rows, "carrier_id string, ts timestamp_ntz")).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def won_pairs(score, back):
    """The share of pairs of a returned and a lost user that the score puts right; ties count half."""
    came, lost = ([score[u] for u in score if (u in back) is x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in came for b in lost) / (len(came) * len(lost))


def test_forecast_ranks_users_and_keeps_the_last_return_rate(spark):
    pick = random.Random(3)
    first, cutoff = dt.datetime(2025, 2, 1, 12), dt.date(2025, 2, 22)
    rows = []
    for user in range(600):
        often = pick.random() ** 3
        rows += [(f"u{user}", first + dt.timedelta(day)) for day in range(28) if pick.random() < often]
    frame = spark.createDataFrame(rows, "user_id string, session_start timestamp_ntz")
    chance = dict(map(tuple, return_forecast(frame).collect()))
    early = Counter(u for u, t in rows if t.date() < cutoff)
    back = {u for u, t in rows if t.date() >= cutoff}
    assert set(chance) == set(early) and all(0 <= x <= 1 for x in chance.values())
    assert won_pairs(chance, back) >= won_pairs(early, back) - 0.03
    start = cutoff - dt.timedelta(7)
    before = {u for u, t in rows if t.date() < start}
    rate = len({u for u, t in rows if start <= t.date() < cutoff} & before) / len(before)
    assert abs(sum(chance.values()) / len(chance) - rate) < 0.02
    # Later rows change nothing.
    earlier = return_forecast(frame.where(frame.session_start < "2025-02-22"), cutoff)
    assert {u: round(x, 6) for u, x in earlier.collect()} == {u: round(x, 6) for u, x in chance.items()}


def test_forecast_without_a_week_to_learn_from(spark):
    rows = [("a", dt.datetime(2025, 2, 1)), ("a", dt.datetime(2025, 2, 1)), ("b", dt.datetime(2025, 2, 2)), ("c", None)]
    frame = spark.createDataFrame(rows, "user_id string, session_start timestamp_ntz")
    chance = dict(map(tuple, return_forecast(frame, dt.date(2025, 2, 3)).collect()))
    assert set(chance) == {"a", "b"} and chance["a"] > chance["b"]
    assert return_forecast(frame.limit(0)).count() == 0
