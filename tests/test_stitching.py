import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.constants import PAGE_COLUMNS
from sessionlens.operators.stitching import daily_user_rollup, stitch_sessions

T0 = dt.datetime(2025, 2, 1, 0, 0, 0)


def _sessions(spark, spans, user="u"):
    rows = []
    for i, (start, dur) in enumerate(spans):
        rows.append((user, T0 + dt.timedelta(seconds=start), dur, 10, 1, f"/p{i}", *([0] * 12), f"ua{i}", f"ip{i}"))
    cols = ["user_id string", "session_start timestamp_ntz", "duration_s long", "bytes long", "pageviews long",
            "landing_page string", *[f"{c} long" for c in PAGE_COLUMNS], "user_agent string", "ip string"]
    return spark.createDataFrame(rows, ", ".join(cols))


def _groups(df):
    return sorted((int((r.session_start - T0).total_seconds()), r.duration_s) for r in df.collect())


@pytest.mark.parametrize("spans,expected", [
    ([(0, 60), (21600, 60), (43200, 60)], [(0, 21660), (43200, 60)]),
    ([(0, 0), (36000, 10)], [(0, 36010)]),
    ([(0, 600), (100, 50)], [(0, 600)]),
])
def test_by_start_examples(spark, spans, expected):
    assert _groups(stitch_sessions(_sessions(spark, spans), 36000, by="start")) == expected


@pytest.mark.parametrize("spans,expected", [
    ([(0, 600), (36300, 10)], [(0, 36310)]),
    ([(0, 0), (36000, 10)], [(0, 0), (36000, 10)]),
    ([(0, 60), (21600, 60), (43200, 60)], [(0, 21660), (43200, 60)]),
])
def test_by_end_examples(spark, spans, expected):
    assert _groups(stitch_sessions(_sessions(spark, spans), 36000, by="end")) == expected


def test_repeated_rows_both_join_and_first_attributes(spark):
    df = _sessions(spark, [(0, 60), (0, 60), (100, 5)])
    r = stitch_sessions(df, 36000).first()
    assert (r.sessions, r.bytes, r.pageviews, r.landing_page) == (3, 30, 3, "/p0")


def _brute(pdf, gap, by):
    out = []
    pdf = pdf.sort_values(["user_id", "session_start", "duration_s", "landing_page", "ip", "user_agent"])
    for u, g in pdf.groupby("user_id", sort=False):
        cur = None
        for r in g.itertuples():
            st, du = r.session_start.timestamp(), r.duration_s
            joins = cur is not None and (st <= cur["g"] + gap if by == "start" else st < cur["g"] + cur["d0"] + gap)
            if joins:
                cur["end"] = max(cur["end"], st + du)
                cur["n"] += 1
                cur["b"] += r.bytes
            else:
                if cur:
                    out.append(cur)
                cur = {"u": u, "g": st, "d0": du, "end": st + du, "n": 1, "b": r.bytes, "land": r.landing_page}
        out.append(cur)
    return sorted((o["u"], int(o["g"]), int(o["end"] - o["g"]), o["n"], o["b"], o["land"]) for o in out)


@pytest.mark.parametrize("by", ["start", "end"])
@pytest.mark.parametrize("gap", [36000, 1800, 0])
def test_matches_sequential_fold(spark, odd_dir, by, gap):
    h = spark.read.parquet(f"{odd_dir}/session_history.parquet")
    exp = _brute(h.toPandas(), gap, by)
    res = stitch_sessions(h, gap, by=by).select(
        "user_id", F.unix_timestamp(F.col("session_start").cast("timestamp")).alias("g"), "duration_s",
        "sessions", "bytes", "landing_page").collect()
    assert sorted((r.user_id, r.g, r.duration_s, r.sessions, r.bytes, r.landing_page) for r in res) == exp


@pytest.mark.parametrize("by,gap", [("start", 3000), ("end", 0)])
def test_users_with_many_sessions_are_stitched_alike(spark, by, gap):
    busy = _sessions(spark, [(i * i * 37 % 20000, i % 3 * 500) for i in range(40)], "busy")
    h = busy.union(_sessions(spark, [(0, 0), (0, 0), (2900, 10), (3100, 5)], "calm"))
    found = [sorted(map(tuple, stitch_sessions(h, gap, by=by, max_folded=n).select(
        "user_id", "session_start", "duration_s", "sessions", "bytes", "landing_page").collect())) for n in (5, 100)]
    assert found[0] == found[1] != []


def test_few_sessions_take_a_single_shuffle(spark):
    plan = stitch_sessions(_sessions(spark, [(0, 60), (100, 5)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_rollup_adds_durations(spark):
    r = daily_user_rollup(_sessions(spark, [(0, 600), (100, 50)])).first()
    assert (r.duration_s, r.session_start, r.landing_page) == (650, T0, "/p0")
