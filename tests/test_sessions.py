import datetime as dt

from pyspark.sql import functions as F
from sessionlens.operators.filters import filter_pageviews
from sessionlens.plans import logs as log_jobs
from sessionlens.plans import sessions as session_jobs

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
SCHEMA = "user_id string, ts timestamp_ntz, status int, bytes long, ip string, user_agent string, path string"


def _req(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def _brute_sessions(pdf, timeout=1800):
    out = []
    pdf = pdf.sort_values(["user_id", "ts", "path", "ip", "user_agent"], kind="mergesort")
    for u, g in pdf.groupby("user_id", sort=False):
        cur = None
        prev = None
        for r in g.itertuples():
            if prev is None or (r.ts - prev).total_seconds() > timeout:
                if cur:
                    out.append(cur)
                cur = {"user_id": u, "start": r.ts, "end": r.ts, "bytes": 0, "n": 0, "first": r.path, "last": r}
            cur["end"] = r.ts
            cur["bytes"] += r.bytes
            cur["n"] += 1
            cur["last"] = r
            prev = r.ts
        out.append(cur)
    return sorted((o["user_id"], o["start"].to_pydatetime(), int((o["end"] - o["start"]).total_seconds()),
                   o["bytes"], o["first"].split("?")[0], o["last"].user_agent, o["last"].ip) for o in out)


def test_sessions_match_brute_force(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        rq = log_jobs.request_scan(spark, d)
        exp = _brute_sessions(rq.select("user_id", "ts", "bytes", "ip", "user_agent", "path").toPandas())
        got = sorted((r.user_id, r.session_start, r.duration_s, r.bytes, r.landing_page, r.user_agent, r.ip)
                     for r in session_jobs.sessions(spark, d).collect())
        assert got == exp


def test_page_counts_add_up_to_pageviews(spark, sf_small):
    counts = session_jobs.session_page_counts(spark, sf_small).groupBy("user_id", "session_start").agg(
        F.sum("views").alias("v"))
    s = session_jobs.sessions(spark, sf_small).join(counts, ["user_id", "session_start"], "left")
    assert s.where(F.coalesce(F.col("v"), F.lit(0)) != F.col("pageviews")).count() == 0


def test_pageview_sessions_conserve_bytes(spark, sf_small):
    pv = log_jobs.filter_pageviews(spark, sf_small)
    s = session_jobs.sessions_pageview_only(spark, sf_small)
    assert s.agg(F.sum("bytes")).first()[0] == pv.agg(F.sum("bytes")).first()[0]
    assert s.agg(F.sum("pageviews")).first()[0] == pv.count()


def _brute_pageview_sessions(pdf):
    out = []
    pdf = pdf.sort_values(["user_id", "ts", "path", "ip", "user_agent", "page"])
    for u, g in pdf.groupby("user_id", sort=False):
        cur, prev = None, None
        for r in g.itertuples():
            if prev is None or (r.ts - prev).total_seconds() > 1800:
                if cur:
                    out.append(cur)
                cur = {"user_id": u, "start": r.ts, "end": r.ts, "bytes": 0, "n": 0, "pages": set(),
                       "first": r}
            cur["end"] = r.ts
            cur["bytes"] += r.bytes
            cur["n"] += 1
            cur["pages"].add(r.page)
            prev = r.ts
        out.append(cur)
    return sorted((o["user_id"], o["start"].to_pydatetime(), int((o["end"] - o["start"]).total_seconds()),
                   o["bytes"], o["n"], len(o["pages"]), o["first"].page, o["first"].ip, o["first"].user_agent)
                  for o in out)


def test_pageview_sessions_match_brute_force(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        pv = log_jobs.filter_pageviews(spark, d)
        exp = _brute_pageview_sessions(pv.select("user_id", "ts", "bytes", "ip", "user_agent", "path",
                                                 "page").toPandas())
        got = sorted((r.user_id, r.session_start, r.duration_s, r.bytes, r.pageviews, r.variety, r.landing_page,
                      r.ip, r.user_agent) for r in session_jobs.sessions_pageview_only(spark, d).collect())
        assert got == exp
