"""The per-carrier-day summary against a plain Python count of the parsed lines."""

from collections import defaultdict

from pyspark.sql import functions as F

from sessionlens.functions.pages import page_of_path
from sessionlens.operators import parsing
from sessionlens.plans import batch


def test_summary_matches_python_counts(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        parsed = parsing.parse_log_lines(batch.routed_lines(spark, d)).select(
            "carrier_id", "log_date", "reason", "user_id", "ts", page_of_path(F.col("path")).alias("page"))
        acc = defaultdict(lambda: [0, 0, 0, set(), defaultdict(list)])
        for r in parsed.collect():
            a = acc[(r.carrier_id, r.log_date)]
            a[0] += 1
            if r.reason is None:
                a[1] += 1
                a[2] += r.page is not None
                a[3].add(r.user_id)
                a[4][r.user_id].append(r.ts)
        want = {}
        for k, (lines, reqs, pvs, users, times) in acc.items():
            sessions = 0
            for ts in times.values():
                ts.sort()
                sessions += 1 + sum(1 for x, y in zip(ts, ts[1:]) if (y - x).total_seconds() > 1800)
            want[k] = (lines, reqs, pvs, len(users), sessions)
        got = {(r[0], r[1]): tuple(r[2:]) for r in batch.carrier_day_summary(spark, d).collect()}
        assert got == want
