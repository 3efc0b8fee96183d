import datetime as dt

from sessionlens.operators import metrics
from sessionlens.operators.ranking import numbered_sort, top_k
from pyspark.sql import functions as F

T0 = dt.datetime(2025, 2, 1)


def _s(spark, rows):
    return spark.createDataFrame(
        [(u, T0 + dt.timedelta(seconds=s), d, b, p) for u, s, d, b, p in rows],
        "user_id string, session_start timestamp_ntz, duration_s long, bytes long, pageviews long")


def test_integer_means_and_minutes(spark):
    r = metrics.session_averages(_s(spark, [("a", 0, 61, 10, 1), ("b", 0, 62, 11, 2)])).first()
    assert (r.sessions, r.avg_duration_s, r.avg_minutes, r.avg_bytes, r.avg_pageviews) == (2, 61, 1.02, 10, 1)
    e = metrics.session_averages(_s(spark, [])).first()
    assert (e.sessions, e.avg_duration_s, e.avg_minutes) == (0, None, None)


def test_segment_coverage_example(spark):
    seg = spark.createDataFrame([("a",), ("a",), ("b",)], "user_id string")
    r = metrics.segment_coverage(seg, _s(spark, [("a", 0, 1, 1, 1)])).first()
    assert (r.segment_users, r.active_users, r.coverage_pct) == (2, 1, 50.0)
    empty = metrics.segment_coverage(spark.createDataFrame([], "user_id string"), _s(spark, [])).first()
    assert (empty.segment_users, empty.coverage_pct) == (0, None)


def test_segment_sessions_exact_and_once(spark):
    seg = spark.createDataFrame([("a",), ("a",), (" a",), ("A",)], "user_id string")
    s = _s(spark, [("a", 0, 1, 1, 1), ("a", 0, 1, 1, 1), ("b", 0, 1, 1, 1)])
    assert metrics.segment_sessions(s, seg).count() == 2


def test_totals_rollup(spark):
    out = {(r.user_id, r.is_total): r.total for r in
           metrics.metric_totals(_s(spark, [("a", 0, 1, 5, 1), ("a", 0, 1, 7, 1), ("b", 0, 1, 1, 1)])).collect()}
    assert out == {("a", False): 12, ("b", False): 1, (None, True): 13}


def test_hour_histogram_has_24_rows(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(hours=3), "home"), (T0, None)], "ts timestamp_ntz, page string")
    out = {r.hour: r.pageviews for r in metrics.pageviews_by_hour(spark, df).collect()}
    assert len(out) == 24 and out[3] == 1 and out[0] == 0


def test_top_k_ties_and_numbered_sort(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "user_id string, sessions long")
    out = [(r.rank, r.user_id) for r in top_k(df, [F.desc("sessions"), F.asc("user_id")], 2).collect()]
    assert out == [(1, "a"), (2, "b")]
    big = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("k")).repartition(9)
    seq = numbered_sort(big, [F.col("k"), F.col("id")]).collect()
    assert sorted(r.seq for r in seq) == list(range(1, 5001))
    by_seq = sorted(seq, key=lambda r: r.seq)
    assert [(r.k, r.id) for r in by_seq] == sorted((r.k, r.id) for r in seq)
