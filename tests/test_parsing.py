import datetime as dt

from pyspark.sql import functions as F

from sessionlens.operators import parsing
from sessionlens.plans import logs as log_jobs
from sessionlens.sources.logs import discover_logs, log_scan

HEAD = '10.0.0.1 - - [02/Mar/2025:10:00:00 -0300] "GET /home?x=1 HTTP/1.1" 200 512 "-" "Mozilla/5.0 (Linux; Android 4.4.2)"'

# Made-up log lines covering each dialect and the malformed cases.
LINES = [
    ("a.log", HEAD + " 30000000001"),                                   # carrier
    ("a.log", HEAD + ' - gw3 "lang=es; userid=k0001; sid=1"'),          # Wi-Fi with userid
    ("a.log", HEAD + ' - gw3 "userid=k0002" 37'),                       # Wi-Fi with trailing token
    ("a.log", HEAD + ' - gw3 "-"'),                                     # Wi-Fi without userid
    ("a.log", HEAD + " -"),                                             # anonymous
    ("a.log", HEAD),                                                    # no suffix
    ("a.log", HEAD.replace("02/Mar/2025", "29/Feb/2025") + " 3000"),    # impossible date
    ("a.log", HEAD.replace("/Mar/", "/mar/") + " 3001"),                # lower-case month
    ("a.log", HEAD.replace("GET", "PUT") + " 3002"),                    # other method
    ("a.log", '2001:db8::1 - - [02/Mar/2025:10:00:01 +0000] "GET  /x  HTTP/2.0" 200 1 "-" "a" 3003'),
    ("a.log", '10.0.0.1 - - [02/Mar/2025:10:00:00 -0300] "GET /trunc'),  # truncated
    ("a.log", "\x00\x1f junk"),                                         # binary junk
    ("a.log", "   "),                                                   # blank
]


def _frame(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line string")


def test_dialects_users_and_rejections(spark):
    out = {r.line: r for r in parsing.parse_log_lines(log_scan(_frame(spark))).collect()}
    assert len(out) == len(LINES) - 1
    r = out[LINES[0][1]]
    assert (r.dialect, r.user_id, r.status, r.bytes, r.path) == ("carrier", "30000000001", 200, 512, "/home?x=1")
    assert r.ts == dt.datetime(2025, 3, 2, 10, 0, 0) and r.utc_offset == "-0300"
    assert (out[LINES[1][1]].dialect, out[LINES[1][1]].user_id, out[LINES[1][1]].gateway) == ("wifi", "k0001", "gw3")
    assert (out[LINES[2][1]].dialect, out[LINES[2][1]].user_id) == ("wifi", "k0002")
    assert (out[LINES[3][1]].dialect, out[LINES[3][1]].user_id) == ("wifi", "88")
    assert (out[LINES[4][1]].dialect, out[LINES[4][1]].user_id) == ("anonymous", "88")
    assert out[LINES[5][1]].reason == "no_suffix"
    assert out[LINES[6][1]].reason == "bad_date"
    assert out[LINES[7][1]].reason is None
    assert out[LINES[8][1]].reason is None
    r = out[LINES[9][1]]
    assert (r.reason, r.ip, r.path, r.version) == (None, "2001:db8::1", "/x", "2.0")
    assert out[LINES[10][1]].reason not in (None, "bad_date")
    assert out[LINES[11][1]].reason not in (None, "bad_date")


def test_strict_grammar_subset(spark):
    df = log_scan(_frame(spark))
    strict = {r.user_id for r in parsing.parse_requests(df, strict=True).collect()}
    assert strict == {"30000000001", "k0001", "k0002", "88", "3001"}


def test_accepted_plus_rejected_equals_scanned(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        scanned = log_jobs.log_scan(spark, d).count()
        assert log_jobs.parse_requests(spark, d).count() + log_jobs.rejected_lines(spark, d).count() == scanned


def test_quality_report_adds_up(spark, odd_dir):
    rep = log_jobs.log_quality_report(spark, odd_dir)
    bad = rep.where(F.col("blank") + F.col("carrier") + F.col("wifi") + F.col("anonymous") + F.col("rejected")
                    != F.col("lines"))
    assert bad.count() == 0
    total = rep.agg(F.sum("lines")).first()[0]
    assert total == spark.read.parquet(f"{odd_dir}/access_lines.parquet").count()
    per_file = {}
    for r in spark.read.parquet(f"{odd_dir}/access_lines.parquet").collect():
        per_file.setdefault(r.file_name, []).append(r.line)
    repeats = {f: len(v) - len(set(v)) for f, v in per_file.items()}
    assert {r.file_name: r.repeats for r in rep.collect()} == repeats


def test_discovery_uses_file_day(spark):
    rows = [("PE-edge001.access.log-20250302.gz", "x"), ("pe-edge001.access.log-20250230.gz", "y"),
            ("zz.log", "z"), ("mx-edge1.access.log-20250301.gz", "w")]
    out = discover_logs(_frame(spark, rows), iso="pe", period="202503").collect()
    assert [(r.iso, r.log_date) for r in out] == [("pe", dt.date(2025, 3, 2))]


def test_normalize_round_trips_epoch(spark, sf_small):
    norm = log_jobs.normalize_requests(spark, sf_small)
    back = norm.select(F.to_timestamp_ntz("ts_text").alias("a"),
                       (F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
                        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("epoch_s").cast("decimal(18,6)"))
                        ).alias("b"))
    assert back.where(F.col("a") != F.col("b")).count() == 0


def test_a_clock_is_worked_out_once_per_line(spark):
    parsed = parsing.parse_log_lines(spark.createDataFrame([("f", "x")], "file_name string, line string"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") == 1
