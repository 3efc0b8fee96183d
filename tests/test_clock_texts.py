"""Clocks as written, in a session zone with daylight saving; archived days without accepted lines; staged edges.

Log lines are made up for the tests.
"""

import os

import pytest

from sessionlens.operators.parsing import normalize_requests, parse_requests, rejected_lines
from sessionlens.plans import audience, batch

NAME = "pe-edge001.access.log-20250309.gz"


def line(clock):
    return f'10.0.0.1 - - [{clock} -0300] "GET /home HTTP/1.1" 200 5 "-" "agent" 501'


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_second_sixty_is_no_time(spark):
    lines = spark.createDataFrame([(NAME, line("08/Mar/2025:23:59:60")), (NAME, line("08/Mar/2025:23:59:59"))],
                                  "file_name string, line string")
    assert parse_requests(lines).count() == 1
    assert [r.reason for r in rejected_lines(lines).collect()] == ["bad_date"]


def test_a_day_without_accepted_lines_is_emptied_by_a_rerun(spark, scratch):
    spark.createDataFrame([("pe", "00", "x")], "iso string, oid string, name string").write.parquet(f"{scratch}/carriers.parquet")
    spark.createDataFrame([], "file_name string, line string").write.parquet(f"{scratch}/archive_lines.parquet")
    for lines, rows in (([line("09/Mar/2025:10:00:00")], 1), (["junk"], 0)):
        spark.createDataFrame([(NAME, x) for x in lines], "file_name string, line string").write.mode("overwrite").parquet(
            f"{scratch}/access_lines.parquet")
        assert batch.request_sink(spark, scratch, f"{scratch}/requests").count() == rows
        assert batch.replay_sessions(spark, scratch, f"{scratch}/replay").count() == rows


def test_staged_edges_are_reused(spark, sf_small):
    first = audience.edge_staging(spark, sf_small)
    assert sorted(audience.edge_staging(spark, sf_small).inputFiles()) == sorted(first.inputFiles())
    assert os.path.basename(os.path.dirname(first.inputFiles()[0])).endswith("-8")
