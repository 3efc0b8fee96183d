"""Salted tokens in every store, and sessions rebuilt from the request archive."""

from collections import Counter
from sessionlens.plans import batch

STORES = ("session_history", "archive_lines", "segment_members", "pseudonym_store")


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_a_day_archived_from_stored_lines_reads_only_that_day(spark, sf_small, scratch):
    by_day = batch.lines_by_day(spark, sf_small)
    day = by_day.agg({"log_date": "max"}).first()[0]
    files = by_day.where(by_day.log_date == day).select("_metadata.file_path").distinct().collect()
    assert files and all(f"log_date={day}" in x[0] for x in files)
    one = batch.request_sink(spark, sf_small, f"{scratch}/a", f"{day:%Y%m%d}", by_day)
    assert rows(one) == rows(batch.request_sink(spark, sf_small, f"{scratch}/b", f"{day:%Y%m%d}")) != []
