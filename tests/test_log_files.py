"""Log and audience files: readers, and the ingestion that loads each log file once.  All lines are made up for the tests."""

import gzip
import os
import shutil

from sessionlens.sources.audience import read_descriptions, read_friendships, read_segment
from sessionlens.sources.logs import log_globs, read_log_files
from sessionlens.streaming.ingest import file_name_glob, ingest_log_files, ingested_requests, quarantined_lines


def line(user, second, path="/home"):
    return f'10.0.0.1 - - [01/Mar/2025:10:00:{second:02d} -0300] "GET {path} HTTP/1.1" 200 5 "-" "agent" {user}'


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(os.path.join(folder, name), "wb") as out:
        out.write("".join(x + "\n" for x in lines).encode())


FILES = {
    "pe-edge001.access.log-20250301.gz": [line("501", 1), "junk", "  ", line("501", 1)],
    "PE-edge 2 %41#é.access.log-20250302": [line("502", 2, "/a\rb"), line("503", 3)],
    "ar-edge001.access.log-20250301.gz": [line("504", 4)],
    "zz-edge001.access.log-20250301.gz": [line("505", 5)],
    "pe-edge001.error.log-20250301": [line("506", 6)],
}


def carriers(spark, *rows):
    return spark.createDataFrame(rows, "iso string, carrier_id string")


def table(spark, root):
    return sorted(map(tuple, ingested_requests(spark, root).select("carrier_id", "file_name", "user_id", "path").collect()))


ALL = [("00", "PE-edge 2 %41#é.access.log-20250302", "502", "/a\rb"), ("00", "PE-edge 2 %41#é.access.log-20250302", "503", "/home"),
       ("00", "pe-edge001.access.log-20250301.gz", "501", "/home"), ("00", "pe-edge001.access.log-20250301.gz", "501", "/home"),
       ("07", "ar-edge001.access.log-20250301.gz", "504", "/home")]


def test_each_file_is_taken_in_once_whatever_the_runs(spark, scratch):
    for name, lines in FILES.items():
        write(f"{scratch}/in", name, lines)
    known = carriers(spark, ("pe", "00"), ("ar", "07"))
    ingest_log_files(spark, f"{scratch}/in", known, f"{scratch}/a", period="20250302")
    assert table(spark, f"{scratch}/a") == ALL[:2]
    for iso in ("ar", None, None):
        ingest_log_files(spark, f"{scratch}/in", known, f"{scratch}/a", iso=iso)
    assert table(spark, f"{scratch}/a") == ALL
    assert [(r.file_name, r.line, r.reason) for r in quarantined_lines(spark, f"{scratch}/a").collect()] == [
        ("pe-edge001.access.log-20250301.gz", "junk", "no_match")]
    # A country that gets its carrier later was left unread, so its file is still taken in.
    ingest_log_files(spark, f"{scratch}/in", carriers(spark, ("zz", "09")), f"{scratch}/a")
    assert table(spark, f"{scratch}/a") == [*ALL, ("09", "zz-edge001.access.log-20250301.gz", "505", "/home")]


def test_late_files_join_their_day_and_a_stopped_run_is_repeated_without_repeats(spark, scratch):
    known = carriers(spark, ("pe", "00"), ("ar", "07"))
    names = list(FILES)
    write(f"{scratch}/in", names[0], FILES[names[0]])
    ingest_log_files(spark, f"{scratch}/in", known, f"{scratch}/a")
    # As if the run had stopped after writing its rows and before noting that it was done.
    shutil.move(f"{scratch}/a/ledger/commits/0", f"{scratch}/moved")
    crc = f"{scratch}/a/ledger/commits/.0.crc"
    if os.path.exists(crc):
        shutil.move(crc, f"{scratch}/moved.crc")
    for name in names[1:]:
        write(f"{scratch}/in", name, FILES[name])
        os.utime(f"{scratch}/in/{name}", (1, 1))  # older than what came before
    ingest_log_files(spark, f"{scratch}/in", known, f"{scratch}/a", files_per_batch=1)
    assert table(spark, f"{scratch}/a") == ALL


def test_no_carriers_leave_all_files_unread(spark, scratch):
    write(f"{scratch}/in", "pe-edge001.access.log-20250301", [line("1", 1)])
    ingest_log_files(spark, f"{scratch}/in", carriers(spark), f"{scratch}/a")
    assert not os.path.exists(f"{scratch}/a")


def test_file_name_glob():
    assert file_name_glob(["pe"], "202503") == "{[pP][eE]}-*access.log-202503*"


def test_log_files_are_read_by_country_and_day(spark, scratch):
    for name, lines in FILES.items():
        write(scratch, name, lines)
    odd = read_log_files(spark, log_globs(scratch, "PE")).select("file_name").distinct().collect()
    assert [x[0] for x in odd] == ["PE-edge 2 %41#é.access.log-20250302"]
    found = read_log_files(spark, log_globs(scratch, "pe", ["20250301"])).collect()
    assert sorted(map(tuple, found)) == sorted(
        ("pe-edge001.access.log-20250301.gz", x) for x in (line("501", 1), "junk", line("501", 1)))


def test_audience_files_keep_quotes_and_repeats(spark, scratch):
    write(scratch, "descriptions.tsv.gz", ['u1\t"hola  mundo', "u2\t"])
    write(scratch, "friends.tsv", ['a\t"b', 'a\t"b'])
    write(scratch, "segment.txt", ["u1", " u1", "u1"])
    assert [tuple(x) for x in read_descriptions(spark, f"{scratch}/descriptions.tsv.gz").collect()] == [("u1", '"hola  mundo'), ("u2", None)]
    assert [tuple(x) for x in read_friendships(spark, f"{scratch}/friends.tsv").collect()] == [("a", '"b')] * 2
    assert sorted(x[0] for x in read_segment(spark, f"{scratch}/segment.txt").collect()) == [" u1", "u1"]
