"""Write web pages as WARC archives in which repeated payloads are revisits, and read them back.

Pages are grouped by the digest of their payload.  Of each group of equal payloads one page
keeps it as a response record; the others become revisit records that refer to it.
"""

from __future__ import annotations

import datetime
import gzip
import io
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.blobs import new_file, open_file
from sessionlens.llm.words import bounded_batches

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record; its HTTP header keeps the payload's length in revisits too."""
    payload = b"" if page["original"] is not None else page["payload"]
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {page['size']}\r\n\r\n").encode() + payload
    head = {"WARC-Type": "response" if page["original"] is None else "revisit",
            "WARC-Record-ID": _record_id(page["page_id"], page["digest"]), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    if page["url"] is not None:
        head["WARC-Target-URI"] = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", page["url"])
    if page["original"] is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(page["original"], page["digest"])}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, date: str | None = None) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzip archives in ``folder``/archives.

    Of rows with equal payloads of at least ``min_bytes`` bytes, that with the largest page_id
    is the response and the others are revisits of it; rows that repeat that page_id are
    responses as well.  A null html is an empty payload; a null url is left out; rows with a
    null page_id are revisits if any equal payload has an id.  An empty table gives no
    archives.  ``folder``/files lists the finished archives.  Other columns are ignored.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    headed = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
              .withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")}))
    # Headers alone find the originals; the reduction on the map side takes in very common payloads.
    originals = (headed.where(F.col("size") >= min_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))
    original = F.when((F.col("size") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    resolved = bounded_batches(headed).join(originals, "digest", "left").select("page_id", "url", "payload", "size", "digest",
                                                               original.alias("original"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next((x for x in batches if x.num_rows), None)
        if first is None:
            return
        records = 0
        with new_file(f"{folder}/archives", ".warc.gz") as (path, out):
            for batch in itertools.chain([first], batches):
                records += _write_batch(batch, out, date)
        yield pa.RecordBatch.from_pydict({"file": [path], "records": [records]})

    resolved.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/files")


def _write_batch(batch: pa.RecordBatch, out, date: str) -> int:
    """Each record is a gzip member of its own, so that it can be read by its offset."""
    for at in range(0, batch.num_rows, 64):
        for page in batch.slice(at, 64).to_pylist():
            out.write(gzip.compress(_record(page, date), 3))
    return batch.num_rows


def _header(source: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records of finished archives, with the page that each revisit refers to.

    Returns page_id, url, record_type, payload_digest, payload_bytes and refers_to, and with
    ``payloads`` the payload of responses (null for revisits).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            source, rows, held = io.BufferedReader(gzip.GzipFile(fileobj=open_file(path))), [], 0
            while source.readline():
                head = _header(source)
                block = source.read(int(head["content-length"]))
                source.read(4)
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                ids = [re.match("<urn:page:(-?[0-9]*):", head.get(x, "")) for x in ("warc-record-id", "warc-refers-to")]
                page_id, original = (int(x[1]) if x and x[1] else None for x in ids)
                rows.append((page_id, head.get("warc-target-uri"), head["warc-type"],
                             head["warc-payload-digest"].removeprefix("sha1:"), size, original)
                            + ((payload if head["warc-type"] == "response" else None,) if payloads else ()))
                held += len(block)
                if held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = _FIELDS + ", payload binary" * payloads
    fields = [x.split() for x in schema.split(", ")]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, (_, k) in zip(zip(*rows), fields)],
                                          names=[x for x, _ in fields])

    # The list of files is tiny, but each name in it is an archive to read.
    files = spark.read.parquet(f"{folder}/files").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)
