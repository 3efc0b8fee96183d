"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A record file is a sequence of frames: payload length (unsigned 64-bit), masked CRC-32C
of those eight bytes, payload, masked CRC-32C of the payload, all little-endian.  This
is the framing of TFRecord files.  A payload holds a document's ids as unsigned 16-bit
integers, or 32-bit ones where the vocabulary needs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.blobs import new_file, open_file
from sessionlens.llm.chunks import text_encoder
from sessionlens.llm.words import bounded_batches, texts_in_slices

_WRITTEN = "part int, at long, doc_id long, file string, offset long, bytes long, n_tokens long, local_start long"
_HEAD, _TAIL = 12, 4


def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """CRC-32C registers of every two-byte value, and tables that pass a register over 2**k zero bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0x82F63B78), one >> 1)
    byte = np.arange(256, dtype=np.uint32)
    shifted = [byte << np.uint32(8 * j) for j in range(4)]
    over = [np.stack([(x >> np.uint32(8)) ^ one[x & 255] for x in shifted])]
    for _ in range(40):
        over.append(np.stack([_pass_over(_pass_over(x, over[-1]), over[-1]) for x in shifted]))
    pair = np.arange(65536, dtype=np.uint32)
    return _pass_over(one[pair & 255], over[0]) ^ one[pair >> 8], over


def _pass_over(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][(crc >> 8) & 255]
            ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24])


_PAIR, _OVER = _crc_tables()


def masked_crcs(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of payloads of even length; payloads of similar length are reduced together."""
    size = np.array([len(x) for x in payloads], np.int64)
    level = np.ceil(np.log2(np.maximum(size // 2, 1))).astype(int)
    crc = np.zeros(len(payloads), np.uint32)
    for k in np.unique(level):
        rows = np.flatnonzero(level == k)
        width = 2 << k
        held = np.frombuffer(b"".join([payloads[i].rjust(width, b"\0") for i in rows]), "<u2")
        part = _PAIR[held.reshape(len(rows), -1)]
        for step in range(1, k + 1):
            part = _pass_over(part[:, 0::2], _OVER[step]) ^ part[:, 1::2]
        crc[rows] = part[:, 0]
    start = np.full(len(payloads), 0xFFFFFFFF, np.uint32)
    for k in range(int(size.max(initial=0)).bit_length()):
        start = np.where(size >> k & 1, _pass_over(start, _OVER[k]), start)
    crc = ~(crc ^ start)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def _small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def write_token_records(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Write every text's ids, followed by ``end_id``, in ascending ``doc_id`` order.

    Documents are range-partitioned by id; each partition becomes one file in
    ``folder``/records.  ``folder``/index lists for every document its file, the byte
    offset and length of its frame, its number of ids, and ``start``, the number of ids
    of all documents before it.  A null text counts as empty; null ids come first;
    repeated ids are all kept, ordered by text; an empty table gives an empty index;
    other columns are ignored.  ``tokenizer_file`` must be readable on every executor.
    """
    ordered = (bounded_batches(documents).select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        kind = np.dtype("<u2" if encoder.id_limit <= 1 << 16 else "<u4")
        part, at, offset, start = TaskContext.get().partitionId(), 0, 0, 0
        with new_file(f"{folder}/records", ".tfrecord") as (path, out):
            for batch in texts_in_slices(batches):
                found = [np.frombuffer(x, "<u4").astype(kind) for x in encoder.ids(batch.column("text").to_pylist())]
                ids = [np.append(x, kind.type(end_id)).tobytes() for x in found]
                sizes = np.array([len(x) for x in ids], "<u8")
                heads = [x.tobytes() for x in sizes]
                for head, head_crc, data, crc in zip(heads, masked_crcs(heads), ids, masked_crcs(ids)):
                    out.write(b"".join((head, head_crc.tobytes(), data, crc.tobytes())))
                frame = sizes.astype(np.int64) + _HEAD + _TAIL
                tokens = sizes.astype(np.int64) // kind.itemsize
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(at, at + n)), batch.column(0),
                     pa.array([path] * n, pa.string()), pa.array(offset + np.cumsum(frame) - frame),
                     pa.array(frame), pa.array(tokens), pa.array(start + np.cumsum(tokens) - tokens)],
                    names=[x.split()[0] for x in _WRITTEN.split(", ")])
                at, offset, start = at + n, offset + int(frame.sum()), start + int(tokens.sum())

    ordered.mapInArrow(write, _WRITTEN).write.parquet(f"{folder}/written")
    written = documents.sparkSession.read.parquet(f"{folder}/written")
    # One row per file: a running total over them gives each file's first position.
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("in_file"))
    before = F.sum("in_file").over(Window.orderBy("part")) - F.col("in_file")
    files = files.select("part", before.alias("before"))
    (written.join(files, "part")
     .select("doc_id", "file", "offset", "bytes", "n_tokens", (F.col("before") + F.col("local_start")).alias("start"))
     .write.parquet(f"{folder}/index"))


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that the index lists: (doc_id, start, ids), ids as little-endian unsigned 32-bit.

    Filter or reorder ``folder``/index to read a part or a shuffled order with
    :func:`read_frames`.  A frame whose lengths or checksums disagree raises an error.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.select("file").distinct().count()
    return read_frames(index.repartition(max(1, files), "file").sortWithinPartitions("file", "offset"))


def read_frames(index: DataFrame) -> DataFrame:
    """Read the frames that rows of the offset index point to, in the order given."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in _small_batches(batches):
            frames = []
            for row in batch.select(["file", "offset", "bytes"]).to_pylist():
                if row["file"] != path:
                    path, source = row["file"], open_file(row["file"])
                frames.append(source.read_at(row["bytes"], row["offset"]))
            heads, payloads = [x[:8] for x in frames], [x[_HEAD:-_TAIL] for x in frames]
            stored = np.frombuffer(b"".join([x[8:_HEAD] + x[-_TAIL:] for x in frames]), "<u4").reshape(-1, 2)
            sound = ((np.frombuffer(b"".join(heads), "<u8") == [len(x) for x in payloads])
                     & (stored[:, 0] == masked_crcs(heads)) & (stored[:, 1] == masked_crcs(payloads)))
            if not sound.all():
                raise ValueError(f"damaged record in {path}")
            width = [len(x) // n for x, n in zip(payloads, batch.column("n_tokens").to_pylist())]
            ids = [np.frombuffer(x, f"<u{w}").astype("<u4").tobytes() for x, w in zip(payloads, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "ids"])

    return index.select("doc_id", "file", "offset", "bytes", "n_tokens", "start").mapInArrow(
        read, "doc_id long, start long, ids binary")
