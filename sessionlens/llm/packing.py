"""Pack documents into training sequences: dominance reduction, then best fit.

Documents longer than a sequence are cut so that only their first piece is shorter.
What remains is a bin-packing problem over piece lengths.  As lengths are bounded by the
sequence length, the whole instance is a table of counts per length, whatever the size of
the corpus: the counts are packed as such, and the pieces then take the places that the
packing has for their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.chunks import KEPT_CHUNKS, text_encoder
from sessionlens.llm.small_tables import stored
from sessionlens.llm.words import bounded_batches, texts_in_slices
from sessionlens.session import materialize

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _largest(count: np.ndarray, limit: int) -> int:
    """The greatest length up to ``limit`` that is still to be packed; 0 if none."""
    left = np.flatnonzero(count[:limit + 1])
    return int(left[-1]) if len(left) else 0


def _dominating_set(count: np.ndarray, room: int) -> tuple[int, ...] | None:
    """Pieces that fill ``room`` at least as well as every other choice would; None if not proven.

    Martello and Toth's criterion: a set dominates another if the other's pieces can be
    parted among its own.  It stays true as pieces are used up, while the set's own last.
    """
    first = _largest(count, room)
    if first in (0, room):
        return (first,) if first else ()
    sizes = np.flatnonzero(count[:room + 1])
    smallest = np.repeat(sizes[:3], np.minimum(count[sizes[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return (first,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two pieces fit at most.  ``lower`` is the best partner, no longer than the piece itself.
    floor = np.zeros(room + 1, np.int64)
    floor[sizes] = sizes
    lower = np.maximum.accumulate(floor)[np.minimum(sizes, room - sizes)]
    if first >= (sizes + lower)[lower > 0].max(initial=0):
        return (first,)
    count[first] -= 1
    second = _largest(count, room - first)
    count[first] += 1
    return (first, second) if second >= lower.max() else None


def pack_lengths(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``count[n]`` pieces of each length n into as few sequences as possible.

    Returns (lengths in a sequence, number of such sequences).  Sets that provably belong
    to an optimal packing are fixed first, for as many sequences as their pieces last; the
    rest goes, longest first, to the sequence with the least room that still fits.
    """
    count = count.astype(np.int64).copy()
    packed: list[tuple[tuple[int, ...], int]] = []
    for longest in range(capacity, 0, -1):
        while count[longest]:
            count[longest] -= 1
            beside = _dominating_set(count, capacity - longest)
            count[longest] += 1
            if beside is None:
                break
            filled = (longest, *beside)
            times = min(int(count[n]) // filled.count(n) for n in filled)
            packed.append((filled, times))
            for n in filled:
                count[n] -= times
    by_room: dict[int, dict[tuple[int, ...], int]] = {capacity: {(): int(count.sum())}}
    for n in range(capacity, 0, -1):
        left = int(count[n])
        for room in sorted(x for x in by_room if x >= n):
            for filled, sequences in list(by_room[room].items()):
                for each in (room // n, left % (room // n)):
                    taking = min(sequences, left // each) if each else 0
                    if taking:
                        rest = by_room.setdefault(room - n * each, {})
                        rest[filled + (n,) * each] = rest.get(filled + (n,) * each, 0) + taking
                        by_room[room][filled] -= taking
                        sequences, left = sequences - taking, left - taking * each
                if not by_room[room][filled]:
                    del by_room[room][filled]
    return packed + [x for group in by_room.values() for x in group.items() if x[0]]


def _places(packed: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length: from which piece of that length on, the first sequence taken, and the offset in it."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for filled, times in packed:
        offset = 0
        for n in filled:
            places.setdefault(n, []).append((taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    return {n: np.array(x, np.int64) for n, x in places.items()}


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False, kept_words: int = KEPT_CHUNKS) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, and with ``keep_ids`` the piece's ids (little-endian unsigned 32-bit), so that
    grouping by sequence_id gives the sequences.  Each text is followed by ``end_id``.  A
    null text counts as empty and gives one piece of one token; each row of a repeated
    doc_id is packed; an empty table gives no rows; other columns are ignored.  Workers remember
    the ids of up to twice ``kept_words`` words; fewer take less memory and more time.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, kept_words)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        kind = "<u2" if max(encoder.id_limit, end_id + 1) <= 1 << 16 else "<u4"
        for batch in texts_in_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(batch.column("text").to_pylist())):
                ids += end
                bounds = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    held = ids[4 * a:4 * b]
                    kept = np.frombuffer(held, "<u4").astype(kind).tobytes() if keep_ids else None
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(held), part, int(seen[b - a]), kept))
                    seen[b - a] += 1
            columns = list(zip(*rows))[:7 + keep_ids]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, arrow)], names=names)

    schema = _PIECES + ", ids binary" * keep_ids
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    arrow = [kinds[x.split()[1]] for x in schema.split(", ")]
    pieces = materialize(bounded_batches(documents).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "pieces")

    # A piece's number among all of its length: those of earlier partitions, then its own.
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    # One row per partition, small enough to broadcast, so that the ids stay where they are.
    per_part = stored(per_part.select("length", "part", before.alias("before")).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")), "earlier-pieces", F.size("before"))
    # At most one row per length comes to the driver.
    count = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        count[length] = n
    places = _places(pack_lengths(count, capacity))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(x).to_numpy() for x in ("length", "nth"))
            sequence, offset = np.empty_like(nth), np.empty_like(nth)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                table = places[int(n)]
                at = np.searchsorted(table[:, 0], nth[rows], "right") - 1
                sequence[rows] = table[at, 1] + nth[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            kept = {x: batch.column(x) for x in batch.schema.names if x != "nth"}
            if keep_ids:
                kept["ids"] = pa.array([np.frombuffer(x, f"<u{len(x) // n}").astype("<u4").tobytes()
                                        for x, n in zip(kept["ids"].to_pylist(), length.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.values(), pa.array(sequence), pa.array(offset)],
                                             names=[*kept, "sequence_id", "offset"])

    numbered = (pieces.join(per_part, "part")
                .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
                        (F.col("before")[F.col("length")] + F.col("nth")).alias("nth")))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               + "ids binary, " * keep_ids + "sequence_id long, offset long")
