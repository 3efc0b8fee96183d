"""Find near-duplicate embeddings with cross-polytope hashing and verify every candidate pair.

A vector is rotated at random by three rounds of sign flips and fast Hadamard transforms, and
hashed to the signed axis nearest to it.  Several such hashes name a bucket of a table, and the
vector is also put into the buckets that the second-nearest axes name.  Vectors that meet in a
bucket are compared exactly; of several buckets with the same vectors, one is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.small_tables import stored
from sessionlens.llm.words import mix, whole_groups
from sessionlens.session import materialize

TABLES = 8
BLOCK = 2048


def _hadamard(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[1]:
        pair = x.reshape(len(x), -1, 2, step)
        x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), 2).reshape(len(x), -1)
        step *= 2
    return x


def bucket_codes(unit: np.ndarray, hashes: int, tables: int = TABLES, seed: int = 11) -> np.ndarray:
    """Bucket names (rows, tables, 1 + hashes): the vector's own bucket, then those with one second choice."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    random = np.random.default_rng(seed)
    out = np.empty((len(unit), tables, 1 + hashes), np.uint64)
    for table in range(tables):
        axes = np.empty((hashes, 2, len(unit)), np.uint64)
        for which in range(hashes):
            x = padded
            for _ in range(3):
                x = _hadamard(x * random.choice([-1.0, 1.0], width)) / math.sqrt(width)
            size = np.abs(x)
            for choice in range(2):
                best = size.argmax(1)
                rows = np.arange(len(x))
                axes[which, choice] = 2 * best + (x[rows, best] < 0)
                size[rows, best] = -1
        for probe in range(1 + hashes):
            name = np.full(len(unit), table * 4096 + unit.shape[1] * 1_000_003, np.uint64)
            for which in range(hashes):
                name = mix(name + axes[which, int(which == probe - 1)] + np.uint64(1))
            out[:, table, probe] = name
    return out.view(np.int64)


def _unit(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _compare(unit: np.ndarray, codes: np.ndarray, side: np.ndarray, bucket: int,
             threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Similar pairs (one, other, whether this is the first bucket that they share); code 0 is no bucket."""
    last = np.iinfo(np.int64).max
    for at in range(0, len(unit), 256):
        one, other = np.nonzero(unit[at:at + 256] @ unit[at:].T >= threshold)
        one, other = one + at, other + at
        apart = (one < other) & ((side[one] != side[other]) | (side.min() == side.max()))
        one, other = one[apart], other[apart]
        for cut in range(0, len(one), 50_000):
            a, b = one[cut:cut + 50_000], other[cut:cut + 50_000]
            left, right = codes[a][:, :, :, None], codes[b][:, :, None, :]
            shared = np.where((left == right) & (left != 0), left, last)
            shared = shared.min((2, 3))
            first = shared[np.arange(len(a)), (shared < last).argmax(1)]
            yield a, b, first == bucket


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = TABLES) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id and embedding.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the least vec_id reachable by links, and ``kept`` is true for that one.
    Cosines are taken in double precision, so no link is wrong; one can only be missed if no
    table brings its two vectors together.  Vectors that are null, empty, zero or hold null or
    non-finite values link with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once; repeated rows count as further vectors; an empty table gives no rows.
    """
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    sound = (F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    marks = [F.when(sound, F.xxhash64("embedding")).alias("mark"),
             F.when(sound, F.xxhash64(F.lit(1), "embedding")).alias("second_mark")]
    classes = vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    shape = vectors.where(sound).agg(F.count("*"), F.max(F.size("embedding"))).first()
    # Enough hashes for several times more buckets than vectors.
    hashes = max(1, math.ceil(math.log(16 * max(shape[0], 1)) / math.log(2 * max(shape[1] or 1, 2))))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                for rows in np.array_split(np.flatnonzero(sizes == size), max(1, len(sizes) // 2000)):
                    if not len(rows):
                        continue
                    part = batch.take(pa.array(rows))
                    codes = bucket_codes(_unit(part.column("embedding")), hashes, tables).reshape(len(rows), -1)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * codes.shape[1], pa.int32()),
                                                     pa.array(codes.ravel()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "codes"])

    placed = materialize(classes.select("vec_id", "copies", *marks, "embedding").mapInArrow(
        place, f"vec_id long, copies long, mark long, second_mark long, embedding {kind}, codes array<long>"),
        "vector-buckets")
    # Most vectors are alone in their buckets and go no further.
    members = placed.select("mark", F.explode(F.array_distinct("codes")).alias("bucket"))
    shared = stored(members.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    members = materialize(members.join(shared, "bucket"), "bucket-members")
    different = stored(members.groupBy("bucket").agg(F.count("*").alias("n"), F.expr("bit_xor(mark)").alias("all"))
                       .groupBy("n", "all").agg(F.min("bucket").alias("bucket"))
                       .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "different-buckets", 2)
    meets = stored(members.join(different, "bucket").groupBy("mark").agg(
        F.collect_set(F.struct("bucket", "blocks")).alias("meets")), "vector-meetings", 1 + 2 * F.size("meets"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    codes = F.transform("codes", lambda x: F.when(F.array_contains("meets.bucket", x), x).otherwise(F.lit(0)))
    meeting = (placed.join(meets, "mark")
               .select("vec_id", "copies", "embedding", codes.alias("codes"), F.inline("meets"))
               .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                       "bucket", "own", "vec_id", "copies", "embedding", "codes"))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, ids, copies, bucket, side = (table[x].to_numpy() for x in ("task", "vec_id", "copies", "bucket", "own"))
            vectors, codes = (pa.concat_arrays(table[x].chunks) for x in ("embedding", "codes"))
            sizes = vectors.value_lengths().to_numpy()
            codes = codes.flatten().to_numpy().reshape(len(ids), tables, -1)
            edge = np.concatenate(([0], np.flatnonzero(np.diff(task)) + 1, [len(task)]))
            found = []
            for a, b in zip(edge[:-1], edge[1:]):
                if b - a < 2 or (sizes[a:b] != sizes[a]).any():
                    continue
                unit = _unit(vectors[a:b])
                links, root = np.zeros(b - a, np.int64), np.arange(b - a)
                for one, other, first in _compare(unit, codes[a:b], side[a:b], int(bucket[a]), threshold):
                    np.add.at(links, one[first], copies[a:b][other[first]])
                    np.add.at(links, other[first], copies[a:b][one[first]])
                    while (root[one] != root[other]).any():
                        low = np.minimum(root[one], root[other])
                        np.minimum.at(root, root[one], low)
                        np.minimum.at(root, root[other], low)
                        root = root[root]
                linked = np.flatnonzero((links > 0) | (root != np.arange(b - a)))
                found.append((ids[a:b][linked], links[linked], ids[a:b][root[linked]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["vec_id", "n", "near"])

    links = materialize(meeting.repartition("task").sortWithinPartitions("task").mapInArrow(
        verify, "vec_id long, n long, near long"), "vector-links")
    groups = connected_components(links.select("vec_id", "near")).toDF("vec_id", "component_id")
    linked = (placed.select("vec_id", "copies", "mark", "second_mark")
              .join(links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
              .join(groups, "vec_id", "left")
              .select("mark", "second_mark", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    result = vectors.select("vec_id", *marks).join(linked, ["mark", "second_mark"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
