"""Exact k-means over integer vectors that rescans only vectors whose bounds have run out.

A vector assigned to its nearest centroid stays there until centroids have moved by more than
the gap between its distances to the second nearest and to the nearest one.  Each block of
vectors keeps a heap per cluster, ordered by that gap plus the drift summed up when it was
measured.  As the drift grows, expired vectors come off the top of the heap; only they are
compared with all centroids again, in integer arithmetic.

Blocks stay where they are: no round shuffles vectors.  A round sends the changes in the
clusters' sums, k times the dimension, to the driver, and the new centroids back.  Blocks of one
round are made from those of the round before in the same partition, so those of a lost executor
are recomputed from the table by as many steps as there were rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
#: Scaled components stay below this, so that squared distances fit into 64 bits.
MAX_COMPONENT = 1 << 27
_BLOCK = "ids array<long>, vectors binary, cluster binary, gap binary, heap binary, totals array<long>"
_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]


def _block(ids: pa.Array, *parts: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
               *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in parts),
               pa.array([totals.ravel()], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=_NAMES)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def _expired(heap: np.ndarray, gap: np.ndarray, size: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Vectors whose gap the drift has used up, and what is left of each cluster's heap.

    A heap is kept fully sorted, so all that has expired lies in front.
    """
    popped, left, at = [], [], 0
    for n, moved in zip(size, drift):
        held = heap[at:at + n]
        expired = np.searchsorted(gap[held], moved * (1 + 1e-12), "right")
        popped.append(held[:expired])
        left.append(held[expired:])
        at += n
    return np.concatenate(popped), left


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
    """Bring blocks up to date with the centroids; totals: changes of sums and counts, at last distances per cluster."""
    k, width = centroids.shape
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values
            vectors, cluster, gap, heap = (np.frombuffer(batch.column(x)[row].as_buffer(), kind) for x, kind in (
                ("vectors", np.int32), ("cluster", np.int32), ("gap", np.float64), ("heap", np.int32)))
            vectors, cluster, gap = vectors.reshape(-1, width).astype(np.int64), cluster.copy(), gap.copy()
            if len(cluster):
                popped, left = _expired(heap, gap, np.bincount(cluster, minlength=k), drift)
            else:
                popped, left = np.arange(len(vectors), dtype=np.int32), [np.zeros(0, np.int32)] * k
                cluster, gap = np.full(len(vectors), -1, np.int32), np.zeros(len(vectors))
            totals = np.zeros((k, width + 1), np.int64)
            if len(popped):
                distance = squared_distances(vectors[popped], centroids)
                before, nearest = cluster[popped], distance.argmin(axis=1)
                near = np.sqrt(distance[np.arange(len(popped)), nearest])
                distance[np.arange(len(popped)), nearest] = np.iinfo(np.int64).max
                # The bounds are narrowed by more than rounding can add.
                gap[popped] = np.sqrt(distance.min(axis=1)) * (1 - 1e-12) - near * (1 + 1e-12) - 1e-6 + drift[nearest]
                if k == 1:
                    gap[popped] = np.inf
                cluster[popped] = nearest
                moved = before != nearest
                counted = np.column_stack((vectors[popped[moved]], np.ones(int(moved.sum()), np.int64)))
                np.add.at(totals, nearest[moved], counted)
                known = before[moved] >= 0
                np.subtract.at(totals, before[moved][known], counted[known])
                left = [np.concatenate((x, popped[nearest == j])) for j, x in enumerate(left)]
            heap = np.concatenate([x[np.argsort(gap[x], kind="stable")] for x in left]).astype(np.int32)
            if last:
                apart = vectors - centroids[cluster]
                gap = np.einsum("ij,ij->i", apart, apart)
                totals = np.zeros(k, np.int64)
                np.add.at(totals, cluster, gap)
            yield _block(ids, vectors.astype(np.int32), cluster, gap, heap, totals=totals)


def _totals(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all blocks' totals: one number per cluster and component."""
    out = np.zeros(int(np.prod(shape)), np.int64)
    for at, total in blocks.select(F.posexplode("totals").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect():
        out[at] = total
    return out.reshape(shape)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Cluster the ``embedding`` of each row: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components x become integers floor(``scale`` * x).  The first centroids are the ``k`` vectors
    with the least SHA-256 of ``seed``:vec_id.  Each round assigns all vectors to the nearest
    centroid (of equally near ones, the first) and moves every centroid that has vectors to the
    floor of their mean; a last assignment follows.  ``distance`` is squared; ``centroid_sha256``
    is that of the final centroid's components, joined by commas.

    Left out are null vectors and those with another number of components than ``width``, with null,
    infinite or NaN components, or with scaled ones of MAX_COMPONENT or more.  Rows with equal or
    null ids are separate vectors; a null id hashes as an empty one.  Fewer vectors than ``k`` are the
    first centroids all; an empty table gives no rows; other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT / scale))
    kept = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where((F.size("embedding") == width) & sound))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "embedding").limit(k).collect()
    centroids = np.floor(np.array([x.embedding for x in first], np.float64).reshape(-1, width) * scale).astype(np.int64)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                held = part.column("embedding").flatten().to_numpy()
                none = np.zeros(0, np.int32)
                yield _block(part.column("vec_id"), np.floor(held * scale).astype(np.int32), none, none, none, totals=none)

    def assigned(before: DataFrame, last: bool = False) -> DataFrame:
        step = _step(centroids.copy(), drift.copy(), last)
        return before.mapInArrow(step, _BLOCK).persist(StorageLevel.MEMORY_AND_DISK)

    drift = np.zeros(len(centroids))
    state = kept.mapInArrow(blocks, _BLOCK)
    sums = np.zeros((len(centroids), width + 1), np.int64)
    for _ in range(rounds if len(first) else 0):
        before, state = state, assigned(state)
        sums += _totals(state, sums.shape)
        before.unpersist()
        count = np.maximum(sums[:, -1:], 1)
        new = np.where(sums[:, -1:] > 0, sums[:, :-1] // count, centroids)
        moved = np.sqrt(((new - centroids) ** 2).sum(axis=1))
        others = [np.delete(moved, j).max(initial=0) for j in range(len(moved))]
        centroids, drift = new, drift + moved + others
    state = assigned(state, last=True)
    inertia = _totals(state, (len(centroids),)).tolist()
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cluster, distance = (np.frombuffer(batch.column(x)[row].as_buffer(), kind)
                                     for x, kind in (("cluster", np.int32), ("gap", np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(cluster), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return state.mapInArrow(rows, "vec_id long, cluster int, distance long").select(
        "vec_id", "cluster", "distance", of_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def _step(centroids: np.ndarray, drift: np.ndarray, last: bool) -> Callable:
    return lambda batches: _assign(batches, centroids, drift, last)
