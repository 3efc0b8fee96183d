"""Group documents whose word shingles overlap, by an exact join in the Jaccard metric space.

One minus the Jaccard similarity is a metric, but unrelated documents all lie at distance 1,
where the triangle inequality separates nothing.  So the space is first cut where it is empty:
two sets can only be similar if they share one of the few first shingles of each in a common
order.  The least set that has such a shingle is the pivot of a region; every set joins the
regions of its shingles' pivots, so each similar pair meets in one.  Within a region, sets near
the pivot are linked to it; of the others, those within a triangle-inequality window of the
pivot are compared with the near ones; and what is left forms a region of its own, with a new
pivot, until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.small_tables import stored
from sessionlens.llm.words import Words, bounded_batches, rolling_hash, text_slices, whole_groups
from sessionlens.session import materialize

#: Counters for finding very common shingles; and shingles that one task holds at once.
COUNTERS = 1 << 22
REGION_SHINGLES = 4_000_000
#: Percent of a set's shingles looked at beyond those that a similar set must share one of.  Similar
#: sets then share many, which tells them from sets that have only a passage in common.
MARGIN = 10


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    words = Words(texts, fold_case=True)
    _, value, at = words.windows(size)
    for i, n in enumerate(words.counts):
        if n >= size:
            yield np.unique(value[at[i]:at[i + 1]])
        elif n:
            yield rolling_hash(words.hash, words.word_at[i:i + 1], words.word_at[i + 1:i + 2])
        else:
            yield np.zeros(0, np.uint64)


def _name(held: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int.from_bytes(hashlib.md5(held.tobytes()).digest()[:8], "little", signed=True)


def _common_counters(documents: DataFrame, size: int) -> np.ndarray:
    """For each counter, how common its shingles are: 0 for nearly all, else the count's magnitude.

    All shingles of all texts are counted in a fixed number of counters; a partition
    sends those well above its average.  This only orders shingles, so that those of widely
    shared passages come last; it decides nothing about similarity.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                _, value, _ = Words(batch.column(0).slice(a, b - a), fold_case=True).windows(size)
                np.add.at(seen, (value & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        high = np.flatnonzero(seen > 8 + 4 * seen.mean())
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(seen[high])], names=["counter", "n"])

    found = (documents.select("text").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).where("n > 32").toPandas())
    level = np.zeros(COUNTERS, np.uint8)
    level[found.counter.to_numpy(np.int64)] = np.log2(found.n.to_numpy(np.float64)).astype(np.uint8)
    return level


def _link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one of its component; links are pairs with the similarity asked for."""
    size = np.array([len(x) for x in sets])
    held, at = np.concatenate(sets), np.concatenate(([0], np.cumsum(size)))
    _, held = np.unique(held, return_inverse=True)
    root = np.arange(len(sets))
    marked = np.zeros(int(held.max()) + 1, bool)

    def similarity(one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared and all shingles of one set and each of the others."""
        own = held[at[one]:at[one + 1]]
        marked[own] = True
        length = size[others]
        begin = np.cumsum(length) - length
        where = np.arange(int(length.sum())) + np.repeat(at[others] - begin, length)
        shared = np.add.reduceat(marked[held[where]].astype(np.int64), begin)
        marked[own] = False
        return shared, size[one] + length - shared

    def link(one: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(root[others], root[one]))
        root[np.isin(root, roots)] = roots[0]

    region = np.argsort(size, kind="stable")
    reach = 1 - percent / 100
    while len(region) > 1:
        pivot, others = region[0], region[1:]
        shared, union = similarity(pivot, others)
        near = 100 * shared >= percent * union
        distance = 1 - shared / union
        if near.any():
            link(pivot, others[near])
            inner, inner_distance = others[near], distance[near]
            for one, far in zip(others[~near], distance[~near]):
                # Within the window, and not yet known to be connected.
                window = inner[(inner_distance >= far - reach - 1e-9) & (root[inner] != root[one])]
                if far <= 2 * reach + 1e-9 and len(window):
                    shared, union = similarity(one, window)
                    if (found := 100 * shared >= percent * union).any():
                        link(one, window[found])
        region = others[~near]
    return root


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Find each document's group: (doc_id, n_shingles, component_id).

    A document is the set of its distinct runs of ``size`` words, A-Z lower-cased; with fewer
    words, the whole text is its only run.  Documents are linked when their sets share at
    least ``percent`` of their union; ``component_id`` is the least doc_id reachable by links.
    Null and empty texts have no set and link with nothing.  Each repeated row is returned;
    rows with a null id take part, and such a group's id is its least known one.  An empty table
    gives no rows; other columns are ignored.  Sets are told apart by 64-bit hashes.
    """
    documents = bounded_batches(documents).select(F.col("doc_id").cast("long"), "text")
    level = documents.sparkSession.sparkContext.broadcast(_common_counters(documents, size))

    def first_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                names, counts, firsts = [], [], []
                for held in shingle_sets(batch.column("text").slice(a, b - a), size):
                    n = len(held)
                    names.append(_name(held))
                    counts.append(n)
                    common = level.value[(held & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                    order = np.argsort((held >> np.uint64(6)) | (common << np.uint64(58)), kind="stable")
                    # Similar sets share percent of their shingles, so one of these, and MARGIN percent more.
                    kept = n - (n * percent + 99) // 100 + 1 + n * MARGIN // 100
                    firsts.append(held[order[:kept]].view(np.int64) if n else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(names, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(firsts, pa.list_(pa.int64()))], names=["doc_id", "set", "n", "firsts"])

    sets = materialize(documents.mapInArrow(first_shingles, "doc_id long, set long, n long, firsts array<long>"),
                       "first-shingles")
    # Equal sets count once from here on, as the one with the least doc_id.
    classes = stored(sets.where("n > 0").groupBy("set", "n").agg(F.min("doc_id").alias("least")), "distinct-sets", 3)
    sharing = Window.partitionBy("shingle")
    weakest_first = Window.partitionBy("set").orderBy("shared", "pivot").rowsBetween(Window.unboundedPreceding, 0)
    shared = (sets.join(classes.select("set", "least"), "set").where(F.col("doc_id").eqNullSafe(F.col("least")))
              .select("set", F.explode("firsts").alias("shingle"))
              .select("set", F.min("set").over(sharing).alias("pivot"), F.max("set").over(sharing).alias("last"))
              .where("pivot < last").groupBy("set", "pivot").agg(F.count("*").alias("shared"))
              .select("set", "pivot", F.sum("shared").over(Window.partitionBy("set")).alias("shared"),
                      F.sum("shared").over(weakest_first).alias("up_to_here")))
    # A similar set may be smaller, and then has a smaller margin.  Two similar sets share more first
    # shingles than the margin, so if each leaves the regions that hold up to half of its own, one remains
    # where they meet.
    margin = F.col("n") * percent * MARGIN / 10_000
    enough = (F.col("shared") > F.floor(margin)) & (F.col("up_to_here") > margin / 2)
    region = Window.partitionBy("pivot")
    # A region too large for one task is cut into blocks, and every two blocks meet in a task.
    regions = stored(
        classes.join(shared, "set").where(enough)
        .select("set", "least", "pivot", F.count("*").over(region).alias("members"),
                F.ceil(F.sum("n").over(region) / REGION_SHINGLES).cast("int").alias("blocks"))
        .where("members > 1").drop("members"), "regions", 4)

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                found = [x for x in shingle_sets(batch.column("text").slice(a, b - a), size) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_name(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    names=["set", "shingles"])

    least = stored(regions.select("least").distinct(), "region-members")
    members = documents.join(least, F.col("doc_id").eqNullSafe(F.col("least")), "left_semi")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    tasks = (members.mapInArrow(whole_sets, "set long, shingles binary").join(regions, "set")
             .select("pivot", "set", "shingles", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     "set", "shingles"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, names = table["task"].to_numpy(), table["set"].to_numpy()
            shingles = table["shingles"].to_pylist()
            bounds = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            edges = []
            for a, b in zip(bounds, bounds[1:]):
                own, which = np.unique(names[a:b], return_index=True)
                if len(own) > 1:
                    root = _link_region([np.frombuffer(shingles[a + i], np.uint64) for i in which], percent)
                    linked = np.flatnonzero(root != np.arange(len(own)))
                    edges.append((own[linked], own[root[linked]]))
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*edges)], names=["a", "b"])

    edges = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")
    groups = connected_components(edges).toDF("set", "group")
    grouped = groups.join(classes, "set")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    moved = stored(grouped.join(least, "group").select("set", "component_id"), "set-groups", 2)
    # A document's own class gives its group's id where the class is linked with no other.
    return (sets.drop("firsts").join(classes.select("set", "least"), "set", "left").join(moved, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "least", "doc_id").alias("component_id")))
