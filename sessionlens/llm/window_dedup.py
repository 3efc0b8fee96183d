"""Remove passages that occur more than once in a corpus, by counting fixed-length word windows.

Every window of words has a Rabin-Karp hash.  Counting all of them would shuffle a hash per
word of the corpus, so windows are sieved first.  Each window has an anchor, the run of fewer
words in it with the least hash; neighbouring windows with the same anchor form a span of text.
Equal windows have equal anchors, and about one word in ten begins an anchor.

* A span whose anchor occurs nowhere else holds no repeated window.
* A span that occurs again as a whole has only repeated windows.
* The rest, where copies begin, end or differ, have their windows counted one by one, a
  single time for each different span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sessionlens.llm.small_tables import others_apart, stored, text_mark
from sessionlens.llm.words import Words, bounded_batches, rolling_hash, text_slices
from sessionlens.session import materialize

ANCHOR_WORDS = 16


def _spans(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of the first and last window of every span, and the hashes of its anchor and text."""
    run = min(ANCHOR_WORDS, size)
    first, _, _ = words.windows(size)
    gram = np.full(len(words.start) + 1, ~np.uint64(0))
    at, held, _ = words.windows(run)
    gram[at] = held
    best = first.copy()
    for step in range(1, size - run + 1):
        better = gram[first + step] < gram[best]
        best[better] = first[better] + step
    anchor, begin, windows = np.unique(best, return_index=True, return_counts=True)
    begin = first[begin]
    last = begin + windows - 1
    return begin, last, gram[anchor], rolling_hash(words.hash, begin, last + size)


def _rows_of(words: Words, first: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.word_at, first, "right") - 1


def _merged(spans: Column, size: int) -> Column:
    """Maximal word intervals [from, to) covered by the windows of sorted spans (first, last)."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def merge(spans: pa.Array) -> pa.Array:
        flat, count = spans.flatten(), spans.value_lengths().to_numpy()
        # Each row's words are numbered apart from those of other rows.
        apart = np.repeat(np.arange(len(count)), count) << 32
        first, end = (flat.field(x).to_numpy().astype(np.int64) + apart for x in ("first", "last"))
        end = np.maximum.accumulate(end + size) if len(end) else end
        opens = np.ones(len(first), bool)
        opens[1:] = first[1:] > end[:-1]
        begin = np.flatnonzero(opens)
        stop = np.append(begin[1:], len(first))[:len(begin)] - 1
        bounds = np.stack((first[begin], end[stop]), 1).ravel() & 0xFFFFFFFF
        at = np.searchsorted(begin, np.concatenate(([0], np.cumsum(count))))
        return pa.ListArray.from_arrays(pa.array(2 * at, pa.int32()), pa.array(bounds, pa.int32()))

    return merge(spans)


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("words", LongType()),
                         StructField("removed", LongType())]))
def cut_intervals(text: pa.Array, bounds: pa.Array) -> pa.Array:
    """Texts without the words in the intervals, and how many words they had and lost.

    The white space before a removed passage stays and that after it goes.
    """
    out = []
    for a, b in text_slices(text):
        words, part = Words(text.slice(a, b - a)), bounds.slice(a, b - a).fill_null([])
        lists = part.flatten().to_numpy()
        owner = np.repeat(np.arange(b - a), part.value_lengths().to_numpy())[::2]
        begin, end = lists[0::2] + words.word_at[owner], lists[1::2] + words.word_at[owner]
        size = len(words.bytes)
        begins_at = np.append(words.start, size)
        stop = np.where(end < words.word_at[owner + 1], begins_at[end], words.text_at[owner + 1])
        change = np.zeros(size + 1, np.int32)
        np.add.at(change, begins_at[begin], 1)
        np.add.at(change, stop, -1)
        kept = np.cumsum(change)[:size] == 0
        at = np.concatenate(([0], np.cumsum(kept)))[words.text_at].astype(np.int32)
        left = pa.StringArray.from_buffers(b - a, pa.py_buffer(at), pa.py_buffer(words.bytes[kept]))
        removed = np.bincount(owner, end - begin, b - a).astype(np.int64)
        out.append(pa.StructArray.from_arrays([left, pa.array(words.counts.astype(np.int64)), pa.array(removed)],
                                              names=["text", "words", "removed"]))
    kind = pa.struct([("text", pa.string()), ("words", pa.int64()), ("removed", pa.int64())])
    return pa.concat_arrays(out) if out else pa.array([], kind)


def remove_repeated_passages(documents: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that a repeated window of ``size`` words covers.

    A window is repeated if its word sequence also starts anywhere else in the corpus, the same
    document included; all occurrences go.  Windows are judged on the input.  Returns the
    input's columns with the new ``text`` and a struct ``passages`` (words, removed, intervals:
    flat list of first and next word of each), which replaces an input column of that name.
    A null text becomes empty; repeated rows repeat each other's windows; documents shorter than
    a window stay as they are; an empty table gives no rows.
    """
    return others_apart(bounded_batches(documents), ["doc_id", "text"], "passages", lambda x: _without_repeats(x, size))


def _without_repeats(documents: DataFrame, size: int) -> DataFrame:
    row = [F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_doc"),
           text_mark(F.col("text")).alias("_row")]
    texts = documents.select(*row, "text")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                words = Words(part.column("text"))
                first, last, anchor, span = _spans(words, size)
                owner = _rows_of(words, first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_doc").take(pa.array(owner)), part.column("_row").take(pa.array(owner)),
                     *(pa.array((x - words.word_at[owner]).astype(np.int32)) for x in (first, last)),
                     pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64))],
                    names=["_doc", "_row", "first", "last", "anchor", "span"])

    spans = materialize(texts.mapInArrow(
        find, "_doc long, _row long, first int, last int, anchor long, span long"), "spans")
    anchors = stored(spans.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"))
                     .where("n > 1").select("anchor", "differ"), "repeated-anchors")
    suspect = materialize(spans.join(anchors, "anchor").drop("anchor"), "suspect-spans")
    place = ["_doc", "_row", "first", "last"]
    differing = suspect.where("differ")
    kinds = materialize(differing.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one")),
                        "different-spans")
    again = stored(kinds.where("n > 1").select("span"), "repeated-spans")
    listed = stored(kinds.select("one.*").groupBy("_doc", "_row").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")), "listed-spans", 2 + 2 * F.size("spans"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                words, held = Words(part.column("text")), part.column("spans")
                flat = held.flatten()
                begin, last = (flat.field(x).to_numpy().astype(np.int64) for x in ("first", "last"))
                windows = last - begin + 1
                owner = np.repeat(np.repeat(np.arange(b - a), held.value_lengths().to_numpy()), windows)
                first = np.arange(len(owner)) + np.repeat(begin - np.cumsum(windows) + windows, windows)
                start = first + words.word_at[owner]
                value = rolling_hash(words.hash, start, start + size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_doc").take(pa.array(owner)), part.column("_row").take(pa.array(owner)),
                     pa.array(first.astype(np.int32)), pa.array(value.view(np.int64))],
                    names=["_doc", "_row", "first", "window"])

    windows = materialize(texts.join(listed, ["_doc", "_row"]).mapInArrow(
        count, "_doc long, _row long, first int, window long"), "windows")
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    removed = (suspect.where("not differ").select(*place)
               .union(differing.join(again, "span").select(*place))
               .union(windows.join(repeated, "window").select("_doc", "_row", "first", F.col("first").alias("last"))))
    intervals = stored(removed.groupBy("_doc", "_row")
                       .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
                       .select("_doc", "_row", _merged(F.col("spans"), size).alias("_bounds")),
                       "repeated-passages", 2 + F.size("_bounds"))
    # Else a filter on the result would be moved below it and cut every text a second time.
    cut = cut_intervals.asNondeterministic()
    joined = documents.select("*", *row).join(intervals, ["_doc", "_row"], "left")
    return (joined.withColumn("_cut", cut("text", "_bounds"))
            .select("doc_id", F.col("_cut.text").alias("text"), "others",
                    F.struct("_cut.words", "_cut.removed", F.coalesce("_bounds", F.array().cast("array<int>"))
                             .alias("intervals")).alias("passages")))
