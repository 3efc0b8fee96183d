"""Audit how document filters interact: what each one removes in every order of application.

A document fails some set of filters, its mask, and is removed by the first of them in the
order.  All orders that begin alike are neighbours in lexicographic order, so the orders in
which a mask is removed at a given step form a few intervals of lexicographic ranks (read off
their Lehmer codes).  Each mask adds its document counts where such an interval begins and
takes them off where it ends; a running sum over the ranks then gives the removals of all
orders at once.  After the masks are counted, work no longer depends on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.words import SPACES
from sessionlens.session import materialize

_COUNTS = ("n", "good", "toxic")


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """Where removals of a mask begin (+1) or end (-1): (mask, step, rank, change).

    Bit i of a mask stands for filter i.  Intervals that touch are joined.
    """
    changes: dict[tuple[int, int, int], int] = {}
    for step in range(1, n_filters + 1):
        width = math.factorial(n_filters - step)
        for block, first in enumerate(permutations(range(n_filters), step)):
            passed = sum(1 << f for f in first[:-1])
            for mask in range(1, 1 << n_filters):
                if mask >> first[-1] & 1 and not mask & passed:
                    for rank, change in ((block * width, 1), ((block + 1) * width, -1)):
                        changes[mask, step, rank] = changes.get((mask, step, rank), 0) + change
    return [(*key, change) for key, change in changes.items() if change]


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """Removals by part, order of filters and step.

    ``masks`` has rows (part, mask, n, good, toxic): documents of a part that fail exactly the
    filters of a mask, and how many of them are good and toxic.  Rows of equal part and mask
    add up.  ``filters`` names each filter by one letter, in the order of the mask's bits.
    Returns for each part, ``filter_order`` and ``step``: documents kept after the step and
    removed by it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing its filter alone), good_lost, toxic_lost, and ``shapley``, what its filter removes
    summed over all orders.  A part without failures has zeros; no parts give no rows.
    """
    spark, size = masks.sparkSession, len(filters)
    masks = materialize(masks.groupBy("part", "mask").agg(*[F.sum(x).alias(x) for x in _COUNTS]), "filter-masks")
    intervals = spark.createDataFrame(removal_intervals(size), "mask int, step int, rank int, change int")
    changes = masks.join(F.broadcast(intervals), "mask").groupBy("part", "step", "rank").agg(
        *[F.sum(F.col(x) * F.col("change")).alias(x) for x in _COUNTS])

    def per_filter(fails) -> Column:
        return F.array(*[F.sum(F.when(fails(1 << i), F.col("n")).otherwise(0)) for i in range(size)])

    parts = masks.groupBy("part").agg(
        F.sum("n").alias("total"), per_filter(lambda bit: F.col("mask").bitwiseAND(bit) != 0).alias("fails"),
        per_filter(lambda bit: F.col("mask") == bit).alias("alone"))
    orders = F.array(*[F.lit("".join(x)) for x in permutations(filters)])
    steps = (parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(math.factorial(size) - 1))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size))))
             .join(changes, ["part", "step", "rank"], "left"))
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = (steps.select("part", "rank", "step", "total", "fails", "alone", F.get(orders, F.col("rank")).alias("order"),
                            *[F.coalesce(F.sum(x).over(so_far), F.lit(0)).alias(x) for x in _COUNTS])
               .withColumn("at", F.position(F.substring("order", F.col("step"), F.lit(1)), F.lit(filters)) - 1))
    earlier = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return removed.select(
        "part", F.col("order").alias("filter_order"), "step",
        (F.col("total") - F.sum("n").over(earlier)).alias("kept"), F.col("n").alias("removed"),
        (F.get("fails", F.col("at")) - F.col("n")).alias("redundant"), F.get("alone", F.col("at")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "at")).alias("shapley"))


def _fails(text: Column, n_words: Column, n_different: Column) -> list[Column]:
    """Too short, too repetitive, too many capitals, odd symbols."""
    return [n_words < 200, 100 * n_different < 50 * n_words,
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), text.rlike("[#$%&*|]")]


def document_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by language and the five filters ABCDE that they fail, for :func:`audit_orders`.

    A: fewer than 200 words; B: fewer than half of the words are different; C: more than 3% of
    the characters are capitals A-Z; D: holds one of #$%&*|; E: repeats the text of a document
    with a smaller id.  A null text counts as empty and a null language as ''.  A null id is
    smaller than all others; rows that share id, language and text don't repeat each other,
    and of rows that share id and text the first language is the original.  A document is good or
    toxic if any of its ``labels`` rows (doc_id, quality, toxic) says so.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+"))
    read = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                            text.alias("text"), words.alias("words"))
    n_words, n_different = (F.coalesce(F.size(x), F.lit(0)) for x in (F.col("words"), F.array_distinct("words")))
    mask = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(_fails(F.col("text"), n_words, n_different))), F.lit(0))
    # Two 64-bit hashes with different seeds stand for the text.
    judged = read.select("doc_id", "part", mask.alias("mask"), F.xxhash64("text").alias("h"),
                         F.xxhash64(F.lit(1), "text").alias("g"))
    judged = materialize(judged, "failed-filters")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = (judged.join(marks, "doc_id", "left")
            .groupBy("h", "g", "doc_id", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
                     F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(F.count("*").alias("n")))
    held = ("part", "mask", "n", "good", "toxic")
    rows = materialize(rows.select("h", "g", "doc_id", "part", "mask", "n", (F.col("good") * F.col("n")).alias("good"),
                                   (F.col("toxic") * F.col("n")).alias("toxic")), "document-masks")
    # All rows count as repeats at first; then the first of each text is moved to its mask without E.
    repeat = 1 << 4
    firsts = rows.groupBy("h", "g").agg(F.min(F.struct("doc_id", *held)).alias("x")).select("x.*")
    return (rows.select("part", (F.col("mask") + repeat).alias("mask"), *_COUNTS)
            .unionByName(firsts.select("part", "mask", *_COUNTS))
            .unionByName(firsts.select("part", (F.col("mask") + repeat).alias("mask"), *[(-F.col(x)).alias(x) for x in _COUNTS]))
            .groupBy("part", "mask").agg(*[F.sum(x).alias(x) for x in _COUNTS]))
