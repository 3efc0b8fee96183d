"""Orderings, top-k reports and globally numbered sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so only ``k`` rows are ranked at the
    end.  ``order`` must end in a unique key for ties to be stable.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked from 1.

    A rank filter over a window lets Spark apply the limit before the
    shuffle (window group limit), so each group ships at most ``k`` rows per
    partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= int(k))


def numbered_sort(df: DataFrame, order: Sequence[Column], seq: str = "seq") -> DataFrame:
    """All rows sorted by ``order`` and numbered from 1 in that order.

    The sort is a range-partitioned ``orderBy``; the sorted result is
    checkpointed to the shared checkpoint folder so that its partitions are
    fixed, then each row's number is its partition's offset (from per-partition
    counts, one row per partition) plus its position inside the partition.
    No step gathers the rows in one task.
    """
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    out = tagged.join(offsets, "_pid", "inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return out.withColumn(seq, F.col("_off") + local + 1).drop("_pid", "_mid", "_off")
