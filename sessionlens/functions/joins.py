"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Used for dimension and rule tables.  The row count is checked with a
    bounded scan (``limit(max_rows + 1)``), so the check never reads more than
    the bound; beyond it the planner keeps a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer splits than there are cores.

    A single unsplittable file (one gzip log, one Parquet row group) is read
    by one task, and other splits of the file may be empty; heavy per-line
    work after it would then run on few cores.  Large inputs have more splits
    than cores and stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
