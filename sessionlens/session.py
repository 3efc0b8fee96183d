"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "sessionlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    Time arithmetic is done on zone-free wall clocks, but the session zone is
    pinned to UTC so that any zone-aware conversion is reproducible.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streaming state (per user-bucket partials, kept without a watermark) lives in
        # RocksDB on local disk instead of executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # Remove checkpoint files once the checkpointed data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialize intermediate tables or write outputs without an
    explicit target put them here, because every executor can reach it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "or pass an explicit output location")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/sessionlens/{name}-{uuid.uuid4().hex[:12]}"


#: Bytes of stored files that one task reads within :func:`bounded_reads`.
READ_BYTES = 16 << 20


@contextmanager
def bounded_reads(spark: SparkSession) -> Iterator[None]:
    """What runs within it reads at most ``READ_BYTES`` of files in a task, or one unsplittable file.

    For steps that sort all that a task reads.  Compressed logs grow tenfold when read, so
    the usual 128 MB would take gigabytes.
    """
    name = "spark.sql.files.maxPartitionBytes"
    held = spark.conf.get(name)
    number, unit = re.fullmatch(r"([0-9]+)\s*([kmgtp]?)b?", held.lower()).groups()
    spark.conf.set(name, f"{min(int(number) * 1024 ** ' kmgtp'.index(unit or ' '), READ_BYTES)}b")
    try:
        yield
    finally:
        spark.conf.set(name, held)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared folder and read it back.

    Cuts the lineage like a checkpoint, but the copy is columnar: later steps
    read only the columns they use, and a lost executor re-reads the files
    instead of recomputing the plan that made them.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
