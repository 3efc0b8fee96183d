"""Audience inputs: descriptions, friendship pairs and segment lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources.archive import unescaped


def _two_fields(spark: SparkSession, path: str, first: str, second: str) -> DataFrame:
    """Lines cut at their first tab, with saved separators restored; an empty second field is null."""
    f = F.split("value", "\t", 2)
    return spark.read.text(path).where(F.col("value") != "").select(
        unescaped(F.get(f, 0)).alias(first), F.nullif(unescaped(F.get(f, 1)), F.lit("")).alias(second))


def read_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``user_id, text`` files (plain or gzip); a text may hold tabs and quotes."""
    return _two_fields(spark, path, "user_id", "text")


def read_friendships(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``src, dst`` pairs (plain or gzip), without quote handling."""
    return _two_fields(spark, path, "src", "dst")


def read_segment(spark: SparkSession, path: str) -> DataFrame:
    """A segment list, one id per line, de-duplicated exactly."""
    return spark.read.text(path).select(F.col("value").alias("user_id")).distinct()


def distinct_segment(segment: DataFrame) -> DataFrame:
    """Distinct segment ids; case and white space matter."""
    return segment.select("user_id").distinct()
