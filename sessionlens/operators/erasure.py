"""Erase users from stored tables and prove it on the written copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def erase_from_store(rows: DataFrame, user: Column, listed: DataFrame, path: str) -> tuple[int, int, int]:
    """Write ``rows`` without those of listed users to ``path``: rows before, removed and after.

    ``user`` is the user token of a row, or null where it belongs to none.  ``listed`` has a
    column user_id; tokens are compared exactly.  Rows that stay are unchanged, repeats
    included.  Raises an error if the written copy holds a listed user or the counts don't add up.
    """
    spark = rows.sparkSession
    gone = listed.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_user")).distinct()

    def of_listed(table: DataFrame, how: str) -> DataFrame:
        return table.withColumn("_user", user).join(gone, "_user", how).drop("_user")

    of_listed(rows, "left_anti").select(rows.columns).write.mode("errorifexists").parquet(path)
    copy = spark.read.schema(rows.schema).parquet(path)
    before, removed, after = rows.count(), of_listed(rows, "left_semi").count(), copy.count()
    if of_listed(copy, "left_semi").count() or before != removed + after:
        raise RuntimeError(f"{path} is no complete erasure: {before} rows before, {removed} of listed users, {after} after")
    return before, removed, after
