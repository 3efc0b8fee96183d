"""Move stored tables from one form of user, ip and agent tokens to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.privacy import KIND_COLUMNS, token_of
from sessionlens.session import materialize
from sessionlens.sources.archive import is_saved_request

# The tab-separated field of a saved request that holds each kind of token.
_SAVED_FIELDS = {"user": 0, "ip": 4, "user_agent": 5}


def token_changes(dictionary: DataFrame, salt: str) -> DataFrame:
    """(kind, token, new_token) of the tokens whose raw values all lead to one salted token."""
    new = token_of(F.col("kind"), F.col("raw"), salt)
    return dictionary.groupBy("kind", "token").agg(F.min(new).alias("new_token"), F.max(new).alias("_last")).where(
        F.col("new_token") == F.col("_last")).drop("_last")


def _replaced(table: DataFrame, column: str, kind: Column, changes: DataFrame) -> DataFrame:
    """``table`` with the tokens in ``column`` changed; those without a change stay."""
    new = changes.select(F.col("kind").alias("_kind"), F.col("token").alias("_token"), F.col("new_token").alias("_new"))
    joined = table.join(new, (kind == F.col("_kind")) & (F.col(column) == F.col("_token")), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_kind", "_token", "_new")


def rekey_stores(history: DataFrame, archive_lines: DataFrame, segment: DataFrame, dictionary: DataFrame,
                 salt: str, root: str) -> None:
    """Write copies of four stores below ``root`` with salted tokens, and a report of what stayed.

    Tokens are compared exactly and within their kind.  One that ``dictionary`` (kind, raw, token)
    lacks, or whose raw values lead to different salted tokens, stays as it is in every store, so
    tokens that were equal are equal afterwards.  Rows keep their number and all other columns.
    Archive lines that are no saved request stay unchanged.  Running it again on the copies with
    the same salt changes nothing.

    Folders: session_history, archive_lines, segment_members, pseudonym_store, and unchanged_tokens
    with (store, kind, tokens), the distinct tokens left as they were.
    """
    changes = materialize(token_changes(dictionary, salt), "token-changes")
    fields = F.split("line", "\t", -1)
    split = archive_lines.withColumn("_fields", F.when(is_saved_request(fields), fields))
    for kind, i in _SAVED_FIELDS.items():
        split = split.withColumn(f"_{kind}", F.get("_fields", i))
    # For each store, its table and the columns that hold tokens, with their kind.
    stores = {"session_history": (history, {column: F.lit(kind) for kind, column in KIND_COLUMNS}),
              "archive_lines": (split, {f"_{kind}": F.lit(kind) for kind in _SAVED_FIELDS}),
              "segment_members": (segment, {"user_id": F.lit("user")}),
              "pseudonym_store": (dictionary, {"token": F.col("kind")})}

    used = None
    for store, (table, columns) in stores.items():
        tokens = table.select(F.inline(F.array(*[F.struct(kind.alias("kind"), F.col(c).alias("token")) for c, kind in columns.items()])))
        tokens = tokens.where(F.col("token").isNotNull()).distinct().select(F.lit(store).alias("store"), "*")
        used = tokens if used is None else used.union(tokens)
        for column, kind in columns.items():
            table = _replaced(table, column, kind, changes)
        if store == "archive_lines":
            new = [F.col(f"_{k}") for k in _SAVED_FIELDS]
            kept = {i: F.get("_fields", i) for i in range(7)} | dict(zip(_SAVED_FIELDS.values(), new))
            line = F.when(F.col("_fields").isNotNull(), F.concat_ws("\t", *[kept[i] for i in range(7)])).otherwise(F.col("line"))
            table = table.withColumn("line", line).select(*archive_lines.columns)
        table.write.mode("errorifexists").parquet(f"{root}/{store}")
    (used.join(changes, ["kind", "token"], "left_anti").groupBy("store", "kind").agg(F.count("*").alias("tokens"))
     .write.mode("errorifexists").parquet(f"{root}/unchanged_tokens"))
