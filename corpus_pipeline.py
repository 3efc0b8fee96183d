"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.jaccard_join import near_duplicate_groups
from sessionlens.llm.line_dedup import drop_shared_lines
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_rules import judge
from sessionlens.llm.small_tables import stored
from sessionlens.llm.window_dedup import remove_repeated_passages
from sessionlens.session import materialize


def _own_columns(docs: DataFrame, added: str, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of ``docs``, with only their own columns, even if one is named like that which it adds."""
    spare = added
    while spare in docs.columns:
        spare += "_"
    done = operator(docs.withColumnRenamed(added, spare))
    return done.select(*[F.col(spare).alias(x) if x == added else x for x in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _own_columns(docs, "quality", lambda x: judge(x, labels).where("quality.kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that three or more documents share in one of them only."""
    return _own_columns(docs, "lines", drop_shared_lines)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the least id, null being the last.

    Rows are told apart by a hash of all their columns, as ids may be null or repeated.  Of equal
    rows one stays.
    """
    rows = docs.select(F.xxhash64(*docs.columns).alias("row"), F.struct(*docs.columns).alias("held"))
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "held.text"))
    members = stored(groups.where("doc_id != component_id")
                     .select(F.col("component_id").alias("group"), F.explode(F.array("doc_id", "component_id")).alias("row"))
                     .distinct(), "near-duplicates", 2)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (rows.select("row", "held.doc_id").join(members, "row")
             .groupBy("group").agg(F.min(order)["row"].alias("row")))
    dropped = stored(members.select("row").join(first.select("row"), "row", "left_anti"), "dropped-rows")
    repeated = stored(rows.groupBy("row").count().where("count > 1").select("row"), "repeated-rows")
    kept = rows.join(dropped, "row", "left_anti")
    return (kept.join(repeated, "row", "left_anti")
            .unionByName(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])).select("held.*"))


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur again anywhere; documents left empty go."""
    return _own_columns(docs, "passages", remove_repeated_passages).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024.

    Workers live on from stage to stage, so what they remember of words adds to what other stages take.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, capacity=1024, end_id=2, keep_ids=True, kept_words=50_000)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("passage dedup", remove_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
