"""The operators applied to whole tables, with results in a few checkable columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.chat_format import format_conversations, formatted_text, loss_text, parsed_turns
from sessionlens.llm.filter_audit import audit_orders, document_masks
from sessionlens.llm.jaccard_join import near_duplicate_groups
from sessionlens.llm.lexicon_bpe import encode_with_lexicon
from sessionlens.llm.line_dedup import drop_shared_lines
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_rules import apply_rules, certify_rules, quality_counts
from sessionlens.llm.token_records import read_token_records, write_token_records
from sessionlens.llm.url_filter import judge_urls
from sessionlens.llm.vector_clusters import cluster_vectors
from sessionlens.llm.vector_dedup import near_duplicate_vectors
from sessionlens.llm.web_archive import read_archives, write_archives
from sessionlens.llm.window_dedup import remove_repeated_passages
from sessionlens.llm.words import SPACES, bounded_batches
from sessionlens.session import materialize, run_dir

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"

#: Host and path starts with their verdicts.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary records and read them back."""
    folder = run_dir(spark, "token-records")
    write_token_records(_read(spark, data_dir, "documents"), _tokenizer(WORD_TOKENIZER), folder, end_id=1)
    return read_token_records(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives with revisit records and read them back."""
    folder = run_dir(spark, "web-archives")
    write_archives(_read(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to", "url")


def lexicon_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the lexicon automaton and decode them again."""
    return encode_with_lexicon(_read(spark, data_dir, "documents"), _tokenizer(WORD_TOKENIZER)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(_read(spark, data_dir, "documents"), _tokenizer(BYTE_TOKENIZER), capacity=1024, end_id=2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by quality rules certified on the labelled ones."""
    counted = materialize(bounded_batches(_read(spark, data_dir, "documents")).select(
        "doc_id", "lang", quality_counts("text").alias("quality")), "quality-counts")
    return apply_rules(counted, certify_rules(counted, _read(spark, data_dir, "labels"))).select(
        "doc_id", *[f"quality.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "broken")])


def repeated_windows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur again anywhere."""
    words = F.filter(F.split("text", f"[{SPACES}]+"), lambda x: x != "")
    return remove_repeated_passages(_read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("passages.words").alias("n_words"), F.col("passages.removed").alias("n_removed"),
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least three documents share."""
    return drop_shared_lines(_read(spark, data_dir, "documents")).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "url_check.*")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order of application, by language."""
    masks = document_masks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return audit_orders(masks, "ABCDE")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations; digest the turns and the loss text that are read back from the output."""
    held = format_conversations(conversations).withColumn("formatted", formatted_text(F.col("segments")))
    read = held.select("conv_id", parsed_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(_read(spark, data_dir, "embeddings"))
