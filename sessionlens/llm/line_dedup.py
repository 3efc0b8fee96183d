"""Drop lines that many documents share, keeping them in one document.

Lines are exploded, normalised and hashed; Spark counts the documents of each hash; what is
left of a document is put together again by line position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.small_tables import others_apart, stored, text_mark
from sessionlens.llm.words import SPACES
from sessionlens.session import materialize

_NO_ID = -(2**63)


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Remove lines whose normalised form occurs in at least ``min_documents`` documents.

    Two lines are the same if they agree after stripping white space and lower-casing A-Z.
    Those of fewer than ``min_chars`` characters stay, as do all in the document with the
    largest ``doc_id`` that has them.  Returns the input's columns with the new ``text``,
    and a struct ``lines`` (total, dropped), which replaces an input column of that name.
    A null text becomes empty; rows that share an id count as one document; rows with a null
    id count as one that is never the last; an empty table gives no rows.
    """
    return others_apart(documents, ["doc_id", "text"], "lines", lambda x: _without_shared(x, min_documents, min_chars))


def _without_shared(documents: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    row = [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_doc"), text_mark(F.col("text")).alias("_row")]
    line = F.btrim("_line", F.lit(SPACES))
    # Lower-casing touches A-Z only where a line has nothing but ASCII; translate is slower.
    key = F.when(F.length("_line") == F.octet_length("_line"), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    keyed = (documents.select(*row, F.posexplode(lines_of(F.col("text"))).alias("_at", "_line"))
             .where(F.length("_line") >= min_chars)
             .select("_doc", "_row", "_at", key.alias("_key")).where(F.length("_key") >= min_chars)
             .select("_doc", "_row", "_at", F.xxhash64("_key").alias("_h"),
                     F.xxhash64(F.lit(1), "_key").alias("_g")))
    keyed = materialize(keyed, "line-hashes")
    shared = (keyed.select("_h", "_g", "_doc").distinct()
              .groupBy("_h", "_g").agg(F.count("*").alias("_n"), F.max("_doc").alias("_last"))
              .where(F.col("_n") >= min_documents).select("_h", "_g", "_last"))
    dropped = stored(keyed.join(shared, ["_h", "_g"]).where("_doc < _last")
                     .groupBy("_doc", "_row").agg(F.collect_set("_at").alias("_dropped")),
                     "shared-lines", 2 + F.size("_dropped"))
    lines = lines_of(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    # Inside the outer function the lines have a name, so the text is split once and not for every line.
    left = F.transform(F.array(lines), lambda held: F.array_join(F.transform(kept, lambda i: F.get(held, i)), "\n"))
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.get(left, F.lit(0)))
    counts = F.struct(F.size(lines).cast("long").alias("total"),
                      F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("dropped"))
    return (documents.select("*", *row).join(dropped, ["_doc", "_row"], "left")
            .select("doc_id", text.alias("text"), "others", counts.alias("lines")))
