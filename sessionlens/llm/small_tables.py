"""Broadcast a table only once its size is known to be small."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.session import materialize

#: Values in a table that is still broadcast; at 8 bytes each about 30 MB.
MAX_VALUES = 4_000_000


def others_apart(rows: DataFrame, used: Sequence[str], added: str, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``operator`` on the ``used`` columns of ``rows``, so that no other name can clash with its own.

    The other columns travel along in one struct, ``others``, and come back as they were, followed by
    the operator's column ``added``, which replaces an input column of that name.
    """
    others = [x for x in rows.columns if x not in used and x != added]
    held = F.struct(*others) if others else F.lit(None).cast("int")
    done = operator(rows.select(*used, held.alias("others")))
    return done.select(*[F.col(x) if x in used else F.col("others").getField(x).alias(x) for x in rows.columns if x != added], added)


def text_mark(text: Column) -> Column:
    """A 64-bit hash that tells rows apart which share an id, or have none, but not their text."""
    return F.xxhash64(text)


def stored(table: DataFrame, name: str, values: Column | int = 1) -> DataFrame:
    """Write ``table`` once; mark it for broadcasting if it has at most MAX_VALUES values.

    ``values`` says how many values a row has.  A larger table joins by shuffle.
    """
    kept = materialize(table, name)
    total = kept.agg(F.sum(F.lit(values) if isinstance(values, int) else values)).first()[0] or 0
    return F.broadcast(kept) if total <= MAX_VALUES else kept
