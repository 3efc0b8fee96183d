"""Where visitors go next: moves between page categories within sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.constants import DEFAULT_TIMEOUT_S
from sessionlens.functions.pages import page_of_path
from sessionlens.functions.timecols import epoch_seconds
from sessionlens.operators.sessionize import session_buckets
from sessionlens.session import materialize

#: Seconds of one user's requests that are sorted together.
SLICE_S = 60


def page_flow(requests: DataFrame, scope: Sequence[str] = ("user_id",), timeout: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Moves from each page category to the next: (from_page, to_page, moves, share_pct).

    Sessions are cut over all requests; their pageviews follow each other by (ts, path, ip,
    user_agent).  '' stands for the entry in ``from_page`` and for the exit in ``to_page``;
    sessions without a pageview make no moves, and repeated requests count each time.
    ``share_pct`` is the share of all moves with that ``from_page``.  No requests give no rows.

    A user's requests are sorted within slices of a minute, which never span two sessions.
    Between slices only the first and the last page of each matter, so a user who makes a
    tenth of all requests is spread over as many tasks as there are minutes.
    """
    scope = list(scope)
    length = int(timeout) + 1
    at = epoch_seconds(F.col("ts"))
    keys = [*scope, "_bucket", "_slice"]
    views = requests.select(
        *scope, F.floor(at / length).cast("bigint").alias("_bucket"),
        F.floor(F.pmod(at, F.lit(length)) / SLICE_S).cast("int").alias("_slice"),
        "ts", "path", "ip", "user_agent", page_of_path(F.col("path")).alias("page")).where(F.col("page").isNotNull())
    within = Window.partitionBy(*keys).orderBy("ts", "path", "ip", "user_agent")
    steps = views.select(*keys, "page", F.lag("page").over(within).alias("before"), F.lead("page").over(within).isNull().alias("last"))
    steps = materialize(steps.groupBy(*keys, "before", "page", "last").agg(F.count(F.lit(1)).alias("n")), "page-steps")

    def first_of(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("page")))

    slices = steps.where(F.col("before").isNull() | F.col("last")).groupBy(*keys).agg(
        first_of(F.col("before").isNull()).alias("entered"), first_of(F.col("last")).alias("left"))
    sessions = session_buckets(requests, scope, timeout).select(*[F.col(x).alias(f"_r{x}") for x in (*scope, "_bucket")], "session_seq")
    same = [F.col(x).eqNullSafe(F.col(f"_r{x}")) for x in (*scope, "_bucket")]
    in_order = Window.partitionBy(*scope, "session_seq").orderBy("_bucket", "_slice")
    between = slices.join(sessions, same).select(
        F.coalesce(F.lag("left").over(in_order), F.lit("")).alias("from_page"), F.col("entered").alias("to_page"),
        F.when(F.lead("left").over(in_order).isNull(), F.col("left")).alias("exit"))
    moves = (between.select(F.explode(F.array(
                F.struct("from_page", "to_page"), F.struct(F.col("exit").alias("from_page"), F.lit("").alias("to_page")))).alias("m"))
             .select("m.*", F.lit(1).cast("bigint").alias("n")).where(F.col("from_page").isNotNull())
             .unionByName(steps.where(F.col("before").isNotNull())
                          .select(F.col("before").alias("from_page"), F.col("page").alias("to_page"), "n")))
    total = F.sum("moves").over(Window.partitionBy("from_page"))
    return moves.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves")).select(
        "from_page", "to_page", "moves", (100 * F.col("moves") / total).alias("share_pct"))
