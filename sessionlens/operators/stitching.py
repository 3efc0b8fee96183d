"""Stitching: merge a user's sessions into groups measured from the group's first session.

The rule is a greedy fold over each user's sessions sorted by
``(session_start, duration_s, landing_page, ip, user_agent)``: the first
session opens a group and every next session joins the open group while it
passes a bound fixed by the group's first session (``by start``: start within
``gap`` of the group start, inclusive; ``by end``: start strictly before the
first session's end plus ``gap``), else it opens the next group.  Because the
bound never moves, this is not gaps-and-islands: a lag comparison cannot
express it.

Nearly all users have few sessions.  These are gathered in an array per user and
folded in place, which takes a single shuffle.  For users with more than
``MAX_FOLDED`` sessions the fold is computed exactly without gathering them in one
place:

1. Sessions get dense per-user positions from per-``(user, hour)`` row
   numbers plus hour offsets (a window over one row per user-hour).
2. Each session ``i`` gets ``next(i)``: the position of the session that
   would open the group after a group opened at ``i`` -- the number of the
   user's sessions starting before the bound, found with an as-of count
   inside the bound's hour and the hour offsets.
3. The group starts are the chain ``0, next(0), next(next(0)), ...``.  It is
   followed by pointer doubling: tables ``next^(2^k)`` are built by
   self-joins, then the chain is expanded from the highest level down, so
   ``log2(groups)`` joins replace a sequential walk.
4. Each session joins the last group start at or before it (again an as-of
   inside its hour plus a carry from earlier hours), and groups aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.constants import DEFAULT_STITCH_GAP_S, PAGE_COLUMNS
from sessionlens.functions.timecols import epoch_seconds, from_epoch_seconds
from sessionlens.session import materialize

# Width of the time slices used for positions and as-of lookups (seconds).
SLICE_S = 3600
# Users with more sessions than this are not gathered in one array.
MAX_FOLDED = 2000

_ORDER = ("session_start", "duration_s", "landing_page", "ip", "user_agent")
_FIRST = ("landing_page", "user_agent", "ip")


def _positions(s: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    w = Window.partitionBy(*scope, "_c").orderBy(*[F.col(c) for c in _ORDER])
    s = s.withColumn("_r", F.row_number().over(w) - 1)
    ct = s.groupBy(*scope, "_c").agg(F.count(F.lit(1)).alias("_size"))
    wu = Window.partitionBy(*scope).orderBy("_c")
    ct = (ct.withColumn("_off", F.coalesce(
              F.sum("_size").over(wu.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
          .withColumn("_n", F.sum("_size").over(Window.partitionBy(*scope))))
    s = s.join(ct.select(*scope, "_c", "_off", "_n"), [*scope, "_c"], "inner").withColumn(
        "_pos", F.col("_off") + F.col("_r"))
    return s, ct


def _next_positions(s: DataFrame, ct: DataFrame, scope: list[str], bound: Column) -> DataFrame:
    """``(scope, _pos, _ptr)``: next group opener after a group opened at ``_pos``."""
    q = s.select(*scope, "_pos", "_n", bound.alias("_b")).withColumn(
        "_qc", F.floor(F.col("_b") / F.lit(SLICE_S)).cast("bigint"))
    # Sessions in slices before the bound's slice: offset of the first slice at or after it.
    qk = q.select(*scope, F.col("_qc").alias("_c")).distinct().select(
        *scope, "_c", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_off"))
    marks = ct.select(*scope, "_c", F.lit(1).alias("_kind"), F.col("_off").cast("bigint"))
    wf = (Window.partitionBy(*scope).orderBy("_c", "_kind")
          .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    base = (qk.unionByName(marks)
            .withColumn("_base", F.first("_off", ignorenulls=True).over(wf))
            .where(F.col("_kind") == 0)
            .select(*scope, F.col("_c").alias("_qc"), "_base"))
    # Sessions of the bound's slice that start before the bound.
    data = s.select(*scope, "_c", F.col("_st").alias("_v"), F.lit(1).alias("_kind"),
                    F.lit(None).cast("bigint").alias("_qpos"))
    qs = q.select(*scope, F.col("_qc").alias("_c"), F.col("_b").alias("_v"), F.lit(0).alias("_kind"),
                  F.col("_pos").alias("_qpos"))
    wr = (Window.partitionBy(*scope, "_c").orderBy("_v", "_kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (data.unionByName(qs)
              .withColumn("_below", F.sum("_kind").over(wr))
              .where(F.col("_kind") == 0)
              .select(*scope, F.col("_c").alias("_qc"), F.col("_qpos").alias("_pos"), "_below"))
    nxt = (q.join(base, [*scope, "_qc"], "left")
           .join(inside, [*scope, "_qc", "_pos"], "inner")
           .withColumn("_cnt", F.coalesce(F.col("_base"), F.col("_n")) + F.col("_below")))
    ptr = F.greatest(F.col("_pos") + 1, F.col("_cnt"))
    return nxt.select(*scope, "_pos", F.when(ptr < F.col("_n"), ptr).alias("_ptr"))


def _group_starts(jumps: DataFrame, scope: list[str], levels: int) -> DataFrame:
    """Positions on the chain from position 0, by pointer doubling."""
    tables = [jumps.checkpoint(eager=True)]
    for _ in range(1, levels):
        a = tables[-1]
        b = a.select(*scope, F.col("_pos").alias("_ptr"), F.col("_ptr").alias("_ptr2"))
        nxt = a.join(b, [*scope, "_ptr"], "left").select(*scope, "_pos", F.col("_ptr2").alias("_ptr"))
        tables.append(nxt.checkpoint(eager=True))
    starts = jumps.where(F.col("_pos") == 0).select(*scope, "_pos")
    for t in reversed(tables):
        hop = starts.join(t, [*scope, "_pos"], "inner").where(F.col("_ptr").isNotNull()).select(
            *scope, F.col("_ptr").alias("_pos"))
        starts = starts.unionByName(hop).checkpoint(eager=True)
    return starts


def _folded_groups(s: DataFrame, scope: list[str]) -> DataFrame:
    """Sessions with their position and group (``_pos``, ``_group``), from one array per user."""
    others = [c for c in s.columns if c not in (*scope, *_ORDER)]
    users = s.groupBy(*scope).agg(F.sort_array(F.collect_list(F.struct(*_ORDER, *others))).alias("_all"))

    def place(done: Column, x: Column) -> Column:
        groups = done["groups"]
        opens = (F.size(groups) == 0) | (x["_st"] >= done["bound"])
        group = F.when(opens, F.size(groups)).otherwise(F.element_at(groups, -1))
        return F.struct(F.when(opens, x["_bound"]).otherwise(done["bound"]).alias("bound"),
                        F.concat(groups, F.array(group)).alias("groups"))

    nothing = F.struct(F.lit(None).cast("bigint").alias("bound"), F.array().cast("array<int>").alias("groups"))
    # The groups are a column before the arrays are taken apart, or they would be worked out for every session.
    return (users.withColumn("_groups", F.aggregate("_all", nothing, place)["groups"])
            .select(*scope, "_groups", F.posexplode("_all").alias("_pos", "_x"))
            .select(*scope, "_x.*", F.col("_pos").cast("bigint").alias("_pos"),
                    F.get("_groups", F.col("_pos")).cast("bigint").alias("_group")))


def _chained_groups(s: DataFrame, scope: list[str], step: int) -> DataFrame:
    """The same as :func:`_folded_groups`, for users with any number of sessions.

    Group openers are at least ``step`` seconds apart, which bounds the length of the chain.
    """
    s, ct = _positions(s.withColumn("_c", F.floor(F.col("_st") / F.lit(SLICE_S)).cast("bigint")), scope)
    s = s.checkpoint(eager=True)
    stats = s.groupBy(*scope).agg(F.count(F.lit(1)).alias("n"),
                                  (F.max("_st") - F.min("_st")).alias("span"))
    if step > 0:
        longest = stats.agg(F.max(F.least(F.col("n"), F.floor(F.col("span") / step) + 1))).first()[0]
    else:
        longest = stats.agg(F.max("n")).first()[0]
    levels = max(1, math.ceil(math.log2((longest or 0) + 1)))

    jumps = _next_positions(s, ct, scope, F.col("_bound"))
    starts = _group_starts(jumps, scope, levels).withColumn("_gs", F.col("_pos"))

    m = s.join(starts, [*scope, "_pos"], "left")
    run = F.max("_gs").over(Window.partitionBy(*scope, "_c").orderBy("_pos")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    m = m.withColumn("_run", run)
    carry = m.groupBy(*scope, "_c").agg(F.max("_gs").alias("_last")).withColumn(
        "_carry", F.max("_last").over(Window.partitionBy(*scope).orderBy("_c")
                                      .rowsBetween(Window.unboundedPreceding, -1)))
    return m.join(carry.select(*scope, "_c", "_carry"), [*scope, "_c"], "inner").withColumn(
        "_group", F.coalesce(F.col("_run"), F.col("_carry")))


def stitch_sessions(sessions: DataFrame, gap: int = DEFAULT_STITCH_GAP_S, by: str = "start",
                    scope: Sequence[str] = ("user_id",),
                    sum_cols: Sequence[str] = ("bytes", "pageviews", *PAGE_COLUMNS),
                    first_cols: Sequence[str] = _FIRST, max_folded: int = MAX_FOLDED) -> DataFrame:
    """Stitch sessions into groups; one row per group with ``sessions`` members.

    ``by="start"`` joins a session when its start is at most ``gap`` seconds
    after the group's first start; ``by="end"`` when it is strictly before the
    first session's end plus ``gap``.  ``duration_s`` is the latest member end
    minus the group start; ``sum_cols`` are summed and ``first_cols`` come from
    the first session.  A ``variety`` column, if present, is kept for single
    sessions and becomes the number of non-zero page counters when rows merge.
    Sessions without a start or a user are left out.
    """
    if by not in ("start", "end"):
        raise ValueError("by must be 'start' or 'end'")
    scope = list(scope)
    has_variety = "variety" in sessions.columns
    if by == "start":
        bound = F.col("_st") + F.lit(int(gap) + 1)      # start <= first + gap
        step = int(gap) + 1
    else:
        bound = F.col("_st") + F.col("duration_s") + F.lit(int(gap))  # start < first end + gap
        step = int(gap)
    s = materialize(sessions.dropna(subset=[*scope, "session_start"])
                    .withColumn("_st", epoch_seconds(F.col("session_start"))).withColumn("_bound", bound), "unstitched")
    busy = materialize(s.groupBy(*scope).count().where(F.col("count") > max_folded).select(*scope), "busy-users")
    if busy.isEmpty():
        m = _folded_groups(s, scope)
    else:
        m = _folded_groups(s.join(busy, scope, "left_anti"), scope)
        m = m.unionByName(_chained_groups(s.join(busy, scope, "left_semi"), scope, step).select(*m.columns))

    firsts = [c for c in first_cols if c in sessions.columns]
    extra_first = ["variety"] if has_variety else []
    agg = m.groupBy(*scope, "_group").agg(
        F.min("_st").alias("_gstart"),
        F.max(F.col("_st") + F.col("duration_s")).alias("_gend"),
        *[F.sum(c).alias(c) for c in sum_cols],
        F.min(F.struct(F.col("_pos"), *[F.col(c) for c in firsts + extra_first])).alias("_first"),
        F.count(F.lit(1)).alias("sessions"),
    )
    cols = [*scope,
            from_epoch_seconds(F.col("_gstart")).alias("session_start"),
            (F.col("_gend") - F.col("_gstart")).alias("duration_s"),
            *[F.col(c).cast("bigint").alias(c) for c in sum_cols],
            *[F.col(f"_first.{c}").alias(c) for c in firsts]]
    if has_variety:
        nonzero = sum((F.when(F.col(c) != 0, 1).otherwise(0) for c in PAGE_COLUMNS if c in sum_cols),
                      F.lit(0))
        cols.append(F.when(F.col("sessions") > 1, nonzero.cast("bigint"))
                    .otherwise(F.col("_first.variety")).alias("variety"))
    cols.append("sessions")
    return agg.select(*cols)


def daily_user_rollup(sessions: DataFrame) -> DataFrame:
    """Collapse each user's sessions by start day, adding durations.

    Landing page, agent and ip come from the earliest session (ties by
    duration, landing page, ip, agent).
    """
    first = F.min(F.struct(*[F.col(c) for c in _ORDER]))
    return sessions.groupBy("user_id", F.to_date("session_start").alias("day")).agg(
        F.min("session_start").alias("session_start"),
        F.sum("duration_s").alias("duration_s"),
        F.sum("bytes").alias("bytes"),
        F.sum("pageviews").alias("pageviews"),
        *[F.sum(c).alias(c) for c in PAGE_COLUMNS],
        first.alias("_first"),
    ).select("user_id", "day", "session_start", "duration_s", "bytes", "pageviews",
             F.col("_first.landing_page").alias("landing_page"), *PAGE_COLUMNS,
             F.col("_first.user_agent").alias("user_agent"), F.col("_first.ip").alias("ip"))
