"""Suggest friends: for each user, the people who share the most friends with them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ranking import numbered_sort, top_k_per_group
from sessionlens.session import materialize

#: Friendships per block of users: 32 MB of numbers.
BLOCK_FRIENDSHIPS = 8_000_000


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """(user_id, friend): every friendship once in each direction, without self-loops."""
    ends = friendships.select(F.least("src", "dst").alias("user_id"), F.greatest("src", "dst").alias("friend"))
    return _both_ways(ends.where(F.col("user_id") != F.col("friend")).distinct(), "user_id", "friend")


def _both_ways(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair as it is and with its ends exchanged."""
    return pairs.select(F.inline(F.array(F.struct(one, other), F.struct(F.col(other).alias(one), F.col(one).alias(other)))))


def _most_shared(k: int, blocks: int, sort_up_to: int):
    """For a block of users and a block of candidates: each user's best ``k`` candidates of the block."""

    def flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all lists, and where each list starts (and the last one ends)."""
        lengths = np.asarray(lists.combine_chunks().value_lengths())
        return np.asarray(lists.combine_chunks().flatten()), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    def count(users: pa.Table, between: pa.Table) -> pa.Table:
        found = []
        if users.num_rows and between.num_rows:
            block = between["candidates"][0].as_py()
            order = np.argsort(np.asarray(between["friend"]))
            between = between.take(order)
            known = np.asarray(between["friend"])
            ends, places = flat(between["members"])
            ends = ends // blocks  # numbers within the block; all leave the same remainder
            shared = np.zeros(int(ends.max()) + 1, np.int32)
            friends, starts = flat(users["friends"])
            row = np.minimum(np.searchsorted(known, friends), len(known) - 1)
            has = known[row] == friends
            for i, user in enumerate(np.asarray(users["user"])):
                own = friends[starts[i]:starts[i + 1]]
                lists = [ends[places[r]:places[r + 1]] for r in row[starts[i]:starts[i + 1]][has[starts[i]:starts[i + 1]]]]
                if not lists:
                    continue
                paths = np.concatenate(lists)
                passed = np.append(own, user)
                passed = passed[passed % blocks == block] // blocks
                if len(paths) <= sort_up_to:
                    paths, n = np.unique(paths, return_counts=True)
                    n[np.isin(paths, passed)] = 0
                else:
                    for one in lists:  # holds nobody twice
                        shared[one] += 1
                    shared[passed[passed < len(shared)]] = 0
                    n = shared[paths]
                    shared[paths] = 0
                left, most = k, int(n.max())
                while left and most:
                    best = paths[n == most]
                    best = np.unique(best) if most > 1 or len(best) <= left else np.sort(np.partition(best, left - 1)[:left])
                    best = best[:left]
                    found.append((user, best * blocks + block, most))
                    left -= len(best)
                    most = int(n.max(initial=0, where=n < most))
        user, suggested, common = zip(*found) if found else ([], [np.empty(0, np.int32)], [])
        sizes = [len(x) for x in suggested[:len(user)]]
        columns = np.repeat(np.array(user, np.int32), sizes), np.concatenate(suggested), np.repeat(np.array(common, np.int32), sizes)
        return pa.table([pa.array(x, pa.int32()) for x in columns], ["user", "suggested", "common"])

    return count


def suggest_friends(friendships: DataFrame, k: int = 10, sort_up_to: int = 500) -> DataFrame:
    """The ``k`` people whom each user is not friends with but shares the most friends with.

    Returns (user_id, position, suggested_id, common_friends); among equals the smaller id comes
    first.  Repeated pairs, reversed pairs and self-loops change nothing.

    Everyone with a common friend is a candidate, so the paths over a friend grow with the square of
    that friend's friends.  They are counted where they arise and never stored or shuffled: users are
    numbered in the order of their ids and dealt into blocks, and each pair of a block of users and
    a block of candidates meets in one task with its friendships, as lists of numbers.  Only the best
    ``k`` candidates per user and block leave the task.  A user's paths are counted by sorting up to
    ``sort_up_to`` of them, and in an array over the candidates beyond that.
    """
    friends = materialize(friend_pairs(friendships), "friends")
    ids = numbered_sort(friends.select("user_id").distinct(), [F.col("user_id")], "seq")
    ids = materialize(ids.select("user_id", (F.col("seq") - 1).cast("int").alias("user")), "numbered-users")
    # Numbers are looked up for one direction of each friendship only.
    pairs = friends.where(F.col("user_id") < F.col("friend")).join(ids, "user_id").select("user", F.col("friend").alias("user_id")).join(
        ids.withColumnRenamed("user", "friend"), "user_id").select("user", "friend")
    lists = materialize(_both_ways(pairs, "user", "friend").groupBy("user").agg(F.collect_list("friend").alias("friends")), "friend-lists")

    size = lists.agg(F.sum(F.size("friends"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_FRIENDSHIPS))
    # More blocks of users than of candidates keep all cores busy.
    user_blocks = max(blocks, min(2 * friendships.sparkSession.sparkContext.defaultParallelism, math.ceil(size / 50_000)))
    users = lists.select("*", (F.col("user") % user_blocks).alias("of_users"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("candidates"))

    def blocks_of_friends(n: int) -> Column:
        return F.explode(F.array_distinct(F.transform("friends", lambda x: x % n)))

    # The paths over a friend start and end at that friend's friends, so only their blocks need the list.
    members = (lists.select(F.col("user").alias("friend"), "friends", blocks_of_friends(blocks).alias("candidates"))
               .select("*", blocks_of_friends(user_blocks).alias("of_users"))
               .select("friend", "candidates", "of_users",
                       F.filter("friends", lambda x: x % blocks == F.col("candidates")).alias("members")))
    keys = ["of_users", "candidates"]
    best = users.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        _most_shared(k, blocks, sort_up_to), "user int, suggested int, common int")
    best = top_k_per_group(best, ["user"], [F.desc("common"), F.col("suggested")], k, "position")
    return best.join(ids, "user").select("user_id", "position", "suggested", F.col("common").cast("bigint").alias("common_friends")).join(
        ids.select(F.col("user").alias("suggested"), F.col("user_id").alias("suggested_id")), "suggested").select(
        "user_id", "position", "suggested_id", "common_friends")
