"""Friend suggestions and campaign ambassadors, against plain Python versions."""

import os
import random
from collections import Counter, defaultdict

import pytest

from sessionlens.operators import suggestions
from sessionlens.operators.ambassadors import choose_ambassadors
from sessionlens.operators.suggestions import friend_pairs, suggest_friends


def plain_friends(pairs):
    friends = defaultdict(set)
    for a, b in pairs:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    return friends


def plain_suggestions(pairs, k):
    friends, rows = plain_friends(pairs), []
    for user, own in friends.items():
        common = Counter(x for friend in own for x in friends[friend] if x != user and x not in own)
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:k]
        rows += [(user, i, x, n) for i, (x, n) in enumerate(best, 1)]
    return sorted(rows)


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_suggestions_of_a_small_circle(spark):
    found = suggest_friends(edges(spark, [("a", "b"), ("b", "c"), ("b", "d"), ("e", "a"), ("c", "e"), ("b", "a"), ("a", "a")]))
    assert sorted(tuple(r)[1:] for r in found.collect() if r.user_id == "a") == [(1, "c", 2), (2, "d", 1)]


@pytest.mark.parametrize("hub_friends", [0, 3, 12, 500])
def test_suggestions_equal_counting_with_and_without_hubs(spark, hub_friends):
    pick = random.Random(hub_friends)
    users = [f"u{i}" for i in range(60)] + ["é", "Z"]
    pairs = [(pick.choice(users), pick.choice(users)) for _ in range(90)]
    pairs += [(hub, x) for hub in ("u1", "u2", "star") for x in users if pick.random() < 0.6] + [("u1", "star"), ("star", "u2")]
    found = suggest_friends(edges(spark, pairs + pairs[:9]), 4, hub_friends).collect()
    assert sorted(map(tuple, found)) == plain_suggestions(pairs, 4)


@pytest.mark.parametrize("sort_up_to", [0, 500])
def test_suggestions_equal_counting_in_several_blocks(spark, monkeypatch, sort_up_to):
    monkeypatch.setattr(suggestions, "BLOCK_FRIENDSHIPS", 100)
    pick = random.Random(8)
    users = [f"u{i}" for i in range(70)]
    pairs = [(pick.choice(users), pick.choice(users[:30])) for _ in range(200)]
    found = suggest_friends(edges(spark, pairs), 5, sort_up_to).collect()
    assert sorted(map(tuple, found)) == plain_suggestions(pairs, 5)


def test_friend_lists_go_only_where_they_are_needed(spark, monkeypatch):
    most_shared = suggestions._most_shared

    def checked(*settings):
        count = most_shared(*settings)

        def count_needed(users, between):
            needed = {x for friends in users["friends"].to_pylist() for x in friends}
            assert needed.issuperset(between["friend"].to_pylist())
            return count(users, between)

        return count_needed

    monkeypatch.setattr(suggestions, "_most_shared", checked)
    monkeypatch.setattr(suggestions, "BLOCK_FRIENDSHIPS", 50)
    pairs = [(f"u{i}", f"u{i + j}") for i in range(60) for j in (1, 2)]
    assert sorted(map(tuple, suggest_friends(edges(spark, pairs), 3).collect())) == plain_suggestions(pairs, 3)


def test_friends_come_once_in_each_direction(spark):
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("a", "a"), (None, "a"), ("a", None), (None, None), ("", "a"), ("é", "Z")]
    expected = [("", "a"), ("Z", "é"), ("a", ""), ("a", "b"), ("b", "a"), ("é", "Z")]
    assert sorted(map(tuple, friend_pairs(edges(spark, pairs)).collect())) == expected


def test_popular_friends_take_little_room(spark):
    # 2,000 users with different halves of twelve popular friends: 2 million pairs of users, which need not be stored.
    pick = random.Random(3)
    pairs = [(f"u{i:04}", f"star{j:02}") for i in range(2000) for j in pick.sample(range(12), 6)]

    def stored():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, x)) for at, _, names in os.walk(root) for x in names)

    before = stored()
    assert suggest_friends(edges(spark, pairs), 2).count() == 2 * 2012
    assert stored() - before < 1_000_000


def test_ambassadors_equal_choosing_greedily(spark):
    pick = random.Random(5)
    users = [f"u{i}" for i in range(50)]
    pairs = [(pick.choice(users), pick.choice(users[:20])) for _ in range(80)]
    candidates = users[:15] + ["alone", "also alone"]
    friends, reached, expected = plain_friends(pairs), set(), []
    while len(expected) < 30:
        new = {x: len((friends[x] | {x}) - reached) for x in candidates}
        best = min(new, key=lambda x: (-new[x], x))
        if not new[best]:
            break
        reached |= friends[best] | {best}
        expected.append((len(expected) + 1, best, len(friends[best] | {best}), new[best], len(reached)))
    frame = spark.createDataFrame([(x,) for x in [*candidates, candidates[0], None]], "id string")
    found = choose_ambassadors(edges(spark, pairs + [(b, a) for a, b in pairs[:5]]), frame, 30).collect()
    assert list(map(tuple, found)) == expected and len(expected) > 3
    assert choose_ambassadors(edges(spark, pairs), frame.limit(0)).count() == 0
