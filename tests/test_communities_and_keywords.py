"""Interest communities, keyword suggestions and erasure, against plain Python versions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.text import tokens
from sessionlens.operators.communities import connected_components, interest_communities
from sessionlens.operators.erasure import erase_from_store
from sessionlens.operators.interests import interest_users, match_vocabulary, suggest_keywords
from sessionlens.plans import audience


def plain_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_communities_of_the_smallest_example(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "x"), ("x", "a")], "src string, dst string")
    seeds = spark.createDataFrame([(x,) for x in "abcdd"], "id string")
    assert sorted(map(tuple, interest_communities(edges, seeds).collect())) == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


@pytest.mark.parametrize("shape", ["path", "star", "random", "none"])
def test_components_equal_union_find(spark, shape):
    pick = random.Random(1)
    edges = {"path": [(f"n{i}", f"n{i + 1}") for i in range(120)],
             "star": [("hub", f"é{i}") for i in range(300)] + [("Z", "é5")],
             "random": [(str(pick.randrange(400)), str(pick.randrange(400))) for _ in range(330)], "none": [("a", "a")]}[shape]
    pick.shuffle(edges)
    frame = spark.createDataFrame(edges + edges[:20] + [(b, a) for a, b in edges[:20]], "src string, dst string")
    expected = plain_components([x for x in edges if x[0] != x[1]])
    found = connected_components(frame).collect()
    assert len(found) == len(expected) and {r.id: r.component for r in found} == expected


def test_suggested_keywords_equal_counting_users(spark, sf_small):
    profiles, rules = audience.profiles(spark, sf_small), audience.rules(spark, sf_small)
    users, tokens_of = defaultdict(set), defaultdict(set)
    for user, found in profiles.select("user_id", tokens(profiles.text)).collect():
        for token in found or []:
            users[token].add(user)
            tokens_of[user].add(token)
    interested = defaultdict(set)
    for user, interest in interest_users(profiles, rules).collect():
        interested[interest].add(user)
    vocab = spark.createDataFrame([(x,) for x in users], "token string")
    covered = {(r.interest, r.token) for r in match_vocabulary(vocab, rules).collect()}
    expected = {}
    for interest, who in interested.items():
        for token, n in Counter(t for u in who for t in tokens_of[u]).items():
            if (interest, token) not in covered:
                expected[interest, token] = (n, len(users[token]), pytest.approx(n / len(who) / (len(users[token]) / len(tokens_of))))
    found = suggest_keywords(profiles, rules).collect()
    assert len(found) == len(expected) > 0
    assert {(r.interest, r.token): (r.interested_users, r.all_users, r.lift) for r in found} == expected


def test_erasing_twice_removes_nothing_more(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3), ("A", 4)], "who string, n int")
    listed = spark.createDataFrame([("a",), ("a",), (None,), ("unseen",)], "user_id string")
    assert erase_from_store(rows, F.col("who"), listed, f"{scratch}/one") == (5, 2, 3)
    copy = spark.read.parquet(f"{scratch}/one")
    assert erase_from_store(copy, F.col("who"), listed, f"{scratch}/two") == (3, 0, 3)
