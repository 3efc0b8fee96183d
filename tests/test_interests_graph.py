import pytest

from sessionlens.operators import graph, interests


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _rule_hit(token, keyword, method):
    if method == "exact":
        return token == keyword
    probe = token if method == "fuzzy" else token[:len(keyword)]
    return _lev(probe, keyword) <= (len(probe) + 1) // 4


def _rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id long, keyword string, interest string, method string")


def test_contract_examples(spark):
    rules = _rules(spark, [(1, "banda", "music", "fuzzy"), (2, "rap", "music", "fuzzy"),
                           (3, "musica", "music", "root"), (4, "coro", "music", "exact"),
                           (5, "coro", "sports", "exact")])
    prof = spark.createDataFrame([("u1", "vanda ra rpa"), ("u2", "musikales  mus\tCoro"), ("u3", "coro"),
                                  ("u4", None), ("u5", "")], "user_id string, text string")
    m = {(r.token, r.rule_id) for r in interests.match_vocabulary(interests.vocabulary(prof), rules).collect()}
    assert m == {("vanda", 1), ("musikales", 3), ("coro", 4), ("coro", 5)}
    users = {(r.user_id, r.interest) for r in interests.interest_users(prof, rules).collect()}
    assert users == {("u1", "music"), ("u2", "music"), ("u3", "music"), ("u3", "sports")}


def test_matching_equals_brute_force(spark, odd_dir):
    prof = spark.read.parquet(f"{odd_dir}/profiles.parquet")
    rules = spark.read.parquet(f"{odd_dir}/interest_rules.parquet")
    vocab = [r.token for r in interests.vocabulary(prof).collect()]
    rl = [(r.rule_id, r.keyword, r.method) for r in rules.collect()]
    exp = {(t, rid) for t in vocab for rid, k, m in rl if _rule_hit(t, k, m)}
    got = {(r.token, r.rule_id) for r in interests.match_vocabulary(interests.vocabulary(prof), rules).collect()}
    assert got == exp


def test_vocabulary_counts_matching_rows_with_repeats(spark):
    rules = _rules(spark, [(1, "dj", "music", "exact")])
    prof = spark.createDataFrame([("a", "dj x x"), ("a", "dj x x"), ("b", "y")], "user_id string, text string")
    out = {(r.token, r.occurrences) for r in interests.interest_vocabulary(prof, rules).collect()}
    assert out == {("x", 4), ("dj", 2)}


EDGES = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("f", "g")]


@pytest.fixture()
def example(spark):
    e = spark.createDataFrame(EDGES, "src string, dst string")
    s = spark.createDataFrame([("a",), ("b",), ("f",), ("z",)], "id string")
    return e, s


def _pairs(df):
    return sorted((r.src, r.dst) for r in df.collect())


def test_graph_stages(spark, example):
    e, s = example
    assert _pairs(graph.incident_edges(e, s)) == [("a", "b"), ("a", "b"), ("b", "c"), ("f", "g")]
    assert sorted(r.id for r in graph.edge_vertices(graph.incident_edges(e, s)).collect()) == list("abcfg")
    assert _pairs(graph.expand(e, s, 2)) == [("a", "b"), ("a", "b"), ("b", "c"), ("c", "d"), ("f", "g")]
    assert _pairs(graph.induced_edges(e, s)) == [("a", "b"), ("a", "b")]
    core = graph.core_neighborhood(e, s)
    assert _pairs(core) == [("a", "b"), ("a", "b"), ("b", "c")]
    labels = {r.id: r.interest for r in graph.label_vertices(core, s, "music").collect()}
    assert labels == {"a": "music", "b": "music", "c": ""}
    ego = sorted((r.ego, r.neighbour) for r in graph.ego_network(core).collect() if r.ego == "b")
    assert ego == [("b", "a"), ("b", "c")]
    share = {r.ego: (r.friends, r.interested) for r in
             graph.friend_interest_share(graph.ego_network(core), graph.label_vertices(core, s, "music")).collect()}
    assert share["b"] == (2, 1)


def test_graph_sizes_and_self_loops(spark):
    e = spark.createDataFrame(EDGES + [("a", "a")], "src string, dst string")
    s = spark.createDataFrame([("a",), ("b",), ("f",), ("z",)], "id string")
    sizes = {r.stage: (r.vertices, r.edges) for r in graph.graph_sizes(e, s).collect()}
    assert sizes["seeds"] == (4, None)
    assert sizes["one_hop"] == (5, 5)
    assert sizes["induced"] == (2, 3)
    assert ("a", "a") not in {(r.ego, r.neighbour) for r in graph.ego_network(e).collect()}


def test_propagation_keeps_seeds_highest(spark, example):
    e, s = example
    p = {r.id: r.probability for r in graph.interest_propagation(e, s, iterations=3).collect()}
    assert p["a"] > p["c"] > p["e"] >= 0 and p["z"] == pytest.approx(0.5)
