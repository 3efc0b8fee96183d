"""Jobs of the audience notebook: interest mining and friendship-graph expansion."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.joins import spread
from sessionlens.operators import ambassadors, communities, graph, interests, suggestions
from sessionlens.session import run_dir, shared_dir
from sessionlens.sources.audience import distinct_segment, read_descriptions, read_friendships
from sessionlens.sources.sinks import export_graph, stage_edges
from sessionlens.sources.tables import read_table

DEFAULT_INTEREST = "music"
# Trial word of the keyword probe: a root keyword of the music model.
DEFAULT_PROBE_WORD = "tamboril"


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "profiles").select("user_id", "text"))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_rules")


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friendships").select("src", "dst")


def seeds(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Distinct users whose description matches the interest."""
    users = interests.interest_users(profiles(spark, data_dir), rules(spark, data_dir), [interest])
    return users.select(F.col("user_id").alias("id")).distinct()


def audience_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated segment list."""
    return distinct_segment(read_table(spark, data_dir, "segment_members"))


def word_frequencies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent description tokens."""
    return interests.word_frequencies(profiles(spark, data_dir), k)


def _match(spark, data_dir, method, with_distance):
    m = interests.match_tokens(profiles(spark, data_dir), rules(spark, data_dir), method)
    cols = ["token", "rule_id", "keyword", "interest"] + (["distance"] if with_distance else [])
    return m.select(*cols)


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens equal to an exact-method keyword."""
    return _match(spark, data_dir, "exact", False)


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens within their edit budget of a fuzzy-method keyword."""
    return _match(spark, data_dir, "fuzzy", True)


def match_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens whose keyword-length prefix is within budget of a root keyword."""
    return _match(spark, data_dir, "root", True)


def interest_users(spark: SparkSession, data_dir: str, interests_: list[str] | None = None) -> DataFrame:
    """Users with a description token matching an interest's rules."""
    return interests.interest_users(profiles(spark, data_dir), rules(spark, data_dir), interests_)


def interest_vocabulary(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top words of the descriptions that matched each interest."""
    return interests.interest_vocabulary(profiles(spark, data_dir), rules(spark, data_dir), k)


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching tokens of every rule with their occurrence counts."""
    return interests.keyword_variants(profiles(spark, data_dir), rules(spark, data_dir))


def keyword_probe(spark: SparkSession, data_dir: str, word: str = DEFAULT_PROBE_WORD,
                  interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Tokens root-matching a trial word inside the interest's descriptions."""
    return interests.keyword_probe(profiles(spark, data_dir), rules(spark, data_dir), word, interest)


def edge_staging(spark: SparkSession, data_dir: str, path: str | None = None, files: int = 8) -> DataFrame:
    """The friendship pairs staged as a two-column copy, which later calls on the same input files reuse."""
    edges = friendships(spark, data_dir)
    if path is None:
        source = hashlib.sha256("\n".join(sorted(edges.inputFiles())).encode()).hexdigest()
        path = f"{shared_dir(spark)}/sessionlens/staged-edges/{source[:32]}-{files}"
    return stage_edges(edges, path, files)


def incident_edges(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Friendship edges with either end among the seeds."""
    return graph.incident_edges(friendships(spark, data_dir), seeds(spark, data_dir, interest))


def edge_vertices(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Distinct ends of the incident edges."""
    return graph.edge_vertices(incident_edges(spark, data_dir, interest))


def two_hop_graph(spark: SparkSession, data_dir: str, hops: int = 2, interest: str = DEFAULT_INTEREST
                  ) -> DataFrame:
    """The last hop's edges of a multi-hop expansion from the seeds."""
    return graph.expand(friendships(spark, data_dir), seeds(spark, data_dir, interest), hops)


def induced_subgraph(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Friendship edges with both ends among the seeds."""
    return graph.induced_edges(friendships(spark, data_dir), seeds(spark, data_dir, interest))


def core_neighborhood(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """One hop around the vertices of the seed-induced subgraph."""
    return graph.core_neighborhood(friendships(spark, data_dir), seeds(spark, data_dir, interest))


def label_vertices(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Core-neighbourhood vertices labelled with the interest when seeds."""
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    core = graph.core_neighborhood(friendships(spark, data_dir), s)
    return graph.label_vertices(core, s, interest)


def ego_network(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Distinct neighbours of every core-neighbourhood vertex."""
    return graph.ego_network(core_neighborhood(spark, data_dir, interest))


def friend_interest_share(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Per ego: neighbours and interested neighbours."""
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    core = graph.core_neighborhood(friendships(spark, data_dir), s).checkpoint(eager=True)
    return graph.friend_interest_share(graph.ego_network(core), graph.label_vertices(core, s, interest))


def graph_sizes(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Seeds, and edges and vertices of every expansion stage."""
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    return graph.graph_sizes(friendships(spark, data_dir), s)


def interest_audience_export(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST,
                             target: str | None = None) -> DataFrame:
    """The audience job: stage edges, find seeds, expand, label and export the graph."""
    root = target or run_dir(spark, "interest_audience_export")
    edges = stage_edges(friendships(spark, data_dir), f"{root}/staged_edges", reuse=False)
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    core = graph.core_neighborhood(edges, s).checkpoint(eager=True)
    labels = graph.label_vertices(core, s, interest)
    graph.graph_sizes(edges, s).write.mode("overwrite").parquet(f"{root}/graph_sizes")
    vpath, _ = export_graph(labels, core, f"{root}/export")
    return spark.read.options(sep="\t", quote="").schema("id string, interest string").csv(vpath).select(
        "id", F.coalesce(F.col("interest"), F.lit("")).alias("interest"))


def graph_export(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST,
                 target: str | None = None) -> DataFrame:
    """Write the labelled vertices and the expanded edges as TSV; return the edges read back."""
    root = target or run_dir(spark, "graph_export")
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    core = graph.core_neighborhood(friendships(spark, data_dir), s).checkpoint(eager=True)
    _, epath = export_graph(graph.label_vertices(core, s, interest), core, root)
    return spark.read.options(sep="\t", quote="").schema("src string, dst string").csv(epath)


def interest_propagation(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST,
                         iterations: int = 5) -> DataFrame:
    """Interest probabilities spread from the seeds over the friendships."""
    s = seeds(spark, data_dir, interest).checkpoint(eager=True)
    return graph.interest_propagation(friendships(spark, data_dir), s, iterations)


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set interested users apart and that no keyword rule covers."""
    return interests.suggest_keywords(profiles(spark, data_dir), rules(spark, data_dir))


def interest_communities(spark: SparkSession, data_dir: str, interest: str = DEFAULT_INTEREST) -> DataFrame:
    """Interested users in circles connected by friendships among themselves."""
    return communities.interest_communities(friendships(spark, data_dir), seeds(spark, data_dir, interest))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The people each user shares the most friends with, without being friends yet."""
    return suggestions.suggest_friends(friendships(spark, data_dir), k)


def campaign_ambassadors(spark: SparkSession, descriptions: str, friendship_pairs: str, keyword_rules: DataFrame,
                         interest: str = DEFAULT_INTEREST, k: int = 10) -> DataFrame:
    """The few interested users who together reach the most people; reads two folders of text files."""
    texts = spread(read_descriptions(spark, descriptions))
    interested = interests.interest_users(texts, keyword_rules, [interest])
    return ambassadors.choose_ambassadors(read_friendships(spark, friendship_pairs),
                                          interested.select(F.col("user_id").alias("id")), k)
