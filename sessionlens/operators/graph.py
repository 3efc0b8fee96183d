"""Audience graphs: expand interested seed users over a friendship edge list.

Edges keep their stored direction, repeats and self-loops; a stage only ever
filters them.  Vertex sets (seeds, frontiers) stay DataFrames, so nothing
data-sized reaches the driver.  "Either end in a set" is planned as two
left joins against the *distinct* set with a flag each, which neither
duplicates nor drops stored rows and avoids an OR join condition (that would
become a nested loop).  Sets are stored once, so Spark knows their size in
bytes and broadcasts the small ones; AQE splits partitions of hot vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.session import materialize


def _id_set(ids: DataFrame) -> DataFrame:
    """The distinct ids, stored so that no join repeats the plan that found them."""
    return materialize(ids.select("id").distinct(), "vertex-set")


def _with_flags(edges: DataFrame, ids: DataFrame) -> DataFrame:
    s = _id_set(ids)
    a = s.select(F.col("id").alias("_a"), F.lit(True).alias("_src_in"))
    b = s.select(F.col("id").alias("_b"), F.lit(True).alias("_dst_in"))
    return (edges.join(a, edges["src"] == a["_a"], "left")
            .join(b, edges["dst"] == b["_b"], "left")
            .drop("_a", "_b"))


def incident_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored edges with either end in ``ids`` (a one-column ``id`` frame)."""
    f = _with_flags(edges.select("src", "dst"), ids)
    return f.where(F.col("_src_in").isNotNull() | F.col("_dst_in").isNotNull()).select("src", "dst")


def induced_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored edges with both ends in ``ids``."""
    s = _id_set(ids)
    e = edges.select("src", "dst")
    e = e.join(s.select(F.col("id").alias("src")), "src", "left_semi")
    return e.join(s.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst")


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of ``edges``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def expand(edges: DataFrame, seeds: DataFrame, hops: int = 2) -> DataFrame:
    """The edges of the last hop of a ``hops``-step expansion from ``seeds``.

    Each hop's frontier is checkpointed, so the plan of the next hop starts
    from stored vertices instead of re-deriving all earlier hops.
    """
    frontier = seeds.select("id").distinct()
    hop_edges = None
    for i in range(int(hops)):
        hop_edges = incident_edges(edges, frontier)
        if i + 1 < hops:
            frontier = edge_vertices(hop_edges).checkpoint(eager=True)
    if hop_edges is None:
        return edges.select("src", "dst").where(F.lit(False))
    return hop_edges


def core_neighborhood(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Edges touching a vertex of the seed-induced subgraph."""
    core = edge_vertices(induced_edges(edges, seeds))
    return incident_edges(edges, core)


def label_vertices(graph_edges: DataFrame, seeds: DataFrame, interest: str) -> DataFrame:
    """Distinct ends of ``graph_edges`` labelled ``interest`` if seeds, else ''."""
    v = edge_vertices(graph_edges)
    s = seeds.select("id").distinct().withColumn("_seed", F.lit(True))
    return v.join(s, "id", "left").select(
        "id", F.when(F.col("_seed"), F.lit(interest)).otherwise(F.lit("")).alias("interest"))


def ego_network(graph_edges: DataFrame, egos: DataFrame | None = None) -> DataFrame:
    """Distinct ``(ego, neighbour)`` pairs joined by an edge, the ego excluded."""
    both = graph_edges.select(F.col("src").alias("ego"), F.col("dst").alias("neighbour")).union(
        graph_edges.select(F.col("dst").alias("ego"), F.col("src").alias("neighbour")))
    pairs = both.where(F.col("ego") != F.col("neighbour")).distinct()
    if egos is not None:
        pairs = pairs.join(egos.select(F.col("id").alias("ego")).distinct(), "ego", "left_semi")
    return pairs


def friend_interest_share(egos: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ego: distinct neighbours and those labelled with the interest."""
    lab = labels.select(F.col("id").alias("neighbour"), (F.col("interest") != "").alias("_has"))
    return egos.join(lab, "neighbour", "left").groupBy("ego").agg(
        F.count(F.lit(1)).alias("friends"),
        F.count_if(F.coalesce(F.col("_has"), F.lit(False))).alias("interested"))


def graph_sizes(edges: DataFrame, seeds: DataFrame, hops: int = 2) -> DataFrame:
    """Seeds, then edges and distinct vertices of each expansion stage."""
    one = materialize(incident_edges(edges, seeds), "one-hop")
    two = expand(edges, edge_vertices(one), hops - 1) if hops > 1 else expand(edges, seeds, hops)
    two = materialize(two, "last-hop")
    ind = materialize(induced_edges(edges, seeds), "induced")
    core = materialize(incident_edges(edges, edge_vertices(ind)), "core")

    def stage(name, e):
        return e.agg(F.lit(name).alias("stage"),
                     F.count(F.lit(1)).alias("edges")).join(
            edge_vertices(e).agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("vertices")),
            "stage")

    seeds_row = seeds.select("id").distinct().agg(
        F.lit("seeds").alias("stage"), F.count(F.lit(1)).alias("vertices"),
        F.lit(None).cast("bigint").alias("edges"))
    stages = [stage("one_hop", one), stage("two_hop", two), stage("induced", ind), stage("core", core)]
    out = seeds_row
    for s in stages:
        out = out.unionByName(s.select("stage", "vertices", "edges"))
    return out.select("stage", "vertices", "edges")


def interest_propagation(edges: DataFrame, seeds: DataFrame, iterations: int = 5,
                         damping: float = 0.5) -> DataFrame:
    """Spread interest probabilities from seeds over the undirected friendships.

    A personalized-PageRank style iteration: every vertex starts at 1 if it is
    a seed, else 0; each step a vertex keeps ``1 - damping`` of its seed
    indicator and receives ``damping`` times the mean score of its distinct
    neighbours.  Messages are aggregated per receiving vertex with partial
    aggregation, so a high-degree vertex is summed map-side; each iteration's
    scores are checkpointed to keep plans short.
    """
    und = (edges.select("src", "dst").where(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    adj = materialize(und.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v"))
    )).alias("_e")).select("_e.u", "_e.v"), "neighbours")
    vertices = adj.select(F.col("v").alias("id")).distinct()
    s = seeds.select("id").distinct().withColumn("_seed", F.lit(1.0))
    base = vertices.unionByName(seeds.select("id")).distinct().join(s, "id", "left").select(
        "id", F.coalesce("_seed", F.lit(0.0)).alias("seed"))
    base = base.checkpoint(eager=True)
    score = base.select("id", F.col("seed").alias("p"))
    for _ in range(int(iterations)):
        msgs = adj.join(score.select(F.col("id").alias("u"), "p"), "u", "inner").groupBy("v").agg(
            F.avg("p").alias("_mean"))
        nxt = (base.join(msgs.withColumnRenamed("v", "id"), "id", "left")
               .select("id", ((1.0 - damping) * F.col("seed")
                              + damping * F.coalesce("_mean", F.lit(0.0))).alias("p")))
        score = nxt.checkpoint(eager=True)
    return score.join(base, "id").select("id", F.col("seed").cast("boolean").alias("is_seed"),
                                         F.col("p").alias("probability"))
