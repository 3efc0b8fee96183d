"""Communities: connected components of a friendship graph whose vertices are text ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.graph import induced_edges
from sessionlens.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of every vertex to the smallest of them (or to the vertex, if that is smaller).

    With ``larger_only``, edges are read in both directions and only neighbours larger than
    the vertex move; else edges lead from a vertex to smaller ones, and it moves along.
    """
    if larger_only:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    # The minimum is taken before the shuffle; hot vertices come back by a join that can be split.
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id, by code point, that each vertex of ``edges`` (src, dst) is connected to: (id, component).

    Direction, repeats and self-loops don't matter; vertices without an edge to another one are
    left out.  Every step moves all edges towards smaller ids until each vertex points at its
    component's smallest, which takes a number of steps that grows with the logarithm of the
    size.  Steps are written to shared storage.
    """
    a, b = F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    held = materialize(edges.where("src != dst").select(a, b).distinct(), "component-edges")
    state = None
    while True:
        now = held.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return held.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                held.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
        held = materialize(_to_smallest(_to_smallest(held, True), False), "component-edges")


def interest_communities(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Circles of seeds (``id``) connected by friendships among themselves: (user_id, community, members).

    ``community`` is the smallest id of the circle; a seed without a friend among the seeds is
    a circle of one.
    """
    seeds = materialize(seeds.select("id").distinct(), "community-seeds")
    found = connected_components(induced_edges(edges, seeds))
    placed = materialize(seeds.join(found, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("community")), "community-members")
    sizes = placed.groupBy("community").agg(F.count("*").alias("members"))
    return placed.join(sizes, "community").select("user_id", "community", "members")
