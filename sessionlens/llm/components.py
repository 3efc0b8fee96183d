"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each vertex's larger (or its other) neighbours to its least neighbour.

    The least neighbour is found by a map-side reduction and joined back, so that a
    vertex with very many neighbours never has to fit into one task.
    """
    if larger:
        pairs = edges.union(edges.select("b", "a"))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    linked = pairs.join(least, "a")
    if larger:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (a, b: long) to the least vertex it reaches.

    Returns (vertex, component).  Loops, repeated edges and both directions are
    allowed; null ends are dropped; no edges give no rows.  The number of contractions
    grows with the logarithm of a component's size.
    """
    edges = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    seen = None
    while True:
        edges = _contract(_contract(edges, larger=True), larger=False).checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                          F.expr("sum(cast(xxhash64(b, a) as decimal(20)))")).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
