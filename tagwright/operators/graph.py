"""Connected components of an edge table, in rounds that grow with the logarithm of a chain's length."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagwright.operators.hot_keys import join_totals
from tagwright.session import ensure_checkpoint_dir


def _star(edges: DataFrame, n_edges: int, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node next to it."""
    if larger:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("u", "m"))
    hung = join_totals(both, least, "u", n_edges)
    hung = hung.where("v > u").select("v", "m") if larger else hung.select("v", "m").union(least.select("u", "m"))
    return hung.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest reachable node.

    Alternates the two star operations until the edges no longer change.  Neighbour
    lists are never gathered: each step is a minimum per node and a join that deals the
    neighbours of a node with very many over several tasks.
    Edges with a null end and self-loops link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        seen = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or seen[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        before = seen
        for larger in (True, False):
            state = _star(state, seen[0], larger).checkpoint()
