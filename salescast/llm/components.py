"""Connected components of an edge table by alternating star contractions.

Every step is a grouped minimum (combined before the shuffle) and a join that
adaptive execution can split, so a vertex with very many neighbours never
gathers them in one task. The number of rounds grows with the logarithm of
the vertex count, not with the length of chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Edge count and a hash sum that changes when the edges do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(low, "a").where("b > a AND b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them (edges have a > b)."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row ``(node, component)`` per vertex that has an edge; the component is its smallest vertex.

    Self-edges, NULL ends and repeated edges change nothing; a table without
    edges gives an empty result.
    """
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    # greatest and least skip NULL, so an edge with a NULL end has a = b and goes with the self-edges.
    current = cut_lineage(pairs.where("a > b").distinct())
    before = _state(current)
    while before[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        after = _state(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
