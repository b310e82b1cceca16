"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.stored import stored


def _toward_least(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the least node it touches."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _toward_root(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = (edges.join(least, "a").where("b > low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge in ``edges (a, b)``.

    The root is the least node of the component. Each pass stores its edges,
    so lineage stays short; passes grow with the logarithm of the longest
    chain. Nodes never meet in one place: both steps are a grouped minimum and
    a join that adaptive execution can split.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_toward_root(_toward_least(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
