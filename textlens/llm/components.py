"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import written


def _roots(edges: DataFrame) -> DataFrame:
    """Each node a of the edges (a, b) with the smallest of itself and its neighbours b.

    An aggregate that combines before the shuffle; callers join it back, so a
    node with very many neighbours never has to sit in one task.
    """
    return edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.min(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it sees, then its smaller neighbours and
    itself. Both keep components whole and flatten them into stars, in a number
    of rounds that grows with the logarithm of their size. Repeated edges are
    harmless; an edge from a node to itself is dropped.
    """
    downward = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    current = written(downward.distinct(), "components")
    seen = _digest(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.filter("b > a").join(_roots(both), "a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        larger = written(larger, "components")
        roots = _roots(larger)
        current = written(larger.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                          .union(roots.select("a", "root")).filter("a != b").distinct(), "components")
        before, seen = seen, _digest(current)
        if seen == before:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(current.select("b", "b").distinct()))
