"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored


def _digest(edges: DataFrame) -> tuple:
    """The number of links and two digests of them, equal for equal sets of links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (``a``, ``b``, bigint).

    Every node is linked to the smallest of its neighbours, first among the
    larger and then among the smaller ones, until nothing changes; then each
    component is a star. That takes a number of rounds that grows with the
    logarithm of the nodes. No round gathers the neighbours of a node.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = wide.groupBy("a").agg(F.min("b").alias("least"))
        deep = wide.join(smallest, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("edge"))
        after = stored(deep.select("edge.*").where("a != b").distinct(), "links")
        before, seen = seen, _digest(after)
        edges = after
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
