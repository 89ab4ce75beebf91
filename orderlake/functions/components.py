"""Connected components of an edge list of any size and diameter.

Alternating star operations: ``_large_star`` links every larger neighbour of
a node to the smallest node it knows, ``_small_star`` does so for the smaller
ones. Together they turn each component into a star around its smallest node
in a number of passes that grows with the logarithm of the graph, also on
long chains. Passes go on until the edges no longer change.

Each pass is a minimum per node, which Spark aggregates before it shuffles,
and a join back to the edges, whose hot nodes adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.scratch import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` and the result hold (a, b) with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node with a link to another one.

    ``component`` is the smallest node of the connected component. Edges may
    repeat and run either way; loops and edges with a NULL end are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = stored(links.where("a <> b").distinct(), "links")
    before = _fingerprint(links)
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
