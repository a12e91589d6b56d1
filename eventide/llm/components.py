"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the smallest node names it.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    hangs a node's neighbours below the smallest of them, until every
    component is one star.  A step is two aggregations and joins on nodes, so no
    component is ever gathered in one place.  Each step's edges are written to
    the shared checkpoint folder.  Loops and repeated edges are harmless; an
    edge with a null end is ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # As a table of its own it leaves Spark free to split the neighbours of a hub in the join.
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"),
                                                        F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a > b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
