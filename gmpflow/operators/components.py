"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.session import materialize


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _hook(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself.

    ``edges`` has every edge once with a > b. Looking at all neighbours, each larger one
    is tied to the least; looking only at the smaller ones, all of these and the node are.
    """
    if only_smaller:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return tied.union(least.select("a", F.col("least").alias("b"))).distinct()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "b")
    # each edge (a > b) is seen from its smaller end b, whose larger neighbour is a
    return edges.join(least, "b").select("a", F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: each node that has an edge, and the least node it can reach.

    Alternates two steps that tie neighbours to smaller nodes until every component is a
    star around its least node. The number of steps grows with the logarithm of the
    longest path, and there is no limit on them: it ends when nothing changes. Edges from
    a node to itself are kept as a component of one; edges with a null end are ignored.
    """
    ends = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    once = materialize(ends.where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct())
    current, loops = once.where("a != b"), once.where("a = b").select(F.col("a").alias("node"))
    before = _state(current)
    while before[0]:
        current = materialize(_hook(_hook(current, only_smaller=False), only_smaller=True))
        after = _state(current)
        if after == before:
            break
        before = after
    tied = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node")).union(loops).distinct()
    return tied.union(roots.join(tied.select("node"), "node", "left_anti").select("node", F.col("node").alias("component")))
