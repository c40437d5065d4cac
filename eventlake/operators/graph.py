"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import new_work_dir


def written(df: DataFrame) -> DataFrame:
    """Edges written to the shared folder: later steps start there, also after a lost executor."""
    path = new_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node, or edges to larger ones only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    ups = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ups.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each node can reach: rows of (node, component), one per node of an edge.

    Both columns have one orderable type; edges with a null end take no part. Rounds alternate
    between linking a node's larger neighbours to its smallest one and linking its smaller
    neighbours to that, which halves long chains, so rounds grow with the logarithm of the longest
    one. Each round is an aggregation and a join over the edges; a node with very many
    neighbours is pre-aggregated, and its side of the join can be split. It ends once every node has
    one edge to the smallest node of its component.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    current = written(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(current):
        # every larger neighbour of a node, to the smallest node around it
        both = current.union(current.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large.where("a != b"))
        # every smaller neighbour of a node and the node itself, to the smallest of them
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = written(small.union(smallest.select("a", F.col("low").alias("b"))).distinct())
    return nodes.join(current, nodes["a"] == current["a"], "left").select(
        nodes["a"].alias("node"), F.coalesce(current["b"], nodes["a"]).alias("component")
    )
