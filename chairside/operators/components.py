"""Connected components of a graph of any shape, in few rounds.

A round has two steps. First every node ties its larger neighbours to the smallest one,
then every node ties its smaller neighbours and itself to the smallest. Neighbourhoods
shrink towards the smallest node of each component, and even a long chain takes a number
of rounds in the order of its length's logarithm. Edges stay as many as they were at
most, and no pairs within a component are formed. A node's smallest neighbour is written
before the join, so that Spark can split the join at a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.sources.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` from edges ``a, b``: the smallest node that is connected with it.

    Edges count in both directions; those with a null end are ignored, and a node whose
    only edge leads to itself is a component of its own.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    loops = edges.where("a = b")
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tied(both, F.col("b") > F.col("a"))
        edges = _tied(edges, F.lit(True))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
            .unionByName(loops.select(F.col("a").alias("node"), F.col("a").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node's only edge leads to the smallest of its component, as in the end."""
    ends = edges.select("a", F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    return ends.groupBy("a").agg(F.max("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up = 1 and n > 1").isEmpty()


def _tied(edges: DataFrame, chosen) -> DataFrame:
    """Tie each node ``a`` and its ``chosen`` neighbours ``b`` to the smallest of them all."""
    least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest-neighbours")
    tied = edges.where(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return stored(tied.unionByName(own).where("a <> b").distinct(), "edges")
