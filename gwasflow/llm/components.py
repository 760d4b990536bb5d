"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasflow.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the undirected ``edges (a, b)``.

    Returns ``node, component`` for nodes that have an edge.  Each round ties
    every node's larger neighbours, then its smaller ones, to the smallest
    (alternating large and small stars), until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.  Minima are combined
    before the shuffle, so a node with very many edges costs no single task
    more than its share.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = _tie(both, both.where("root > node"))
        links = cut_lineage(_tie(links, links).where("node <> root").distinct())
    roots = links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return links.select("node", F.col("root").alias("component")).unionByName(roots)


def _tie(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the neighbours in ``moved``, and each node, to the node's smallest neighbour or itself."""
    smallest = neighbours.groupBy("node").agg(F.min("root").alias("smallest")).withColumn("smallest", F.least("node", "smallest"))
    tied = moved.join(smallest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    return tied.unionByName(smallest.withColumnRenamed("smallest", "root")).where("node <> root").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
