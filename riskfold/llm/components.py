"""Connected components of a link table, found with joins and group minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import saved


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b), named by the component's least node.

    Links are rewired towards least neighbours, alternately from larger nodes
    and from smaller ones, until every component is a star around its least
    node. This takes a number of rounds that grows with the logarithm of the
    longest path. Each round aggregates before it shuffles and is written to
    the shared folder. Nodes that are only linked to themselves are left out.
    """
    links = saved(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours of each node now hang on the node's least neighbour, or on the node itself.
        outward = both.join(_least_neighbour(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        # Each node and its smaller neighbours now hang on the least of them.
        least = _least_neighbour(outward)
        inward = outward.join(least, "node").where("other != least").select(
            F.col("other").alias("node"), F.col("least").alias("other"))
        rewired = saved(inward.union(least.select("node", F.col("least").alias("other"))).distinct(), "links")
        if rewired.exceptAll(links).isEmpty() and links.exceptAll(rewired).isEmpty():
            return links.select("node", F.col("other").alias("component"))
        links = rewired
