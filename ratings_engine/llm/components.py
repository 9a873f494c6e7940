"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.storage import write_intermediate


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links`` (``a``, ``b``).

    Each round merges every node into its smallest neighbour and keeps the
    links between merged nodes, so a graph shrinks in a few rounds however many
    nodes a component has.  Counts of links are all that reaches the driver.
    """
    links = write_intermediate(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels = write_intermediate(nodes.select("id", F.col("id").alias("component")), "components")
    while links.count():
        both = links.union(links.select("b", "a"))
        target = write_intermediate(both.groupBy(F.col("a").alias("node"))
                                    .agg(F.least(F.col("a"), F.min("b")).alias("into")), "merges")
        labels = write_intermediate(
            labels.join(target, labels.component == target.node, "left")
            .select("id", F.coalesce("into", "component").alias("component")), "components")
        links = write_intermediate(
            links.join(target, links.a == target.node).select(F.col("into").alias("a"), "b")
            .join(target, F.col("b") == F.col("node")).select("a", F.col("into").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
