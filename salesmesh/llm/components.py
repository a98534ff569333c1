"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("roots"))
    ends = ends.union(links.select("component", F.lit(0), F.lit(1)))
    counted = ends.groupBy("id").agg(F.sum("links").alias("links"), F.max("roots").alias("roots"))
    return counted.where("links > 1 or links = 1 and roots = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to its component's smallest node.

    Returns node and component, without the smallest nodes themselves.  Every
    round re-hangs links on smaller neighbours until each component is a star
    around its smallest node; a round moves as many rows as there are links,
    and rounds grow with the logarithm of a component's length.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node > component")
    links = stored(links.distinct(), "component-links")
    while not _all_stars(links):
        # neighbours above a node are hung on its smallest neighbour ...
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        links = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        # ... then those below it, and the node itself
        links = links.distinct()
        least = links.groupBy("node").agg(F.min("component").alias("least"))
        joined = links.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = stored(joined.union(least.select("node", "least")).distinct(), "component-links")
    return links
