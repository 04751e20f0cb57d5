"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.llm.steps import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component.

    ``links`` has the columns a and b. Every round takes the smallest label
    among a node's neighbours and then the label of that label, so long chains
    shorten quickly. Labels are written out each round; no part of the graph
    is collected.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        nearer = stored(nearer, "labels")
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        new = stored(nearer.join(jump, "to", "left").select("node", "was", F.least("to", "further").alias("component")), "labels")
        if new.where("component <> was").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
