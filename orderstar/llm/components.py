"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each pass points every node at its smallest neighbour, follows that
    pointer once more, and shrinks the graph to the nodes pointed at. At least
    half of the linked nodes go each time, so the passes grow with the
    logarithm of the longest chain. Nodes are 64-bit integers; links to
    oneself and repeated links do no harm.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = stored(nodes.withColumn("component", F.col("node")), "components")
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        target = stored(
            ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("next")),
            "pointers",
        )
        further = target.select(F.col("node").alias("next"), F.col("next").alias("last"))
        target = stored(target.join(further, "next").select("node", "last"), "pointers")
        found = stored(
            found.join(target.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("last", "component").alias("component")
            ),
            "components",
        )
        for end in ("a", "b"):
            links = links.join(target.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("last", end)
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    return found
