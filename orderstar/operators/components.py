"""Connected components: which nodes hang together over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its smallest node.

    Two steps take turns until nothing changes. The first ties a node's larger
    neighbours to its smallest one, the second its smaller neighbours. In the
    end every node is tied to the smallest of its component alone. The number
    of links never grows, and the turns grow slowly with the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # The links may be costly to find, so they are found once.
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct().checkpoint()
    nodes = pairs.select("node").union(pairs.select("near")).distinct()
    pairs = pairs.where("node <> near")
    while True:
        both = pairs.union(pairs.select("near", "node"))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node").where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        tied = smaller.union(least).distinct().checkpoint()
        if tied.count() == pairs.count() and tied.exceptAll(pairs).isEmpty():
            return nodes.join(tied, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
        pairs = tied
