"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.ordered import materialize


def _pull(links: DataFrame) -> DataFrame:
    """Links ``(node, other)`` with the smallest of node and its others as
    ``least``. The minima are stored before they are joined back, so that both
    sides are shuffled for the join and Spark can split a node with very many
    links over several tasks."""
    least = materialize(links.groupBy("node").agg(F.min("other").alias("least")))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``
    of one orderable type), where ``component`` is the smallest node reachable.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which keep the number
    of links from growing and end after about log(nodes) rounds with every node
    linked to its component. Each round is checkpointed. Links with a null end
    are ignored, and repeated links and links to itself change nothing.
    """
    links = links.where("a is not null and b is not null")
    own = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    down = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        # Large star: every larger neighbour links to the smallest neighbour.
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = materialize(_pull(both).where("other > node")
                            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        # Small star: a node and its smaller neighbours link to the smallest.
        pulled = _pull(large)
        small = pulled.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = materialize(small.unionByName(pulled.select("node", F.col("least").alias("other"))).distinct())
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            break
        state = now
    linked = down.select("node", F.col("other").alias("component"))
    roots = down.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return linked.unionByName(roots).unionByName(
        own.join(linked, "node", "left_anti")).distinct()
