"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``; any sortable type).

    Returns ``node`` and ``component`` for every node that has a link to
    another; links to oneself and NULLs are ignored.

    Every round first links each node's larger neighbours to its smallest
    neighbour, then does the same for the smaller ones. The number of links
    never grows, and after a number of rounds that is logarithmic in practice
    each component is a star around its smallest node. Minima are combined
    before the shuffle and the joins are plain equi-joins, which adaptive
    execution splits when one node has very many links. Each round is stored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The node itself, too, hangs below its smallest neighbour.
        larger = stored(larger.union(lowest.where("low < a").select("a", "low")).distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(lowest.select("a", "low")).distinct(), "links")
