"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _hang(links: DataFrame) -> DataFrame:
    """Hang every node's neighbours, and the node, under the smallest of them.

    ``links`` has each link in one row as (node, other).
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    return links.join(lowest, "node").select("node", "other", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    Args:
        links: columns ``a`` and ``b`` of one orderable type.  Repeated links,
            links to itself and links with a null end are allowed.

    Returns:
        ``node`` and ``component`` for every node but the smallest of its component.

    Stars are merged by turns: first each node's larger neighbours move under
    its smallest neighbour, then the smaller ones and the node itself.  The
    number of turns grows with the logarithm of the longest chain, the number
    of rows never exceeds that of the links, and minima are formed before rows
    are exchanged.  A node with very many links is split by Spark's adaptive
    skew join.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    stars, before = stored(both), None
    while True:
        mirrored = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hang(mirrored).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _hang(large.where("node <> other").distinct())
        stars = stored(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node <> other")
            .distinct()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("other").alias("component"))
        before = now
