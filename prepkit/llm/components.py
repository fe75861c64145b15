"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.storage import stored


def _attach_larger_neighbours(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node that it knows."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return (both.filter("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _attach_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node joins itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    ``links`` has two comparable columns of one type, ``high`` and ``low``, with
    high > low.  Nodes without a link are absent from the result, as are roots.
    Star contraction: the two steps alternate until every component is one star,
    which takes a number of passes that grows with the logarithm of its diameter.
    Each pass joins links with one row per node, so the links of a node with very
    many neighbours can be split over tasks by adaptive execution.
    """
    state = None
    links = stored(links.select("high", "low").distinct(), "components")
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        links = stored(_attach_smaller_neighbours(_attach_larger_neighbours(links)), "components")
