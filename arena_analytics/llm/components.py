"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arena_analytics.session import materialize


def _attach(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of ``a`` to the least node among ``a`` and its neighbours:
    the larger neighbours from both sides of an edge, or the smaller ones."""
    if keep_larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if keep_larger:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return found.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of each node's component, from links (``a``, ``b``).

    Returns (``node``, ``least``) for every node that is not itself the least
    of its component.  Nodes are tied to ever smaller neighbours until each
    component is a star; the number of rounds grows with the logarithm of its
    size.  Each round is checkpointed, and nothing but its size and a checksum
    comes to the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen or not size[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        seen = size
        edges = materialize(_attach(_attach(edges, True), False))
