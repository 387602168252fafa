"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored


def smallest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node it is linked to, itself included, as ``low``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction, repeats and
    links of a node to itself don't matter, and rows with a null are left out.  Each
    step hangs larger neighbours, then smaller ones, on a node's smallest neighbour,
    until every component is a star.  No node's neighbours are gathered in one task:
    the smallest is a partial aggregate and its join can be split when skewed.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        low = smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = stored(small.union(low.select("a", "low")).where("a != b").distinct(), "links")
        # A star forest: every node hangs on one root, and no root hangs on another node.
        inner = small.select("a").intersect(small.select(F.col("b").alias("a")))
        if inner.isEmpty() and small.count() == small.select("a").distinct().count():
            roots = small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        links = small
