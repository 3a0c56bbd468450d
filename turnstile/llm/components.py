"""Connected components of a graph given as a table of links.

Each round replaces every link by links to the smallest neighbour, first
upwards, then downwards, until only stars are left. Rounds grow with the
logarithm of the longest chain. Minima are combined before the shuffle and
brought back by joins, which Spark can split when one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node its smallest neighbour, or the node itself if it is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _state(links: DataFrame) -> tuple:
    mix = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mix)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to another one.

    ``links`` has the long columns ``a`` and ``b``, in any direction, repeats
    and self-links allowed; null ends are ignored. ``component`` is the smallest
    node reachable. Nodes without links do not appear.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = saved(down, "links")
    before = _state(down)
    while before[0]:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.distinct()
        least = _to_smallest(up)
        moved = up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = saved(moved.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        after = _state(down)
        if after == before:
            break
        before = after
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
