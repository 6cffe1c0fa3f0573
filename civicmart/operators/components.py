"""Connected components by alternating large-star and small-star steps.

Links lead from a larger node to a smaller one.  Every step moves them on to smaller
neighbours, so the links of a component turn into one star around its smallest node in a
number of rounds that grows with the logarithm of its size.  No node's neighbours are ever
gathered: minima are combined before the shuffle, and the links to a popular node are dealt
into several keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.sources.store import discard, stored

SHARES = 16  # keys over which the links to one node are dealt


def _least(links: DataFrame) -> DataFrame:
    """The smallest neighbour below each node that has one."""
    return links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    least = _least(links).select("hub", "least", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    dealt = links.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(SHARES)).cast("int"))
    near = (dealt["b"] == least["hub"]) & (dealt["share"] == least["share"])
    return dealt.join(least, near, "left").select("a", F.coalesce("least", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _least(links)
    moved = links.join(least, F.col("a") == F.col("hub")).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("hub").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), bigint columns;
    the component is its smallest node.  An empty table gives an empty table."""
    current = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        summary = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state or not summary[0]:
            break
        state, previous = summary, current
        current = stored(_small_star(_large_star(previous)), "links")
        discard(previous)
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
