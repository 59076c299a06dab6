"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import stored


def _to_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Move every link of a node to the least node of its neighbourhood."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    near = links.join(least, "a").withColumn("m", F.least("a", "m"))
    if keep_larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(near.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Node and component (its least node) for every node of ``links`` (a, b; both long).

    Alternates two steps that hang each node's larger, then smaller neighbours
    on the least node it can see, until the links are stars.  Nodes that are
    the least of their component aren't returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        print_ = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(print_) == before or not print_[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = tuple(print_)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _to_least(both, keep_larger=True).distinct()
        links = stored(_to_least(outer, keep_larger=False).where("a <> b").distinct(), "links")
