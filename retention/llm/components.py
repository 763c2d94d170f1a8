"""Connected components of a link table, as rounds of joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Each round hangs every node's larger neighbours on its smallest one, then every node on the smallest of its
    smaller neighbours, until only stars remain. Links stay as many as at the start, the rounds grow with the
    logarithm of the longest path, and each round's links are checkpointed in the shared folder. Links with a null
    end or from a node to itself are ignored; without links the result is empty.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a is not null and b is not null and a != b").distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpoint(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        before, state = state, _state(links)
        if before == state:
            break
    return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal when a round has changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
