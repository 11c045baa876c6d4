"""Connected components of a graph held as a table of links.

The two alternating "star" steps of Kiveris et al. (Connected Components in
MapReduce and Beyond): every node first moves its larger neighbours, then its
smaller ones, to the least node it knows. Paths shrink by a constant factor
each round, so a long chain settles in few rounds, and no node's neighbours are
ever gathered in one task: each step is a minimum per node and a join, which
adaptive execution can split when one node has most of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node and the least node it can reach.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats, loops and nulls have no effect. Nodes without a link to another
    node are not listed.
    """
    pairs = checkpointed(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = checkpointed(_small_star(_large_star(pairs)))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    hubs = both.groupBy("node").agg(F.min("other").alias("hub")).select("node", F.least("node", "hub").alias("hub"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(hubs, "node")
        .select(F.col("other").alias("high"), F.col("hub").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    hubs = pairs.groupBy("high").agg(F.min("low").alias("hub"))
    moved = pairs.join(hubs, "high").where(F.col("low") != F.col("hub"))
    return (
        moved.select(F.col("low").alias("high"), F.col("hub").alias("low"))
        .unionByName(hubs.select("high", F.col("hub").alias("low")))
        .distinct()
    )


def _fingerprint(pairs: DataFrame) -> tuple:
    """Count and hash of the links, equal when a round changed nothing."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
