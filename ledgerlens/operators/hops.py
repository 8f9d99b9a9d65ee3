"""Breadth-first hops along value transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerlens.operators.numbering import ends, numbered
from ledgerlens.session import write_and_read


def hop_trace(edges: DataFrame, seeds: DataFrame, max_hops: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Addresses reached from ``seeds`` within ``max_hops`` hops, with what they received.

    ``edges`` has columns src, dst, amount.  Addresses are numbered and the edges
    summed per pair once, so a hop moves numbers only.  Each hop reads the pairs
    once and keeps those leaving the frontier; a frontier of up to ``max_bytes``
    is broadcast, a larger one is joined by shuffle, where adaptive execution
    splits busy senders.  What remains is summed per newly reached address
    (partial aggregation first) and stripped of addresses reached earlier.  Every
    hop is written to the shared folder, so a lost executor recomputes one hop,
    not the chain; an empty frontier ends the trace early.  Columns: address,
    hop, received (NULL at hop 0).
    """
    if max_hops < 0:
        raise ValueError("max_hops must not be negative")
    spark = edges.sparkSession
    start = write_and_read(spark, seeds.select("address").distinct(), "hop-seeds")
    level_0 = start.select("address", F.lit(0).alias("hop"), F.lit(None).cast("decimal(38,0)").alias("received"))
    if max_hops == 0 or start.isEmpty():
        return level_0
    edges = edges.where(F.col("dst").isNotNull() & F.col("src").isNotNull())
    nodes, number = numbered(ends(edges).unionByName(start), "hop-addresses")
    pairs = edges.groupBy(number("src").alias("src"), number("dst").alias("dst")).agg(F.sum("amount").alias("amount"))
    pairs = write_and_read(spark, pairs, "hop-pairs")

    reached = frontier = start.filter("address IS NOT NULL").select(number("address").alias("id"))
    levels = []
    for hop in range(1, max_hops + 1):
        leaving = pairs.join(broadcast_if_small(frontier.withColumnRenamed("id", "src"), max_bytes), "src", "left_semi")
        step = leaving.groupBy(F.col("dst").alias("id")).agg(F.sum("amount").cast("decimal(38,0)").alias("received"))
        new = step.join(reached, "id", "left_anti").select("id", F.lit(hop).alias("hop"), "received")
        new = write_and_read(spark, new, f"hop-{hop}")
        if new.isEmpty():
            break
        levels.append(new)
        frontier = new.select("id")
        reached = reached.unionByName(frontier)
    if not levels:
        return level_0
    later = levels[0]
    for level in levels[1:]:
        later = later.unionByName(level)
    return level_0.unionByName(nodes.join(later, "id").select("address", "hop", "received"))
