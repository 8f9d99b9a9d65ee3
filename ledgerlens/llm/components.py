"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 joined by links (a, b), the smallest node that each can reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for ends in (a, b):
            np.minimum.at(root, before[ends], low)
            np.minimum.at(root, ends, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, of all nodes of ``links`` (columns a, b: long).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest node it knows, then does so with the smaller ones.
    Every step is written to the shared folder.  Self-links and repeated links do
    no harm; links with a NULL end are left out.
    """
    spark = links.sparkSession
    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(down.alias("e")).select("e.*").distinct()
    edges = write_and_read(spark, edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_and_read(spark, small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
