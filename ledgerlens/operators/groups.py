"""Groups of items that are linked by what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read


def linked_groups(shared: DataFrame) -> DataFrame:
    """``item`` and ``group``, the smallest item reachable over shared keys, of all items of ``shared`` (item: long, key).

    In each round every key takes the smallest group among its items, every item
    the smallest among its keys, and then the group of that item in turn, so long
    chains close in few rounds.  A key held by very many items costs a row per
    task, since minima are taken before the shuffle.  Rounds are written to the
    shared folder.  Items whose keys are all NULL form groups of their own.
    """
    spark = shared.sparkSession
    shared = write_and_read(spark, shared.distinct(), "shared-keys")
    links = shared.filter("key IS NOT NULL")
    groups = shared.select("item", F.col("item").alias("group")).distinct()
    while True:
        of_key = links.join(groups, "item").groupBy("key").agg(F.min("group").alias("least"))
        of_item = links.join(of_key, "key").groupBy("item").agg(F.min("least").alias("least"))
        moved = groups.join(of_item, "item", "left").select("item", F.col("group").alias("before"), F.least("group", "least").alias("group"))
        moved = write_and_read(spark, moved, "groups-moved")
        lead = moved.select(F.col("item").alias("group"), F.col("group").alias("further"))
        groups = write_and_read(spark, moved.join(lead, "group").select("item", F.col("further").alias("group"), "before"), "groups")
        if groups.filter("group <> before").isEmpty():
            return groups.select("item", "group")
        groups = groups.select("item", "group")
