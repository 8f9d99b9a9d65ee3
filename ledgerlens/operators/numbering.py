"""Short numbers for addresses, so that work on who paid whom moves no text."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read


def numbered(addresses: DataFrame, label: str) -> tuple[DataFrame, Callable[[str], Column]]:
    """Each different ``address`` with its 64-bit ``id``, and the function that gives a column's ids.

    Ids are hashes, so any table can compute them without a join.  Should two
    addresses share one, all are numbered anew with another seed.
    """
    different = addresses.select("address").filter("address IS NOT NULL").distinct()
    for seed in count():

        def number(column: str, seed: int = seed) -> Column:
            return F.xxhash64(F.lit(seed), F.col(column))

        nodes = write_and_read(addresses.sparkSession, different.select(number("address").alias("id"), "address"), label)
        if nodes.groupBy("id").count().filter("count > 1").isEmpty():
            return nodes, number


def ends(payments: DataFrame) -> DataFrame:
    """The addresses at both ends of ``payments`` (src, dst), repeats included, in one pass."""
    return payments.select(F.explode(F.array("src", "dst")).alias("address"))
