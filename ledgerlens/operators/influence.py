"""Influence in a weighted graph: nodes pass their score on along what they pay."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerlens.operators.numbering import ends, numbered
from ledgerlens.session import write_and_read

DAMPING = 0.85


def flow_influence(payments: DataFrame, rounds: int = 20, damping: float = DAMPING, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``address`` and ``score`` of each address in ``payments`` (src, dst, amount) after ``rounds`` exchanges.

    All start equal.  In each round an address hands ``damping`` of its score to
    those it paid, in proportion to the amounts; what is left, and the score of
    addresses that paid nobody, is shared by all.  Scores add up to 1.  Payments
    of nothing, to oneself or without a recipient are left out.

    Addresses are numbered and payments added up per pair.  The pairs stay
    partitioned by payer through all rounds, so a round moves only what is handed
    on, and that only to addresses that pay others; the last round serves the
    rest as well.  What each address was handed is written to the shared folder,
    and is broadcast up to ``max_bytes``; only its sum reaches the driver.
    """
    if rounds < 0:
        raise ValueError("rounds must not be negative")
    spark = payments.sparkSession
    payments = payments.filter("amount > 0 AND src <> dst")
    nodes, number = numbered(ends(payments), "influence-nodes")
    count = max(nodes.count(), 1)
    paid = payments.groupBy(number("src").alias("a"), number("dst").alias("b")).agg(F.sum("amount").alias("amount"))
    paid = write_and_read(spark, paid, "influence-pairs")
    payers = write_and_read(spark, paid.select("a").distinct(), "influence-payers")
    paying = payers.count()

    spent = F.sum("amount").over(Window.partitionBy("a")).cast("decimal(38,0)").cast("double")
    pairs = paid.join(broadcast_if_small(payers.select(F.col("a").alias("b"), F.lit(True).alias("pays")), max_bytes), "b", "left")
    pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a")
    shares = pairs.select("a", "b", "pays", (F.col("amount").cast("double") / spent).alias("share")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # An address has the score that all have in common, and damping times what it was handed.
        common, handed = 1.0 / count, None
        for left in reversed(range(rounds)):
            score, given = F.lit(common), shares.filter("pays") if left else shares
            total = paying * common
            if handed is not None:
                given = given.join(broadcast_if_small(handed.withColumnRenamed("b", "a"), max_bytes), "a", "left")
                score += damping * F.coalesce("handed", F.lit(0.0))
                total += damping * (handed.agg(F.sum("handed")).first()[0] or 0.0)
            handed = write_and_read(spark, given.groupBy("b").agg(F.sum(score * F.col("share")).alias("handed")), "influence")
            common = (1 - damping + damping * (1 - total)) / count
    finally:
        shares.unpersist()
    if handed is None:
        return nodes.select("address", F.lit(common).alias("score"))
    return nodes.join(handed.withColumnRenamed("b", "id"), "id", "left").select("address", (common + damping * F.coalesce("handed", F.lit(0.0))).alias("score"))
