"""Data checks of the ledger tables: block counts against transfer rows, repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.session import write_and_read
from ledgerlens.sources import tables


def block_count_mismatches(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Blocks whose declared transfer count differs from the transfer rows carrying their number.

    Transfers are counted per block before the join (partial aggregation), so
    the full outer join sees one row per block on each side.
    """
    counted = transactions.groupBy("block_number").agg(F.count(F.lit(1)).alias("row_count"))
    declared = blocks.select("block_number", F.col("transaction_count").alias("declared_count"))
    both = declared.join(counted, "block_number", "full_outer").select(
        "block_number", "declared_count", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )
    return both.where(F.col("declared_count").isNull() | (F.col("declared_count") != F.col("row_count")))


def repeated_rows(transactions: DataFrame) -> DataFrame:
    """Groups of identical transfer rows (NULL equal to NULL) occurring more than once.

    Most rows are unique, so grouping on all seven columns would shuffle the
    whole table.  Instead only a 64-bit hash of each row is shuffled to find
    hashes seen twice; the exact grouping then runs on the rows carrying such
    a hash, picked out by a map-side join.  A hash collision only adds
    candidates, which the exact grouping tells apart.
    """
    cols = [f.name for f in TRANSACTIONS.fields]
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    repeated_hashes = write_and_read(
        transactions.sparkSession,
        transactions.select(row_hash.alias("_h")).groupBy("_h").count().where(F.col("count") >= 2).select("_h"),
        "repeated-hashes",
    )
    candidates = transactions.withColumn("_h", row_hash).join(
        broadcast_if_small(repeated_hashes), "_h", "left_semi"
    )
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def block_transaction_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose declared transfer count differs from the transfer rows carrying their number."""
    return block_count_mismatches(tables.blocks(spark, tables_dir), tables.transactions(spark, tables_dir))


def repeated_transaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical transfer rows occurring more than once, with how often."""
    return repeated_rows(tables.transactions(spark, tables_dir))


BLOCK_TRANSACTION_RECONCILIATION_SQL = """
SELECT COALESCE(b.block_number, t.block_number) AS block_number, b.transaction_count AS declared_count,
       COALESCE(t.row_count, 0) AS row_count
FROM blocks b FULL OUTER JOIN (SELECT block_number, COUNT(*) AS row_count FROM transactions GROUP BY 1) t
  ON b.block_number = t.block_number
WHERE b.transaction_count IS NULL OR b.transaction_count <> COALESCE(t.row_count, 0)
"""

REPEATED_TRANSACTION_AUDIT_SQL = """
SELECT block_number, from_address, to_address, value, gas, gas_price, block_timestamp, COUNT(*) AS occurrences
FROM transactions GROUP BY ALL HAVING COUNT(*) >= 2
"""
