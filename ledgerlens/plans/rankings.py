"""Who received the most: per-recipient totals and the contract and miner rankings.

Totals are exact DECIMAL(38,0) sums of wei.  Aggregation runs partially in
every task before the shuffle, so a recipient that takes a tenth of all
transfers still reaches the reducer as one row per task.  Rankings keep the
ten largest with ``orderBy().limit()``.  The contract filter is a semi join
on the address after aggregating: the totals are already one row per
address, so a contract listed several times never multiplies a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, utc_month_start, zero_wei
from ledgerlens.operators.ranking import top_k, top_k_per_group
from ledgerlens.session import fresh_dir, write_and_read
from ledgerlens.sources import tables
from ledgerlens.sources.text import write_keyed_tsv

TOP_K = 10


def recipient_totals(transactions: DataFrame) -> DataFrame:
    """Exact wei received per to_address; NULL recipients form one row."""
    return transactions.groupBy(F.col("to_address").alias("address")).agg(
        F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei")
    )


def sender_totals(transactions: DataFrame) -> DataFrame:
    """Exact wei sent and transfer count per from_address."""
    return transactions.groupBy(F.col("from_address").alias("address")).agg(
        F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def listed_contracts(contracts: DataFrame) -> DataFrame:
    """Distinct listed contract addresses."""
    return contracts.select("address").where(F.col("address").isNotNull()).distinct()


def top_contracts(transactions: DataFrame, contracts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k listed contracts with the largest exact totals; each counted once."""
    qualifying = recipient_totals(transactions).join(
        contracts.select("address"), "address", "left_semi"
    )
    return top_k(qualifying, "total_wei", k, ["address"])


def top_contracts_repeating_listings(transactions: DataFrame, contracts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ranking as an inner join: a contract listed m times takes m places."""
    pairs = recipient_totals(transactions).join(contracts.select("address"), "address", "inner")
    return top_k(pairs.select("address", "total_wei"), "total_wei", k, ["address"])


def top_miners(blocks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k miners with the largest total block size in bytes."""
    totals = blocks.groupBy("miner").agg(
        F.coalesce(F.sum(F.col("size").cast("decimal(38,0)")), F.lit(0)).cast("bigint").alias("total_size")
    )
    return top_k(totals, "total_size", k, ["miner"])


def monthly_top_contracts(transactions: DataFrame, contracts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per UTC month, the k listed contracts that received the most wei that month."""
    monthly = (
        transactions.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"), F.col("to_address").alias("address"))
        .agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"))
        .join(contracts.select("address"), "address", "left_semi")
    )
    ranked = top_k_per_group(monthly, ["_month"], "total_wei", k, ["address"])
    return ranked.select(month_label("_month").alias("month"), "address", "total_wei")


def miner_monthly_sizes(blocks: DataFrame) -> DataFrame:
    """Blocks and bytes per miner and UTC month."""
    return (
        blocks.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"), "miner")
        .agg(
            F.count(F.lit(1)).alias("block_count"),
            F.coalesce(F.sum(F.col("size").cast("decimal(38,0)")), F.lit(0)).cast("bigint").alias("total_size"),
        )
        .select(month_label("_month").alias("month"), "miner", "block_count", "total_size")
    )


def mining_concentration(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks, distinct miners, the top miner's share and the Herfindahl index.

    Blocks are counted per (month, miner) with partial aggregation, so a pool
    mining a quarter of all blocks costs one row per task; the shares are then
    aggregated per month, one row per miner.
    """
    per_miner = (
        blocks.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"), "miner")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_miner.groupBy("_month").agg(
        F.sum("n").alias("block_count"),
        F.count(F.lit(1)).alias("miners"),
        F.max("n").alias("_top"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"),
    )
    return totals.orderBy("_month").select(
        month_label("_month").alias("month"),
        "block_count",
        "miners",
        (F.col("_top") / F.col("block_count")).alias("top_miner_share"),
        (F.col("_sq").cast("double") / (F.col("block_count").cast("double") * F.col("block_count"))).alias("hhi"),
    )


def monthly_block_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks, bytes, mean size and declared transfers."""
    size = F.sum(F.col("size").cast("decimal(38,0)"))
    return (
        blocks.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("block_count"),
            F.coalesce(size, F.lit(0)).cast("bigint").alias("total_size"),
            (size.cast("double") / F.count(F.lit(1))).alias("avg_size"),
            F.coalesce(F.sum(F.col("transaction_count").cast("decimal(38,0)")), F.lit(0))
            .cast("bigint")
            .alias("declared_transactions"),
        )
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "block_count", "total_size", "avg_size", "declared_transactions")
    )


# ---- jobs -------------------------------------------------------------------

def _write_ranked(spark: SparkSession, ranked: DataFrame, key: str, value: str, label: str) -> DataFrame:
    """Write ranked rows as quoted-key TSV, and return them in rank order."""
    ranked = write_and_read(spark, ranked.coalesce(1), label)
    write_keyed_tsv(ranked, key, value, fresh_dir(spark, f"{label}-text"))
    return ranked.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last())


def top_contracts_by_received_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten listed contracts by wei received, written as quoted-key TSV."""
    ranked = top_contracts(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))
    return _write_ranked(spark, ranked, "address", "total_wei", "top-contracts")


def top_contracts_with_repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract ranking where each listing of a contract takes its own place."""
    return top_contracts_repeating_listings(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))


def recipient_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei received per recipient, written as quoted-key TSV for later jobs."""
    totals = write_and_read(spark, recipient_totals(tables.transactions(spark, tables_dir)), "recipient-totals")
    write_keyed_tsv(totals, "address", "total_wei", fresh_dir(spark, "recipient-totals-text"))
    return totals


def sender_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei sent and transfer count per sender over the whole ledger."""
    return sender_totals(tables.transactions(spark, tables_dir))


def top_miners_by_block_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten miners by bytes mined, written as quoted-key TSV."""
    ranked = top_miners(tables.blocks(spark, tables_dir))
    return _write_ranked(spark, ranked, "miner", "total_size", "top-miners")


def top_contracts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each UTC month, the ten listed contracts that received the most wei that month."""
    return monthly_top_contracts(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))


def miner_monthly_block_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks and bytes per miner and UTC month."""
    return miner_monthly_sizes(tables.blocks(spark, tables_dir))


def monthly_mining_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: blocks, distinct miners, the top miner's share of blocks and the Herfindahl index."""
    return mining_concentration(tables.blocks(spark, tables_dir))


def monthly_block_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: blocks, bytes, mean block size and declared transfers."""
    return monthly_block_stats(tables.blocks(spark, tables_dir))


# ---- the same results in SQL ------------------------------------------------

RECIPIENT_TOTALS_SQL = """
SELECT to_address AS address, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei
FROM transactions GROUP BY to_address
"""

SENDER_TOTALS_SQL = """
SELECT from_address AS address, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei,
       COUNT(*) AS tx_count
FROM transactions GROUP BY from_address
"""

TOP_CONTRACTS_SQL = """
SELECT address, total_wei FROM (
  SELECT to_address AS address, CAST(SUM(value) AS DECIMAL(38,0)) AS total_wei
  FROM transactions WHERE to_address IN (SELECT address FROM contracts)
  GROUP BY to_address)
ORDER BY total_wei DESC NULLS LAST, address ASC NULLS LAST LIMIT 10
"""

TOP_CONTRACTS_WITH_REPEATS_SQL = """
SELECT t.address, t.total_wei FROM (
  SELECT to_address AS address, CAST(SUM(value) AS DECIMAL(38,0)) AS total_wei
  FROM transactions GROUP BY to_address) t
JOIN contracts c ON c.address = t.address
ORDER BY t.total_wei DESC NULLS LAST, t.address ASC NULLS LAST LIMIT 10
"""

TOP_MINERS_SQL = """
SELECT miner, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS total_size
FROM blocks GROUP BY miner
ORDER BY total_size DESC NULLS LAST, miner ASC NULLS LAST LIMIT 10
"""

TOP_CONTRACTS_PER_MONTH_SQL = """
SELECT month, address, total_wei FROM (
  SELECT month, address, total_wei,
         row_number() OVER (PARTITION BY month ORDER BY total_wei DESC NULLS LAST, address ASC NULLS LAST) AS rk
  FROM (
    SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
           to_address AS address, CAST(SUM(value) AS DECIMAL(38,0)) AS total_wei
    FROM transactions
    WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM contracts)
    GROUP BY 1, 2))
WHERE rk <= 10
"""

MINER_MONTHLY_BLOCK_SIZE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, miner,
       COUNT(*) AS block_count, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS total_size
FROM blocks WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_BLOCK_STATISTICS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       COUNT(*) AS block_count, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS total_size,
       CAST(SUM(size) AS DOUBLE) / COUNT(*) AS avg_size,
       CAST(COALESCE(SUM(transaction_count), 0) AS BIGINT) AS declared_transactions
FROM blocks WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_MINING_CONCENTRATION_SQL = """
SELECT month, CAST(SUM(n) AS BIGINT) AS block_count, COUNT(*) AS miners,
       CAST(MAX(n) AS DOUBLE) / SUM(n) AS top_miner_share,
       CAST(SUM(n * n) AS DOUBLE) / (CAST(SUM(n) AS DOUBLE) * SUM(n)) AS hhi
FROM (SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, miner, COUNT(*) AS n
      FROM blocks WHERE block_timestamp IS NOT NULL GROUP BY 1, 2)
GROUP BY month ORDER BY month
"""
