"""Ledger-wide activity: monthly and daily counts, mean values, gas trends and flows.

Every group key is a UTC calendar value computed from raw epoch seconds, so
results never depend on the session time zone.  Means divide an exact
DECIMAL sum, cast to double once, by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import (
    month_label,
    utc_day,
    utc_month_start,
    utc_time,
    wei_to_eth_double,
    zero_wei,
)
from ledgerlens.operators.flows import net_flow
from ledgerlens.operators.ranking import rows_at_maximum
from ledgerlens.operators.sketches import heavy_hitters
from ledgerlens.plans.rankings import listed_contracts
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_keyed_tsv, write_keyed_tsv


def _exact_mean(c: str):
    """Mean of an integer column from its exact sum, NULL when it has no values."""
    return F.sum(F.col(c).cast("decimal(38,0)")).cast("double") / F.count(c)


def monthly_counts(transactions: DataFrame) -> DataFrame:
    """Transfers per UTC month; months without transfers are absent."""
    return (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .select(month_label("_month").alias("month"), "tx_count")
    )


def monthly_mean_value(transactions: DataFrame) -> DataFrame:
    """Mean wei per UTC month over rows with a value and a time."""
    return (
        transactions.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(_exact_mean("value").alias("avg_wei"))
        .select(month_label("_month").alias("month"), "avg_wei")
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Transfers and exact wei per UTC day."""
    return (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        )
    )


def monthly_gas(transactions: DataFrame) -> DataFrame:
    """Mean gas price and mean gas limit per UTC month."""
    return (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(_exact_mean("gas_price").alias("avg_gas_price_wei"), _exact_mean("gas").alias("avg_gas"))
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "avg_gas_price_wei", "avg_gas")
    )


def monthly_value_by_recipient_kind(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each month's transfers and wei split into contract, creation and other recipients.

    Transfers are first summed per month and recipient, so the join with the
    contract list sees one row per (month, recipient) instead of one per
    transfer, and a hot contract cannot skew it.
    """
    per_recipient = (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"), F.col("to_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("value"), zero_wei()).alias("wei"))
    )
    flagged = per_recipient.join(
        listed_contracts(contracts).withColumn("_listed", F.lit(True)), "address", "left"
    )
    kind = (
        F.when(F.col("address").isNull(), F.lit("creation"))
        .when(F.col("_listed"), F.lit("contract"))
        .otherwise(F.lit("other"))
    )
    return (
        flagged.groupBy("_month", kind.alias("recipient_kind"))
        .agg(F.sum("n").alias("tx_count"), F.sum("wei").cast("decimal(38,0)").alias("total_wei"))
        .select(month_label("_month").alias("month"), "recipient_kind", "tx_count", "total_wei")
    )


def new_contracts_per_month(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses per UTC month of their earliest listing."""
    first_seen = (
        contracts.where(F.col("block_timestamp").isNotNull() & F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.min("block_timestamp").alias("first_ts"))
    )
    return (
        first_seen.groupBy(utc_month_start("first_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("new_contracts"))
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "new_contracts")
    )


def monthly_active(transactions: DataFrame) -> DataFrame:
    """Exact distinct senders and recipients per UTC month.

    Spark plans the two distinct counts as one expand-and-aggregate, so each
    (month, address) pair is deduplicated in every task before the shuffle.
    """
    return (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(
            F.count_distinct("from_address").alias("active_senders"),
            F.count_distinct("to_address").alias("active_recipients"),
        )
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "active_senders", "active_recipients")
    )


def first_transfer_lag(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per listed contract: its first listing, its first received transfer, and the lag.

    Both sides are reduced to one row per address (partial aggregation) before
    they meet, so a busy contract costs one row per task.
    """
    listed = (
        contracts.where(F.col("address").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy("address")
        .agg(F.min("block_timestamp").alias("first_listed_ts"))
    )
    received = (
        transactions.where(F.col("to_address").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.min("block_timestamp").alias("first_received_ts"))
        # Only listed recipients matter; with a broadcastable list Spark filters before aggregating.
        .join(listed.select("address"), "address", "left_semi")
    )
    both = listed.join(received, "address", "left")
    return both.select(
        "address",
        utc_time("first_listed_ts").alias("first_listed"),
        utc_time("first_received_ts").alias("first_received"),
        (F.col("first_received_ts") - F.col("first_listed_ts")).alias("lag_seconds"),
    )


def peak_transfers(transactions: DataFrame) -> DataFrame:
    """Every transfer that carries the ledger's largest value."""
    valued = transactions.where(F.col("value").isNotNull())
    return rows_at_maximum(valued, "value").select(
        "block_number",
        "from_address",
        "to_address",
        F.col("value").alias("value_wei"),
        utc_time("block_timestamp").alias("block_time"),
    )


def address_flows(transactions: DataFrame) -> DataFrame:
    """Received, sent and net wei per address over the whole ledger."""
    return net_flow(transactions).select(
        "address",
        F.col("received").alias("received_wei"),
        F.col("sent").alias("sent_wei"),
        F.col("net").alias("net_wei"),
    )


def approx_distinct_senders(transactions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per UTC month."""
    return (
        transactions.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(F.approx_count_distinct("from_address", relative_sd).cast("double").alias("est_senders"))
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "est_senders")
    )


def approx_value_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of ether per transfer per UTC month.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its
    rank error is at most n / accuracy.
    """
    eth = wei_to_eth_double("value")
    q = F.percentile_approx(eth, [0.5, 0.9], accuracy)
    return (
        transactions.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(q.alias("_q"))
        .orderBy("_month")
        .select(month_label("_month").alias("month"), F.col("_q")[0].alias("p50_eth"), F.col("_q")[1].alias("p90_eth"))
    )


def heavy_recipients(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients that take at least ``share`` of all transfers, with their counts.

    Candidates come from a bounded frequent-items sketch merged across tasks
    (see ``ledgerlens.operators.sketches``) and are then counted exactly, so
    the long tail of addresses is never shuffled.
    """
    return heavy_hitters(transactions, "to_address", share).select(F.col("key").alias("address"), "est_count")


# ---- jobs -------------------------------------------------------------------

def _monthly_tsv(spark: SparkSession, df: DataFrame, value: str, value_type: T.DataType, label: str) -> DataFrame:
    """Write one quoted-month TSV line per month; return the lines read back, by month."""
    path = fresh_dir(spark, label)
    write_keyed_tsv(df.orderBy("month").coalesce(1), "month", value, path)
    return read_keyed_tsv(spark, path, "month", value, value_type).orderBy("month")


def monthly_transaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per UTC month, written as quoted-month TSV."""
    counts = monthly_counts(tables.transactions(spark, tables_dir))
    return _monthly_tsv(spark, counts, "tx_count", T.LongType(), "monthly-counts")


def monthly_average_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wei per UTC month, written as quoted-month TSV."""
    means = monthly_mean_value(tables.transactions(spark, tables_dir))
    return _monthly_tsv(spark, means, "avg_wei", T.DoubleType(), "monthly-average")


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and exact wei per UTC day, by day."""
    return daily_totals(tables.transactions(spark, tables_dir)).orderBy("day")


def monthly_gas_price_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gas price and mean gas limit per UTC month, from exact sums."""
    return monthly_gas(tables.transactions(spark, tables_dir))


def contract_vs_account_monthly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's transfers and wei split into listed contracts, contract creations and other recipients."""
    return monthly_value_by_recipient_kind(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))


def contract_listing_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New contract addresses per UTC month of their earliest listing."""
    return new_contracts_per_month(tables.contracts(spark, tables_dir))


def peak_value_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer carrying the ledger's largest value, copies kept."""
    return peak_transfers(tables.transactions(spark, tables_dir))


def monthly_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct senders and recipients per UTC month."""
    return monthly_active(tables.transactions(spark, tables_dir))


def contract_first_transfer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed contract: first listing, first received transfer, and the seconds between them."""
    return first_transfer_lag(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))


def address_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei received, sent and net per address over the whole ledger; NULL recipients form one row."""
    return address_flows(tables.transactions(spark, tables_dir))


def approx_monthly_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct senders per UTC month, estimated with HyperLogLog++ at 1% relative error."""
    return approx_distinct_senders(tables.transactions(spark, tables_dir))


def approx_monthly_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of ether per transfer per UTC month, from mergeable quantile summaries."""
    return approx_value_quantiles(tables.transactions(spark, tables_dir))


def approx_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients taking at least 1% of all transfers, found by a frequent-items sketch and counted exactly."""
    return heavy_recipients(tables.transactions(spark, tables_dir))


# ---- the same results in SQL ------------------------------------------------

_MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m')"
_DAY = "CAST(make_timestamp(block_timestamp * 1000000) AS DATE)"

MONTHLY_TRANSACTION_COUNTS_SQL = f"""
SELECT {_MONTH} AS month, COUNT(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_AVERAGE_VALUE_SQL = f"""
SELECT {_MONTH} AS month, CAST(SUM(value) AS DOUBLE) / COUNT(*) AS avg_wei
FROM transactions WHERE block_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY} AS day, COUNT(*) AS tx_count, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_GAS_PRICE_AVERAGE_SQL = f"""
SELECT {_MONTH} AS month,
       CAST(SUM(CAST(gas_price AS HUGEINT)) AS DOUBLE) / COUNT(gas_price) AS avg_gas_price_wei,
       CAST(SUM(CAST(gas AS HUGEINT)) AS DOUBLE) / COUNT(gas) AS avg_gas
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CONTRACT_VS_ACCOUNT_MONTHLY_VALUE_SQL = f"""
SELECT {_MONTH} AS month,
       CASE WHEN to_address IS NULL THEN 'creation'
            WHEN to_address IN (SELECT address FROM contracts) THEN 'contract'
            ELSE 'other' END AS recipient_kind,
       COUNT(*) AS tx_count, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

CONTRACT_LISTING_MONTHLY_COUNTS_SQL = """
SELECT strftime(make_timestamp(first_ts * 1000000), '%Y-%m') AS month, COUNT(*) AS new_contracts
FROM (SELECT address, MIN(block_timestamp) AS first_ts FROM contracts
      WHERE block_timestamp IS NOT NULL AND address IS NOT NULL GROUP BY address)
GROUP BY 1 ORDER BY 1
"""

PEAK_VALUE_TRANSFERS_SQL = """
SELECT block_number, from_address, to_address, value AS value_wei,
       make_timestamp(block_timestamp * 1000000) AS block_time
FROM transactions WHERE value = (SELECT MAX(value) FROM transactions)
"""

ADDRESS_NET_FLOW_SQL = """
WITH legs AS (
  SELECT to_address AS address, value AS received, 0 AS sent, TRUE AS null_ok FROM transactions
  UNION ALL
  SELECT from_address, 0, value, FALSE FROM transactions)
SELECT address,
       CAST(COALESCE(SUM(received), 0) AS DECIMAL(38,0)) AS received_wei,
       CAST(COALESCE(SUM(sent), 0) AS DECIMAL(38,0)) AS sent_wei,
       CAST(COALESCE(SUM(received), 0) - COALESCE(SUM(sent), 0) AS DECIMAL(38,0)) AS net_wei
FROM legs WHERE address IS NOT NULL OR null_ok GROUP BY address
"""

MONTHLY_ACTIVE_ADDRESSES_SQL = f"""
SELECT {_MONTH} AS month, COUNT(DISTINCT from_address) AS active_senders,
       COUNT(DISTINCT to_address) AS active_recipients
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CONTRACT_FIRST_TRANSFER_LAG_SQL = """
SELECT l.address, make_timestamp(l.ts * 1000000) AS first_listed, make_timestamp(r.ts * 1000000) AS first_received,
       r.ts - l.ts AS lag_seconds
FROM (SELECT address, MIN(block_timestamp) AS ts FROM contracts
      WHERE address IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY address) l
LEFT JOIN (SELECT to_address AS address, MIN(block_timestamp) AS ts FROM transactions
           WHERE to_address IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY to_address) r
  ON l.address = r.address
"""
