"""Gas and gas price of the transfers to the ten most valuable contracts.

The ten contracts come from the contract ranking; being ten rows, they are
broadcast, so selecting their transfers is a map-side filter of the
transfer table with no shuffle, however hot one contract is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import month_label, utc_month_start, utc_time, wei_to_eth
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.rolling import trailing_means
from ledgerlens.operators.scaling import zscore_columns
from ledgerlens.plans.common import materialize
from ledgerlens.plans.rankings import top_contracts
from ledgerlens.plans.sqltext import MONTH, TIME, eth_sql
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_csv, write_csv

TOP_K = 10
ROLLING_ROWS = 50_000


def top_contract_transfers(transactions: DataFrame, contracts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Transfers to the k top contracts, with each contract's lifetime total in wei."""
    return transfers_to_ranked(transactions, top_contracts(transactions, contracts, k), bounded=True)


def transfers_to_ranked(transactions: DataFrame, ranked: DataFrame, bounded: bool = False) -> DataFrame:
    """Transfers to the addresses of a ranking (address, total_wei), such as one read back from TSV.

    A ranking known to be small (``bounded``, e.g. a top-k computed in the
    same plan) is broadcast as is; any other is broadcast only after its size
    is checked, and joined by shuffle beyond the bound.
    """
    ranked = F.broadcast(ranked) if bounded else broadcast_if_small(ranked)
    top = ranked.select(F.col("address").alias("to_address"), F.col("total_wei").alias("contract_total_wei"))
    return transactions.join(top, "to_address").select(
        F.col("to_address").alias("address"), "block_timestamp", "contract_total_wei", "gas", "gas_price"
    )


def gas_series(transfers: DataFrame) -> DataFrame:
    """The gas series: address, UTC time, the contract's total in ether, gas and gas price in ether."""
    return transfers.select(
        "address",
        utc_time("block_timestamp").alias("block_time"),
        wei_to_eth("contract_total_wei").alias("contract_total_eth"),
        "gas",
        wei_to_eth("gas_price").alias("gas_price_eth"),
    )


def gas_rolling_means(transfers: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    """Trailing means over the last n rows of the series, ordered by time then by the averaged values."""
    rows = transfers.select(
        "block_timestamp",
        utc_time("block_timestamp").alias("block_time"),
        F.col("contract_total_wei").cast("decimal(38,0)").alias("contract_total_wei"),
        F.col("gas").cast("decimal(38,0)").alias("gas"),
        F.col("gas_price").cast("decimal(38,0)").alias("gas_price"),
    )
    per_row = F.lit(float(n))
    means = trailing_means(
        rows,
        order_by=["block_timestamp", "contract_total_wei", "gas", "gas_price"],
        sums={
            "contract_total_eth_mean": F.col("contract_total_wei"),
            "gas_mean": F.col("gas"),
            "gas_price_eth_mean": F.col("gas_price"),
        },
        finish={
            "contract_total_eth_mean": lambda s: wei_to_eth(s).cast("double") / per_row,
            "gas_mean": lambda s: s.cast("double") / per_row,
            "gas_price_eth_mean": lambda s: wei_to_eth(s).cast("double") / per_row,
        },
        n=n,
        keep=["block_time"],
    )
    return means.select("row_index", "block_time", "contract_total_eth_mean", "gas_mean", "gas_price_eth_mean")


def monthly_contract_gas(transfers: DataFrame) -> DataFrame:
    """Per top contract and UTC month: transfers, mean gas and mean gas price from exact sums."""
    return (
        transfers.where(F.col("block_timestamp").isNotNull())
        .groupBy("address", utc_month_start("block_timestamp").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            (F.sum(F.col("gas").cast("decimal(38,0)")).cast("double") / F.count("gas")).alias("avg_gas"),
            (F.sum(F.col("gas_price").cast("decimal(38,0)")).cast("double") / F.count("gas_price")).alias(
                "avg_gas_price_wei"
            ),
        )
        .select("address", month_label("_month").alias("month"), "tx_count", "avg_gas", "avg_gas_price_wei")
    )


def standardized_gas(transfers: DataFrame) -> DataFrame:
    """Z-scores of gas and gas price over all series rows."""
    z = zscore_columns(transfers, {"gas_z": "gas", "gas_price_z": "gas_price"})
    return transfers.select(
        "address",
        utc_time("block_timestamp").alias("block_time"),
        z["gas_z"].alias("gas_z"),
        z["gas_price_z"].alias("gas_price_z"),
    )


# ---- jobs -------------------------------------------------------------------

GAS_SERIES_SCHEMA = T.StructType([
    T.StructField("block_time", T.TimestampNTZType()),
    T.StructField("contract_total_eth", T.DecimalType(38, 18)),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price_eth", T.DecimalType(38, 18)),
])


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_contract_transfers(tables.transactions(spark, tables_dir), tables.contracts(spark, tables_dir))


def top_contract_gas_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gas series of the top contracts; also written, by time, as CSV with a header."""
    series = materialize(spark, gas_series(_transfers(spark, tables_dir)), "gas-series")
    write_csv(
        series.select("block_time", "contract_total_eth", "gas", "gas_price_eth").orderBy("block_time"),
        fresh_dir(spark, "gas-series-csv"),
    )
    return series.orderBy("block_time", "address", "gas", "gas_price_eth")


def read_gas_series(spark: SparkSession, path: str) -> DataFrame:
    """The gas series CSV back with its declared schema."""
    return read_csv(spark, path, GAS_SERIES_SCHEMA)


def top_contract_gas_rolling_mean(spark: SparkSession, tables_dir: str, n: int = ROLLING_ROWS) -> DataFrame:
    """Trailing means over the last 50,000 rows of the top-contract gas series."""
    return gas_rolling_means(_transfers(spark, tables_dir), n)


def top_contract_monthly_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top contract and UTC month: transfers, mean gas and mean gas price."""
    return monthly_contract_gas(_transfers(spark, tables_dir))


def standardized_gas_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of gas and gas price over the top-contract gas series."""
    # The statistics and the scored rows both read the series: compute it once.
    return standardized_gas(materialize(spark, _transfers(spark, tables_dir), "gas-transfers"))


# ---- the same results in SQL ------------------------------------------------

_SERIES = """
  SELECT t.to_address AS address, t.block_timestamp, k.total_wei AS contract_total_wei, t.gas, t.gas_price
  FROM transactions t JOIN (
    SELECT to_address AS address, CAST(SUM(value) AS DECIMAL(38,0)) AS total_wei
    FROM transactions WHERE to_address IN (SELECT address FROM contracts)
    GROUP BY to_address ORDER BY total_wei DESC, address LIMIT 10) k
  ON t.to_address = k.address
"""

TOP_CONTRACT_GAS_SERIES_SQL = f"""
SELECT address, {TIME} AS block_time, {eth_sql('contract_total_wei')} AS contract_total_eth, gas,
       {eth_sql('gas_price')} AS gas_price_eth
FROM ({_SERIES}) ORDER BY block_time
"""


def gas_rolling_means_sql(n: int = ROLLING_ROWS) -> str:
    """The trailing gas means stated in SQL, for a window of n rows."""
    return f"""
SELECT row_index, block_time,
       CASE WHEN row_index >= {n} THEN CAST({eth_sql('s_total')} AS DOUBLE) / {n} END AS contract_total_eth_mean,
       CASE WHEN row_index >= {n} THEN CAST(s_gas AS DOUBLE) / {n} END AS gas_mean,
       CASE WHEN row_index >= {n} THEN CAST({eth_sql('s_price')} AS DOUBLE) / {n} END AS gas_price_eth_mean
FROM (
  SELECT row_number() OVER o AS row_index, {TIME} AS block_time,
         SUM(contract_total_wei) OVER (o ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS s_total,
         SUM(CAST(gas AS HUGEINT)) OVER (o ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS s_gas,
         SUM(CAST(gas_price AS HUGEINT)) OVER (o ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS s_price
  FROM ({_SERIES}) WINDOW o AS (ORDER BY block_timestamp, contract_total_wei, gas, gas_price))
"""


TOP_CONTRACT_GAS_ROLLING_MEAN_SQL = gas_rolling_means_sql()

TOP_CONTRACT_MONTHLY_GAS_SQL = f"""
SELECT address, {MONTH} AS month, COUNT(*) AS tx_count,
       CAST(SUM(CAST(gas AS HUGEINT)) AS DOUBLE) / COUNT(gas) AS avg_gas,
       CAST(SUM(CAST(gas_price AS HUGEINT)) AS DOUBLE) / COUNT(gas_price) AS avg_gas_price_wei
FROM ({_SERIES}) WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

STANDARDIZED_GAS_SERIES_SQL = f"""
SELECT address, {TIME} AS block_time,
       CASE WHEN stddev_pop(gas) OVER () = 0 THEN 0.0
            ELSE (gas - avg(gas) OVER ()) / stddev_pop(gas) OVER () END AS gas_z,
       CASE WHEN stddev_pop(gas_price) OVER () = 0 THEN 0.0
            ELSE (gas_price - avg(gas_price) OVER ()) / stddev_pop(gas_price) OVER () END AS gas_price_z
FROM ({_SERIES})
"""
