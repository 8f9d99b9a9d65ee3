"""Results written as text or as a day-partitioned table, and read back by later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import utc_day
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.activity import monthly_counts
from ledgerlens.plans.fork import (
    FORK_EVENT,
    FORK_WEEKS,
    ForkBounds,
    fork_window,
    read_value_series,
    window_transfers,
    write_value_series,
)
from ledgerlens.plans.rankings import recipient_totals
from ledgerlens.plans.sqltext import TIME, eth_sql
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.session import fresh_dir, save_as, saved_path
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_keyed_tsv, route_mixed_line, write_keyed_tsv

TOP_K = 10
PARTITION_TASK_ROWS = 2_000_000


def totals_round_trip(spark: SparkSession, totals: DataFrame, path: str) -> DataFrame:
    """Write (address, total_wei) as quoted-key TSV at ``path`` and read it back exactly."""
    write_keyed_tsv(totals, "address", "total_wei", path)
    return read_keyed_tsv(spark, path, "address", "total_wei", T.DecimalType(38, 0))


def top_contracts_from_lines(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The join stage of the contract ranking over one mixed text input.

    Lines of two tab-separated fields are totals, lines of five
    comma-separated fields are contract listings, anything else is dropped.
    Totals whose address is a listed contract are ranked.
    """
    kind, address, total = route_mixed_line(F.col("value"))
    routed = lines.select(kind.alias("kind"), address.alias("address"), total.alias("total_wei"))
    totals = routed.where((F.col("kind") == "total") & F.col("total_wei").isNotNull()).select("address", "total_wei")
    listed = routed.where(F.col("kind") == "contract").select("address")
    return top_k(totals.join(listed, "address", "left_semi"), "total_wei", k, ["address"])


def monthly_counts_round_trip(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write monthly counts as quoted-month TSV and read them back as a dated series."""
    write_keyed_tsv(counts.orderBy("month").coalesce(1), "month", "tx_count", path)
    back = read_keyed_tsv(spark, path, "month", "tx_count", T.LongType())
    return back.select(F.to_date("month", "yyyy-MM").alias("month_start"), "tx_count").orderBy("month_start")


def write_day_partitioned(transactions: DataFrame, path: str, task_rows: int = PARTITION_TASK_ROWS) -> None:
    """Rewrite transfers as Parquet partitioned by UTC day in a new folder.

    Rows are range-partitioned on (day, time, sender) before the write: each
    task writes a contiguous run of days, so a day gets few files, and a busy
    day is split across tasks by time instead of landing in one task.
    """
    with_day = transactions.withColumn("day", utc_day("block_timestamp"))
    spark = transactions.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        with_day.repartitionByRange(n, "day", "block_timestamp", "from_address")
        .write
        .option("maxRecordsPerFile", task_rows)
        .partitionBy("day")
        .parquet(path)
    )


def read_day_partitioned(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """The day-partitioned table; a day range prunes partitions before any file is opened."""
    schema = T.StructType(TRANSACTIONS.fields + [T.StructField("day", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if first_day is not None:
        df = df.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col("day") <= F.lit(last_day).cast("date"))
    return df


# ---- jobs -------------------------------------------------------------------

def recipient_totals_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient totals written as quoted-key TSV and read back, every digit kept."""
    totals = recipient_totals(tables.transactions(spark, tables_dir))
    return totals_round_trip(spark, totals, fresh_dir(spark, "totals-tsv"))


def time_series_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fork-window series written as CSV with a header, then read back with a declared schema."""
    rows = window_transfers(fork_window(tables.transactions(spark, tables_dir)))
    path = fresh_dir(spark, "fork-series")
    write_value_series(rows, path)
    return read_value_series(spark, path)


def monthly_series_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transfer counts written as quoted-month TSV and read back as a dated series."""
    counts = monthly_counts(tables.transactions(spark, tables_dir))
    return monthly_counts_round_trip(spark, counts, fresh_dir(spark, "monthly-series"))


def transactions_day_partitioned_rewrite(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Transfers rewritten as a table partitioned by UTC day, read back from that table.

    With ``output``, the table is saved under that name, in place of what a run before has saved.
    """
    output = output or fresh_dir(spark, "transactions-by-day")
    save_as(tables.transactions(spark, tables_dir), output, write_day_partitioned)
    return read_day_partitioned(spark, saved_path(spark, output))


def fork_window_day_partitioned(spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """The fork-window transfers, in time order, from the day-partitioned copy of the transfers: only the window's days are read."""
    by_day = transactions_day_partitioned_rewrite(spark, tables_dir)
    return window_transfers(fork_window(by_day, event, weeks)).orderBy("block_time")


# ---- the same results in SQL ------------------------------------------------

_B = ForkBounds.of()

RECIPIENT_TOTALS_TEXT_ROUNDTRIP_SQL = """
SELECT to_address AS address, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei
FROM transactions GROUP BY to_address
"""

TIME_SERIES_TEXT_ROUNDTRIP_SQL = f"""
SELECT {TIME} AS block_time, {eth_sql('value')} AS value_eth
FROM transactions
WHERE block_timestamp > {_B.low} AND block_timestamp < {_B.high} AND block_timestamp <> {_B.event} AND value > 0
"""

MONTHLY_SERIES_TEXT_ROUNDTRIP_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(block_timestamp * 1000000)) AS DATE) AS month_start,
       COUNT(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRANSACTIONS_DAY_PARTITIONED_REWRITE_SQL = """
SELECT *, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day FROM transactions
"""
