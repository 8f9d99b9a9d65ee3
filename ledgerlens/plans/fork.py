"""Who moved value around a protocol fork.

The fork window holds transfers of positive value strictly inside ``weeks``
weeks before the event (phase 'before') or strictly inside the same span
after it ('after'); rows exactly at the event or at a bound are out.  The
bounds are epoch-second literals computed once, so the range filter reaches
the Parquet scan and row groups outside the window are skipped.  One filter
with a phase column replaces a union of two scans.  Ether amounts are exact
DECIMAL(38,18): sums are taken in wei and converted last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import epoch_seconds, utc_day, utc_time, wei_to_eth, zero_wei
from ledgerlens.operators.flows import net_flow
from ledgerlens.operators.ranking import rows_at_maximum, top_k
from ledgerlens.operators.rolling import trailing_means
from ledgerlens.plans.common import materialize
from ledgerlens.plans.sqltext import DAY, TIME, eth_sql
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_csv, write_csv

FORK_EVENT = "2019-02-28"
FORK_WEEKS = 2
TOP_K = 10
ROLLING_ROWS = 50_000


@dataclass(frozen=True)
class ForkBounds:
    event: int
    low: int
    high: int

    @classmethod
    def of(cls, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> "ForkBounds":
        if weeks <= 0:
            raise ValueError("weeks must be positive")
        e = epoch_seconds(event)
        span = weeks * 7 * 86400
        return cls(e, e - span, e + span)


def fork_window(transactions: DataFrame, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """Positive-value transfers of the fork window, with their phase.

    On a table partitioned by UTC ``day`` (see ``transactions_day_partitioned_rewrite``)
    the matching day range is added too, so only the window's partitions are read.
    """
    b = ForkBounds.of(event, weeks)
    t = F.col("block_timestamp")
    cond = (t > F.lit(b.low)) & (t < F.lit(b.high)) & (t != F.lit(b.event)) & (F.col("value") > 0)
    if "day" in transactions.columns:
        first, last = (dt.datetime.fromtimestamp(x, dt.timezone.utc).date() for x in (b.low, b.high))
        cond = cond & (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))
    return transactions.where(cond).withColumn(
        "phase", F.when(t < F.lit(b.event), F.lit("before")).otherwise(F.lit("after"))
    )


def window_transfers(window: DataFrame) -> DataFrame:
    """Window rows as exported: ether amounts exact, UTC time, phase."""
    return window.select(
        "block_number",
        "from_address",
        "to_address",
        wei_to_eth("value").alias("value_eth"),
        "gas",
        "gas_price",
        utc_time("block_timestamp").alias("block_time"),
        "phase",
    )


def window_count(window: DataFrame) -> DataFrame:
    """One row: the number of window rows, 0 for an empty window."""
    return window.agg(F.count(F.lit(1)).alias("tx_count"))


def largest_transfers(window: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest single window transfers, by day, sender and recipient."""
    rows = window.select(
        utc_day("block_timestamp").alias("day"), "from_address", "to_address", F.col("value").alias("_wei")
    )
    ranked = top_k(rows, "_wei", k, ["day", "from_address", "to_address"])
    return ranked.select("day", "from_address", "to_address", wei_to_eth("_wei").alias("value_eth"))


def largest_groups(window: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """The k groups of ``keys`` (``day`` means the UTC date) with the most ether."""
    cols = [utc_day("block_timestamp").alias("day") if key == "day" else F.col(key) for key in keys]
    sums = window.groupBy(*cols).agg(F.sum("value").cast("decimal(38,0)").alias("_wei"))
    ranked = top_k(sums, "_wei", k, keys)
    return ranked.select(*keys, wei_to_eth("_wei").alias("total_eth"))


# The five rankings of the fork window, by the columns each one groups on.
RANKINGS = {
    "daily_pairs": ("day", "from_address", "to_address"),
    "daily_senders": ("day", "from_address"),
    "senders": ("from_address",),
    "daily_recipients": ("day", "to_address"),
    "recipients": ("to_address",),
}


def all_rankings(window: DataFrame, k: int = TOP_K) -> DataFrame:
    """The five top-k rankings of the window from one scan and one aggregation.

    Grouping sets sum every ranking's groups in a single pass; ``grouping_id``
    tells the sets apart (a NULL recipient stays a key, not a rolled-up
    column), and a per-set ``row_number`` keeps k rows each, which Spark
    prefilters in every task before the shuffle.
    """
    keys = ["day", "from_address", "to_address"]
    rows = window.select(utc_day("block_timestamp").alias("day"), "from_address", "to_address", "value")
    sets = [list(cols) for cols in RANKINGS.values()]
    sums = rows.groupingSets(sets, *keys).agg(
        F.sum("value").cast("decimal(38,0)").alias("_wei"), F.grouping_id().alias("_gid")
    )
    names = F.lit(None).cast("string")
    for name, cols in RANKINGS.items():
        gid = sum(1 << (2 - i) for i, key in enumerate(keys) if key not in cols)
        names = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(names)
    ranked = sums.withColumn("ranking", names)
    w = Window.partitionBy("ranking").orderBy(
        F.col("_wei").desc(), *[F.col(c).asc_nulls_last() for c in keys]
    )
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("ranking", "rank", *keys, wei_to_eth("_wei").alias("total_eth"))
    )


def window_net_flow(window: DataFrame) -> DataFrame:
    """Ether received, sent and net per address over the window."""
    return net_flow(window).select(
        "address",
        wei_to_eth("received").alias("received_eth"),
        wei_to_eth("sent").alias("sent_eth"),
        wei_to_eth("net").alias("net_eth"),
    )


def window_peaks(window: DataFrame) -> DataFrame:
    """Every window row carrying the window's largest value."""
    return rows_at_maximum(window, "value").select(
        utc_time("block_timestamp").alias("block_time"), wei_to_eth("value").alias("value_eth")
    )


def rolling_value_mean(window: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    """Trailing mean of ether over the last n window transfers, ordered by time then value."""
    rows = window.select("block_timestamp", "value", utc_time("block_timestamp").alias("block_time"))
    means = trailing_means(
        rows,
        order_by=["block_timestamp", "value"],
        sums={"value_eth_mean": F.col("value")},
        finish={"value_eth_mean": lambda s: wei_to_eth(s).cast("double") / F.lit(float(n))},
        n=n,
        keep=["block_time"],
    )
    return means.select("row_index", "block_time", "value_eth_mean")


def daily_volume(window: DataFrame) -> DataFrame:
    """Per UTC day of the window: its phase, transfers and exact ether."""
    return (
        window.groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.min("phase").alias("phase"),
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("value").cast("decimal(38,0)").alias("_wei"),
        )
        .orderBy("day")
        .select("day", "phase", "tx_count", wei_to_eth("_wei").alias("total_eth"))
    )


def phase_summary(window: DataFrame) -> DataFrame:
    """Per phase: transfers, exact ether, distinct senders and distinct recipients."""
    return window.groupBy("phase").agg(
        F.count(F.lit(1)).alias("tx_count"),
        wei_to_eth(F.sum("value")).alias("total_eth"),
        F.count_distinct("from_address").alias("sender_count"),
        F.count_distinct("to_address").alias("recipient_count"),
    )


def sender_phase_change(window: DataFrame) -> DataFrame:
    """Per sender: ether sent before and after the event, and the change."""
    before = F.sum(F.when(F.col("phase") == "before", F.col("value")).otherwise(zero_wei()))
    after = F.sum(F.when(F.col("phase") == "after", F.col("value")).otherwise(zero_wei()))
    sums = window.groupBy(F.col("from_address").alias("address")).agg(
        before.cast("decimal(38,0)").alias("_b"), after.cast("decimal(38,0)").alias("_a")
    )
    return sums.select(
        "address",
        wei_to_eth("_b").alias("sent_before_eth"),
        wei_to_eth("_a").alias("sent_after_eth"),
        wei_to_eth(F.col("_a") - F.col("_b")).alias("change_eth"),
    )


# ---- jobs -------------------------------------------------------------------

SERIES_SCHEMA = T.StructType([
    T.StructField("block_time", T.TimestampNTZType()),
    T.StructField("value_eth", T.DecimalType(38, 18)),
])


def _window(spark: SparkSession, tables_dir: str, event: str, weeks: int) -> DataFrame:
    return fork_window(tables.transactions(spark, tables_dir), event, weeks)


def write_value_series(rows: DataFrame, path: str) -> None:
    """The (block_time, value_eth) series, sorted by time, as CSV with a header."""
    write_csv(rows.select("block_time", "value_eth").orderBy("block_time", "value_eth"), path)


def read_value_series(spark: SparkSession, path: str) -> DataFrame:
    """The (block_time, value_eth) series CSV back with its declared schema."""
    return read_csv(spark, path, SERIES_SCHEMA)


def fork_window_transfers(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Fork-window transfers in ether; the time series is also written as CSV."""
    rows = materialize(spark, window_transfers(_window(spark, tables_dir, event, weeks)), "fork-window")
    write_value_series(rows, fresh_dir(spark, "fork-series"))
    return rows.orderBy("block_time", "block_number")


def fork_window_count(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Number of positive-value transfers in the fork window."""
    return window_count(_window(spark, tables_dir, event, weeks))


def fork_top_transfers(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten largest single transfers of the fork window."""
    return largest_transfers(_window(spark, tables_dir, event, weeks))


def fork_top_daily_pairs(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten (day, sender, recipient) groups that moved the most ether in the fork window."""
    return largest_groups(_window(spark, tables_dir, event, weeks), ["day", "from_address", "to_address"])


def fork_top_daily_senders(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten (day, sender) groups that sent the most ether in the fork window."""
    return largest_groups(_window(spark, tables_dir, event, weeks), ["day", "from_address"])


def fork_top_senders(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten senders of the most ether across the fork window."""
    return largest_groups(_window(spark, tables_dir, event, weeks), ["from_address"])


def fork_top_daily_recipients(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten (day, recipient) groups that received the most ether in the fork window."""
    return largest_groups(_window(spark, tables_dir, event, weeks), ["day", "to_address"])


def fork_top_recipients(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """The ten recipients of the most ether across the fork window."""
    return largest_groups(_window(spark, tables_dir, event, weeks), ["to_address"])


def fork_rankings_single_scan(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """All five fork-window rankings from one scan of the transfers."""
    return all_rankings(_window(spark, tables_dir, event, weeks))


def fork_net_flow(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Ether received, sent and net per address over the fork window."""
    return window_net_flow(_window(spark, tables_dir, event, weeks))


def fork_peak_transfers(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Every fork-window transfer carrying the window's largest value, copies kept."""
    return window_peaks(_window(spark, tables_dir, event, weeks))


def fork_rolling_value_mean(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS, n: int = ROLLING_ROWS
) -> DataFrame:
    """Trailing mean of ether over the last 50,000 fork-window transfers, ordered by time then value."""
    return rolling_value_mean(_window(spark, tables_dir, event, weeks), n)


def fork_daily_volume(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Per UTC day of the fork window: its phase, transfers and exact ether moved."""
    return daily_volume(_window(spark, tables_dir, event, weeks))


def fork_phase_summary(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Transfers, ether, distinct senders and distinct recipients before and after the fork."""
    return phase_summary(_window(spark, tables_dir, event, weeks))


def fork_sender_phase_change(
    spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS
) -> DataFrame:
    """Per sender: ether sent before and after the fork, and the change."""
    return sender_phase_change(_window(spark, tables_dir, event, weeks))


# ---- the same results in SQL ------------------------------------------------

_B = ForkBounds.of()
_WINDOW = f"""
  SELECT *, CASE WHEN block_timestamp < {_B.event} THEN 'before' ELSE 'after' END AS phase
  FROM transactions
  WHERE block_timestamp > {_B.low} AND block_timestamp < {_B.high}
    AND block_timestamp <> {_B.event} AND value > 0
"""

FORK_WINDOW_TRANSFERS_SQL = f"""
SELECT block_number, from_address, to_address, {eth_sql('value')} AS value_eth, gas, gas_price,
       {TIME} AS block_time, phase
FROM ({_WINDOW}) ORDER BY block_time
"""

FORK_WINDOW_COUNT_SQL = f"SELECT COUNT(*) AS tx_count FROM ({_WINDOW})"

FORK_TOP_TRANSFERS_SQL = f"""
SELECT {DAY} AS day, from_address, to_address, {eth_sql('value')} AS value_eth
FROM ({_WINDOW})
ORDER BY value DESC, day ASC NULLS LAST, from_address ASC NULLS LAST, to_address ASC NULLS LAST LIMIT 10
"""


def _top_groups_sql(keys: list[str]) -> str:
    cols = ", ".join(f"{DAY} AS day" if k == "day" else k for k in keys)
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    return f"""
SELECT {", ".join(keys)}, {eth_sql('wei')} AS total_eth FROM (
  SELECT {cols}, SUM(value) AS wei FROM ({_WINDOW}) GROUP BY ALL)
ORDER BY wei DESC, {order} LIMIT 10
"""


FORK_TOP_DAILY_PAIRS_SQL = _top_groups_sql(["day", "from_address", "to_address"])
FORK_TOP_DAILY_SENDERS_SQL = _top_groups_sql(["day", "from_address"])
FORK_TOP_SENDERS_SQL = _top_groups_sql(["from_address"])
FORK_TOP_DAILY_RECIPIENTS_SQL = _top_groups_sql(["day", "to_address"])
FORK_TOP_RECIPIENTS_SQL = _top_groups_sql(["to_address"])

FORK_NET_FLOW_SQL = f"""
WITH w AS ({_WINDOW}),
legs AS (
  SELECT to_address AS address, value AS received, 0 AS sent FROM w
  UNION ALL
  SELECT from_address, 0, value FROM w)
SELECT address, {eth_sql('SUM(received)')} AS received_eth, {eth_sql('SUM(sent)')} AS sent_eth,
       {eth_sql('SUM(received) - SUM(sent)')} AS net_eth
FROM legs GROUP BY address
"""

FORK_PEAK_TRANSFERS_SQL = f"""
WITH w AS ({_WINDOW})
SELECT {TIME} AS block_time, {eth_sql('value')} AS value_eth
FROM w WHERE value = (SELECT MAX(value) FROM w)
"""


def rolling_value_mean_sql(n: int = ROLLING_ROWS) -> str:
    """The trailing value mean stated in SQL, for a window of n rows."""
    return f"""
SELECT row_index, block_time,
       CASE WHEN row_index >= {n} THEN CAST({eth_sql('wsum')} AS DOUBLE) / {n} END AS value_eth_mean
FROM (
  SELECT row_number() OVER o AS row_index, {TIME} AS block_time,
         SUM(value) OVER (o ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS wsum
  FROM ({_WINDOW}) WINDOW o AS (ORDER BY block_timestamp, value))
"""


FORK_ROLLING_VALUE_MEAN_SQL = rolling_value_mean_sql()

FORK_DAILY_VOLUME_SQL = f"""
SELECT {DAY} AS day, MIN(phase) AS phase, COUNT(*) AS tx_count, {eth_sql('SUM(value)')} AS total_eth
FROM ({_WINDOW}) GROUP BY 1 ORDER BY 1
"""

FORK_PHASE_SUMMARY_SQL = f"""
SELECT phase, COUNT(*) AS tx_count, {eth_sql('SUM(value)')} AS total_eth,
       COUNT(DISTINCT from_address) AS sender_count, COUNT(DISTINCT to_address) AS recipient_count
FROM ({_WINDOW}) GROUP BY phase
"""

FORK_SENDER_PHASE_CHANGE_SQL = f"""
SELECT address, {eth_sql('b')} AS sent_before_eth, {eth_sql('a')} AS sent_after_eth,
       {eth_sql('a - b')} AS change_eth
FROM (SELECT from_address AS address,
             SUM(CASE WHEN phase = 'before' THEN value ELSE 0 END) AS b,
             SUM(CASE WHEN phase = 'after' THEN value ELSE 0 END) AS a
      FROM ({_WINDOW}) GROUP BY from_address)
"""

STREAMING_FORK_WINDOW_CAPTURE_SQL = f"""
SELECT block_number, from_address, to_address, {eth_sql('value')} AS value_eth, {TIME} AS block_time, phase
FROM ({_WINDOW})
"""


def _ranking_sql(name: str, cols: tuple[str, ...]) -> str:
    select = ", ".join(
        (f"{DAY} AS day" if c == "day" else c) if c in cols else f"CAST(NULL AS {'DATE' if c == 'day' else 'VARCHAR'}) AS {c}"
        for c in ("day", "from_address", "to_address")
    )
    group = ", ".join(str(i + 1) for i, c in enumerate(("day", "from_address", "to_address")) if c in cols)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ("day", "from_address", "to_address"))
    return f"""
  SELECT '{name}' AS ranking, row_number() OVER (ORDER BY wei DESC, {order}) AS rank, day, from_address, to_address,
         {eth_sql('wei')} AS total_eth
  FROM (SELECT {select}, SUM(value) AS wei FROM ({_WINDOW}) GROUP BY {group})
  QUALIFY rank <= 10"""


FORK_RANKINGS_SINGLE_SCAN_SQL = " UNION ALL ".join(_ranking_sql(n, c) for n, c in RANKINGS.items())
