"""Dollar gains around a protocol fork, from when addresses received and sent ether.

Prices hold for a UTC day; a day without one takes the latest earlier day's.  Amounts
stay whole wei and prices whole millionths of a dollar until the last rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_day
from ledgerlens.functions.usd import millionths, sum_usd
from ledgerlens.operators.asof import as_of_day
from ledgerlens.plans.fork import FORK_EVENT, FORK_WEEKS, ForkBounds, fork_window
from ledgerlens.sources.tables import daily_prices, transactions


def closing_prices(prices: DataFrame) -> DataFrame:
    """``day`` and ``value``: the closing price of each day, the highest if it has several."""
    return prices.filter("price_day IS NOT NULL").groupBy(F.col("price_day").alias("day")).agg(F.max("close_usd").alias("value")).filter("value IS NOT NULL")


def _legs(window: DataFrame) -> DataFrame:
    """Wei ``bought`` and ``sold`` per address and second, at most one row for each however busy the address."""
    zero, value = F.lit(0).cast("decimal(38,0)"), F.col("value")
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), value.alias("bought"), zero.alias("sold")),
        F.struct(F.col("from_address").alias("address"), zero.alias("bought"), value.alias("sold")),
    )
    legs = window.select("block_timestamp", F.explode(sides).alias("leg")).select("block_timestamp", "leg.*").filter("address IS NOT NULL")
    total = [F.sum(c).cast("decimal(38,0)").alias(c) for c in ("bought", "sold")]
    return legs.groupBy("address", "block_timestamp").agg(*total)


def trading_gains(transfers: DataFrame, prices: DataFrame, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """Worth of all that each address received and sent in the fork window, and its gain at the window's last price.

    Columns: address, bought_usd, sold_usd, gain_usd.  Transfers before the first
    price are worth nothing.
    """
    closing = closing_prices(prices)
    last_day = dt.datetime.fromtimestamp(ForkBounds.of(event, weeks).high - 1, dt.timezone.utc).date()
    final = closing.filter(F.col("day") <= F.lit(last_day)).agg(F.max_by("value", "day")).first()[0]
    day = utc_day("block_timestamp").alias("day")
    daily = _legs(fork_window(transfers, event, weeks)).groupBy("address", day).agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))
    priced = as_of_day(daily, F.col("day"), closing, "price").withColumn("price", millionths(F.coalesce("price", F.lit(0.0))))
    over = F.col("price") - millionths(F.lit(final or 0.0))
    return priced.groupBy("address").agg(
        sum_usd(F.col("bought"), F.col("price")).alias("bought_usd"),
        sum_usd(F.col("sold"), F.col("price")).alias("sold_usd"),
        sum_usd(F.col("sold") - F.col("bought"), over).alias("gain_usd"),
    )


def realized_gains(transfers: DataFrame, prices: DataFrame, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """What each address gained on ether that it bought and sold again in the fork window, first in, first out.

    Sales use up purchases in order, so all that was ever sold of them is the first
    ``matched_wei`` bought; running totals tell how much of each purchase that
    covers, and no sale has to be paired with its purchases.  A sale beyond what
    was bought so far draws on earlier holdings and is unmatched.  Columns:
    address, matched_wei, unmatched_wei, held_wei, gain_usd.
    """
    trades = _legs(fork_window(transfers, event, weeks).filter("NOT from_address <=> to_address"))
    in_order = Window.partitionBy("address").orderBy("block_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("address")
    trades = trades.withColumns({"all_bought": F.sum("bought").over(in_order), "all_sold": F.sum("sold").over(in_order)})
    short = F.least(F.min(F.col("all_bought") - F.col("all_sold")).over(in_order), F.lit(0))
    trades = trades.withColumn("matched", (F.col("all_sold") + short).cast("decimal(38,0)"))
    earlier = F.lag("matched", 1, 0).over(Window.partitionBy("address").orderBy("block_timestamp"))
    trades = trades.withColumns({"sold_now": F.col("matched") - earlier, "matched_wei": F.max("matched").over(everything)})
    used = F.greatest(F.least("all_bought", "matched_wei") - (F.col("all_bought") - F.col("bought")), F.lit(0))
    daily = trades.groupBy("address", utc_day("block_timestamp").alias("day")).agg(
        F.sum(F.col("sold_now") - used).alias("net"), F.max("matched_wei").alias("matched_wei"), F.sum("bought").alias("bought"), F.sum("sold").alias("sold")
    )
    priced = as_of_day(daily, F.col("day"), closing_prices(prices), "price")
    matched = F.max("matched_wei")
    return priced.groupBy("address").agg(
        matched.cast("decimal(38,0)").alias("matched_wei"),
        (F.sum("sold") - matched).cast("decimal(38,0)").alias("unmatched_wei"),
        (F.sum("bought") - matched).cast("decimal(38,0)").alias("held_wei"),
        sum_usd(F.col("net"), millionths(F.col("price"))).alias("gain_usd"),
    )


def fork_trading_gain_usd(spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """Who took most advantage of the fork: dollar gain of each address, largest first."""
    gains = trading_gains(transactions(spark, tables_dir), daily_prices(spark, tables_dir), event, weeks)
    return gains.orderBy(F.desc("gain_usd"), "address")


def fork_realized_gain_usd(spark: SparkSession, tables_dir: str, event: str = FORK_EVENT, weeks: int = FORK_WEEKS) -> DataFrame:
    """Who profited from trading around the fork: gains on ether bought and sold again."""
    return realized_gains(transactions(spark, tables_dir), daily_prices(spark, tables_dir), event, weeks)
