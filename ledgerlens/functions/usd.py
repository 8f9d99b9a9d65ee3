"""Exact dollar amounts of wei.

An amount in wei times a price has more digits than a DECIMAL holds once many are
added up.  So wei are split at 10^18 first: the sums of both parts times the price in
millionths of a dollar fit, and they are put together and rounded only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = 10**18
PRICE_PLACES = 6


def _whole(amount: Column, unit: int) -> Column:
    """``amount`` / ``unit`` without its fraction, for amounts of up to 38 digits."""
    amount, by = amount.cast("decimal(38,0)"), F.lit(unit).cast("decimal(20,0)")
    return ((amount - amount % by) / by).cast("decimal(38,0)")


def millionths(price: Column) -> Column:
    """A price in dollars, rounded to six places, as a whole number of millionths."""
    return (price.cast("decimal(18,6)") * 10**PRICE_PLACES).cast("decimal(18,0)")


def sum_usd(wei: Column, price: Column) -> Column:
    """Aggregate: the sum of ``wei`` (any sign) times ``price`` in millionths, in dollars, rounded to cents once.

    Halves round away from zero; NULL amounts and prices count as 0.
    """
    wei, price = F.coalesce(wei, F.lit(0)).cast("decimal(38,0)"), F.coalesce(price, F.lit(0)).cast("decimal(18,0)")
    high = F.coalesce(F.sum(_whole(wei, SPLIT).cast("decimal(19,0)") * price), F.lit(0)).cast("decimal(38,0)")
    low = F.coalesce(F.sum((wei % F.lit(SPLIT).cast("decimal(20,0)")).cast("decimal(19,0)") * price), F.lit(0)).cast("decimal(38,0)")
    # The total is high * 10^18 + low, in units of 10^-24 dollars; give both parts its sign.
    high = (high + _whole(low, SPLIT)).cast("decimal(38,0)")
    low = (low % F.lit(SPLIT).cast("decimal(20,0)")).cast("decimal(38,0)")
    high = (high + F.when((high > 0) & (low < 0), -1).when((high < 0) & (low > 0), 1).otherwise(0)).cast("decimal(38,0)")
    # 10^22 units are a cent, so ten thousand of ``high``; what is left in ``low`` cannot reach half a cent by itself.
    cents = _whole(high + F.when(high < 0, -5000).otherwise(5000), 10_000)
    return (cents * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")
