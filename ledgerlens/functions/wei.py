"""Exact conversion from wei to ether.

Spark divides DECIMAL(38,0) by 10^18 to only six places, so the amount is
split instead: ``r = v % 10^18`` is the fraction in wei (with the sign of
``v``) and ``q = (v - r) / 10^18`` the whole ether, an exact integer
quotient truncated toward zero, so it fits 19 digits for any ``|v| < 10^37``.
Then ``q + r * 1e-18`` is an exact DECIMAL(38,18) for either sign.  Sum in
wei first and convert last, so sums stay exact too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETHER = 10**18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_wei() -> Column:
    """A zero amount of wei, typed like summed amounts."""
    return F.lit(0).cast("decimal(38,0)")


def wei_to_eth(wei: Column | str) -> Column:
    """Exact ether, DECIMAL(38,18), of an integer amount of wei."""
    v = _col(wei).cast("decimal(38,0)")
    scale = F.lit(WEI_PER_ETHER).cast("decimal(19,0)")
    fraction_wei = v % scale
    whole_eth = ((v - fraction_wei) / scale).cast("decimal(19,0)")
    fraction_eth = fraction_wei.cast("decimal(18,0)") * F.lit(Decimal("1e-18")).cast("decimal(18,18)")
    return (whole_eth + fraction_eth).cast("decimal(38,18)")


def wei_to_eth_double(wei: Column | str) -> Column:
    """Ether as a double: the exact quotient, rounded once to the nearest double."""
    return wei_to_eth(wei).cast("double")
