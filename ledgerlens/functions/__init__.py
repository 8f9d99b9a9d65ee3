"""Column expressions shared by the jobs: UTC time, exact ether, text fields."""
from ledgerlens.functions.time import (
    epoch_seconds,
    month_label,
    utc_day,
    utc_month,
    utc_month_start,
    utc_time,
)
from ledgerlens.functions.wei import wei_to_eth, wei_to_eth_double, zero_wei

__all__ = [
    "epoch_seconds",
    "month_label",
    "utc_day",
    "utc_month",
    "utc_month_start",
    "utc_time",
    "wei_to_eth",
    "wei_to_eth_double",
    "zero_wei",
]
