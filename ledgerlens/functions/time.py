"""Epoch seconds to UTC calendar values, whatever the session time zone.

Ledger times are whole epoch seconds.  Days and months are computed with
integer arithmetic on the raw column, so the result never depends on
``spark.sql.session.timeZone`` and a range filter on the raw column still
reaches the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(epoch: Column | str) -> Column:
    """UTC wall-clock time of epoch seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999, as for times given in microseconds."""
    days = F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(-719162, 2932896), days).cast("int"))


def utc_month_start(epoch: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_day(epoch), "MM")


def month_label(day: Column | str) -> Column:
    """A date as its 'yyyy-MM' month label."""
    return F.date_format(_col(day), "yyyy-MM")


def utc_month(epoch: Column | str) -> Column:
    """UTC calendar month of epoch seconds as 'yyyy-MM'."""
    return month_label(utc_month_start(epoch))


def epoch_seconds(day: str | dt.date | dt.datetime) -> int:
    """Epoch seconds of a UTC date or date-time, computed once on the driver."""
    if isinstance(day, str):
        day = dt.datetime.fromisoformat(day)
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    if day.tzinfo is not None:
        day = day.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(day.timetuple())
