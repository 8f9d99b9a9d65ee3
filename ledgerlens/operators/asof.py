"""As-of lookup in a daily series: the value of a day, or of the latest earlier day that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small


def as_of_day(rows: DataFrame, day: Column, series: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name``: the value that held on ``day``.

    ``series`` has one row per ``day`` (DATE) and its ``value``; days may be missing.
    Each value is spread over the days up to the next one, so an equality join
    replaces a range join, and days after the last take its value.  Rows before
    the first day get NULL, and none is lost.  The global window and the table
    joined hold a row per calendar day, not per row.
    """
    until = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    spread = series.withColumn("until", F.coalesce(until, F.col("day"))).select("value", F.explode(F.sequence("day", "until")).alias("_day"))
    last = series.agg(F.max("day")).first()[0]
    key = F.least(day, F.lit(last).cast("date")) if last else day
    found = rows.withColumn("_on", key).join(broadcast_if_small(spread.withColumnRenamed("value", name)), F.col("_on") == F.col("_day"), "left")
    return found.drop("_on", "_day")
