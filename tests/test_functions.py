"""Column expressions: exact ether, UTC calendar values, integer fields."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import epoch_seconds, utc_day, utc_month, utc_time, wei_to_eth


def test_wei_to_eth_is_exact_for_either_sign(spark):
    df = spark.createDataFrame(
        [(Decimal(1),), (Decimal(-1500000000000000001),), (Decimal(10**18 - 1),), (Decimal(10**37 - 1),), (None,)],
        "v decimal(38,0)",
    )
    got = [r[0] for r in df.select(wei_to_eth("v")).collect()]
    assert got == [
        Decimal("0.000000000000000001"),
        Decimal("-1.500000000000000001"),
        Decimal("0.999999999999999999"),
        Decimal("9999999999999999999.999999999999999999"),
        None,
    ]
    assert dict(df.select(wei_to_eth("v").alias("e")).dtypes)["e"] == "decimal(38,18)"


def test_calendar_values_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.range(1).select(
            utc_month(F.lit(1559345400)).alias("m"),
            utc_day(F.lit(1559345400)).cast("string").alias("d"),
            utc_time(F.lit(1559345400)).cast("string").alias("t"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert (row.m, row.d, row.t) == ("2019-05", "2019-05-31", "2019-05-31 23:30:00")


def test_epoch_seconds_of_a_utc_day():
    assert epoch_seconds("2019-02-28") == 1551312000
