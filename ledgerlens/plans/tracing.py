"""Follow up on reported scams: who paid, where the money went on to, and which reports belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_day, utc_time
from ledgerlens.functions.wei import wei_to_eth_double, zero_wei
from ledgerlens.operators.asof import as_of_day
from ledgerlens.operators.groups import linked_groups
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.plans.gains import closing_prices
from ledgerlens.session import save_as, saved_path, write_and_read
from ledgerlens.sources.tables import daily_prices, scam_registry, transactions

PASS_ON_SECONDS = 24 * 3600


def _addresses(registry: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(registry.select(F.col("address").alias(name)).distinct())


def victim_losses(transfers: DataFrame, registry: DataFrame, prices: DataFrame) -> DataFrame:
    """What each address lost to scam addresses, in wei and in dollars of the day it paid.

    Payments are added up per payer, scam address and day before they are priced,
    so a busy payer costs a row per day.  Payments between scam addresses are not
    losses; those before the first price count in wei only.  Columns: address,
    lost_wei, lost_usd, scam_count, first_paid, last_paid.
    """
    paid = transfers.filter("value > 0 AND from_address IS NOT NULL").join(_addresses(registry, "to_address"), "to_address", "left_semi")
    paid = paid.join(_addresses(registry, "from_address"), "from_address", "left_anti")
    daily = paid.groupBy("from_address", "to_address", utc_day("block_timestamp").alias("day")).agg(
        F.sum("value").alias("wei"), F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last")
    )
    priced = as_of_day(daily, F.col("day"), closing_prices(prices), "price")
    per_scam = priced.groupBy("from_address", "to_address").agg(
        F.sum("wei").alias("wei"), F.sum(wei_to_eth_double("wei") * F.col("price")).alias("usd"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return per_scam.groupBy(F.col("from_address").alias("address")).agg(
        F.sum("wei").cast("decimal(38,0)").alias("lost_wei"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("lost_usd"),
        F.count("*").alias("scam_count"),
        utc_time(F.min("first")).alias("first_paid"),
        utc_time(F.max("last")).alias("last_paid"),
    )


def passed_on(transfers: DataFrame, registry: DataFrame, within: int = PASS_ON_SECONDS) -> DataFrame:
    """Transfers that leave an address at most ``within`` seconds after scam proceeds arrived there.

    Time is cut into buckets as long as the limit.  What arrived within the limit
    is then the part of this bucket up to the transfer and the part of the bucket
    before from the limit on: two running sums, over one bucket each, so a busy
    address is spread over as many tasks as it has buckets.  Columns: block_number,
    from_address, to_address, value_wei, block_timestamp, proceeds_wei (all that
    arrived in that time) and seconds_since (the latest of it).
    """
    if within <= 0:
        raise ValueError("the limit must be positive")
    spark = transfers.sparkSession
    moved = transfers.filter("value > 0 AND NOT from_address <=> to_address")
    scams = _addresses(registry, "scam")
    sent = moved.join(scams, F.col("from_address") == F.col("scam"), "left_semi")
    received = moved.join(scams, F.col("to_address") == F.col("scam"), "left_semi").join(scams, F.col("from_address") == F.col("scam"), "left_anti")
    arrived = sent.unionByName(received).filter("to_address IS NOT NULL").groupBy(F.col("to_address").alias("address"), "block_timestamp")
    arrived = write_and_read(spark, arrived.agg(F.sum("value").cast("decimal(38,0)").alias("wei")), "scam-proceeds")

    time, limit = F.col("block_timestamp"), F.lit(within)
    bucket = F.floor(time / limit)
    transfer = F.struct("block_number", "to_address", "value", "block_timestamp")
    none = F.lit(None)
    here = arrived.select("address", bucket.alias("bucket"), time.alias("at"), F.col("wei").alias("early"), none.cast("decimal(38,0)").alias("late"), time.alias("seen"))
    before = arrived.select("address", (bucket + 1).alias("bucket"), (time + limit).alias("at"), none.cast("decimal(38,0)").alias("early"), F.col("wei").alias("late"), time.alias("seen"))
    left = moved.join(broadcast_if_small(arrived.select(F.col("address").alias("from_address")).distinct()), "from_address", "left_semi")
    left = left.select(F.col("from_address").alias("address"), bucket.alias("bucket"), time.alias("at"), transfer.alias("transfer"))
    rows = here.unionByName(before).unionByName(left, allowMissingColumns=True)

    upwards, downwards = (Window.partitionBy("address", "bucket").orderBy(order) for order in (F.asc("at"), F.desc("at")))
    in_bucket, in_last = F.col("early").isNotNull(), F.col("late").isNotNull()
    found = rows.select(
        "address", "transfer",
        F.sum("early").over(upwards).alias("early"), F.sum("late").over(downwards).alias("late"),
        F.greatest(F.max(F.when(in_bucket, F.col("seen"))).over(upwards), F.max(F.when(in_last, F.col("seen"))).over(downwards)).alias("seen"),
    ).filter("transfer IS NOT NULL AND seen IS NOT NULL")
    return found.select(
        "transfer.block_number", F.col("address").alias("from_address"), "transfer.to_address", F.col("transfer.value").alias("value_wei"),
        "transfer.block_timestamp", (F.coalesce("early", zero_wei()) + F.coalesce("late", zero_wei())).cast("decimal(38,0)").alias("proceeds_wei"),
        (F.col("transfer.block_timestamp") - F.col("seen")).alias("seconds_since"),
    )


def operation_members(registry: DataFrame) -> DataFrame:
    """``entry_pos``, ``operation_id``, ``report_id`` and ``address`` of each registry entry.

    Entries belong to one operation if they share a report, a site (its name
    without regard to case and outer spaces) or any address, directly or through
    others; the operation is named after its first entry.  NULL and empty values
    link nothing.
    """
    site = F.lower(F.trim("name"))
    keys = F.array_union(
        F.array(F.concat(F.lit("report "), F.col("report_id").cast("string")), F.when(site != "", F.concat(F.lit("site "), site))),
        F.transform(F.array_append(F.coalesce("addresses", F.array().cast("array<string>")), F.col("address")), lambda a: F.when(a != "", F.concat(F.lit("address "), a))),
    )
    groups = linked_groups(registry.select(F.col("entry_pos").alias("item"), F.explode(keys).alias("key")))
    named = groups.select(F.col("item").alias("entry_pos"), F.col("group").alias("operation_id"))
    return registry.select("entry_pos", "report_id", "address").join(named, "entry_pos").select("entry_pos", "operation_id", "report_id", "address")


def operation_totals(members: DataFrame, transfers: DataFrame) -> DataFrame:
    """Entries, reports, addresses and wei received of each operation of ``members``.

    An address belongs to one operation only, so transfers are added up per
    address first.  Columns: operation_id, entry_count, report_count,
    address_count, received_wei.
    """
    owned = members.select("address", "operation_id").filter("address IS NOT NULL").distinct()
    paid = transfers.join(broadcast_if_small(owned.select(F.col("address").alias("to_address"))), "to_address", "left_semi")
    paid = paid.groupBy(F.col("to_address").alias("address")).agg(F.sum("value").alias("wei"))
    taken = owned.join(paid, "address").groupBy("operation_id").agg(F.sum("wei").alias("wei"))
    counts = members.groupBy("operation_id").agg(F.count("*").alias("entry_count"), F.countDistinct("report_id").alias("report_count"), F.countDistinct("address").alias("address_count"))
    return counts.join(taken, "operation_id", "left").select(
        "operation_id", "entry_count", "report_count", "address_count", F.coalesce("wei", zero_wei()).cast("decimal(38,0)").alias("received_wei")
    )


def scam_victim_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who paid a scam address, with what they lost, largest loss first."""
    losses = victim_losses(transactions(spark, tables_dir), scam_registry(spark, tables_dir), daily_prices(spark, tables_dir))
    return losses.orderBy(F.desc("lost_usd"), "address")


def scam_proceeds_pass_through(spark: SparkSession, tables_dir: str, within: int = PASS_ON_SECONDS) -> DataFrame:
    """Money that moves on within a day of scam proceeds arriving, to name likely laundering addresses."""
    return passed_on(transactions(spark, tables_dir), scam_registry(spark, tables_dir), within)


def scam_operations(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Whole scam operations, ranked by the wei they took.

    Each registry entry's operation is written as a table first: under the name
    ``output``, or to a fresh work folder.
    """
    members = operation_members(scam_registry(spark, tables_dir))
    if output:
        save_as(members, output)
        members = spark.read.schema(members.schema).parquet(saved_path(spark, output))
    else:
        members = write_and_read(spark, members, "scam-operations")
    return operation_totals(members, transactions(spark, tables_dir)).orderBy(F.desc("received_wei"), "operation_id")


SCAM_VICTIM_LOSSES_SQL = """
WITH price AS (SELECT price_day AS day, max(close_usd) AS usd FROM daily_prices GROUP BY 1),
paid AS (SELECT *, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day FROM transactions
         WHERE value > 0 AND to_address IN (SELECT address FROM scam_registry)
           AND from_address NOT IN (SELECT address FROM scam_registry))
SELECT p.from_address AS address, CAST(sum(p.value) AS DECIMAL(38,0)) AS lost_wei,
       coalesce(sum(CAST(p.value AS DOUBLE) / 1e18 * price.usd), 0) AS lost_usd, count(DISTINCT p.to_address) AS scam_count,
       min(make_timestamp(p.block_timestamp * 1000000)) AS first_paid, max(make_timestamp(p.block_timestamp * 1000000)) AS last_paid
FROM paid p ASOF LEFT JOIN price ON p.day >= price.day
GROUP BY 1
"""

SCAM_PROCEEDS_PASS_THROUGH_SQL = f"""
WITH moved AS (SELECT row_number() OVER () AS id, * FROM transactions WHERE value > 0 AND from_address IS DISTINCT FROM to_address),
arrived AS (SELECT to_address AS address, block_timestamp AS at, value FROM moved
            WHERE from_address IN (SELECT address FROM scam_registry) OR to_address IN (SELECT address FROM scam_registry))
SELECT any_value(m.block_number) AS block_number, any_value(m.from_address) AS from_address, max(m.to_address) AS to_address,
       any_value(m.value) AS value_wei, any_value(m.block_timestamp) AS block_timestamp,
       CAST(sum(a.value) AS DECIMAL(38,0)) AS proceeds_wei, any_value(m.block_timestamp) - max(a.at) AS seconds_since
FROM moved m JOIN arrived a ON a.address = m.from_address AND a.at BETWEEN m.block_timestamp - {PASS_ON_SECONDS} AND m.block_timestamp
GROUP BY m.id
"""
