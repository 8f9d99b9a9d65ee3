"""Addresses that deserve a second look: payments that run in circles, and the habits of reported scams."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.likeness import held_out_likeness, ordered_share
from ledgerlens.operators.rings import ringed_payments
from ledgerlens.session import write_and_read
from ledgerlens.sources.tables import contracts, scam_registry, transactions

log = logging.getLogger(__name__)


def circular_payers(transfers: DataFrame) -> DataFrame:
    """Addresses whose payments can come back to them through two others.

    Columns: address, ring_count, sent_wei (all it sent to others) and
    circular_wei (what of that went to the next address of a ring).  Transfers of
    nothing, to oneself or without a recipient are left out.
    """
    payments = transfers.filter("value > 0 AND from_address <> to_address").select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"), F.col("value").alias("amount"))
    ringed, addresses = ringed_payments(payments)
    # Each ring leaves each of its members by one pair.
    circular = ringed.groupBy(F.col("payer").alias("id")).agg(F.sum("rings").alias("ring_count"), F.sum("amount").cast("decimal(38,0)").alias("circular_wei"))
    return circular.join(addresses, "id").select("address", "ring_count", F.col("sent").alias("sent_wei"), "circular_wei")


def circular_payment_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses in rounds of three payments, which inflate volumes and sender rankings, by the ether sent that way."""
    return circular_payers(transactions(spark, tables_dir)).orderBy(F.desc("circular_wei"), "address")


def transfer_habits(transfers: DataFrame) -> DataFrame:
    """``address`` of each recipient and its habits in whole steps, mostly powers of two.

    Steps come from exact sums, so every run finds the same ones.
    """
    sides = F.array(F.struct(F.col("to_address").alias("address"), F.lit(True).alias("came")), F.struct(F.col("from_address").alias("address"), F.lit(False).alias("came")))
    legs = transfers.select("value", "gas", "block_timestamp", F.explode(sides).alias("side")).select("*", "side.*").filter("address IS NOT NULL")
    came, went = F.col("came"), ~F.col("came")
    sums = legs.groupBy("address").agg(
        F.count_if(came).alias("n_in"), F.count_if(went).alias("n_out"),
        F.sum(F.when(came, F.col("value"))).cast("double").alias("wei_in"), F.sum(F.when(went, F.col("value"))).cast("double").alias("wei_out"),
        F.sum(F.when(came, F.col("gas"))).alias("gas_in"),
        (F.max(F.when(came, F.col("block_timestamp"))) - F.min(F.when(came, F.col("block_timestamp")))).alias("seconds"),
    ).filter("n_in > 0")

    def doublings(x):
        return F.floor(F.log2(x + 1)).cast("int")

    gwei_in, gwei_out = F.col("wei_in") / 1e9, F.coalesce("wei_out", F.lit(0.0)) / 1e9
    return sums.select(
        "address", doublings(F.col("n_in")).alias("received"), doublings(F.col("n_out")).alias("sent"),
        F.floor(doublings(gwei_in / F.col("n_in")) / 3).cast("int").alias("usual_amount"),
        F.floor(doublings(F.col("gas_in") / F.col("n_in") / 21000)).cast("int").alias("usual_gas"),
        F.floor(doublings(F.col("seconds") / 86400) / 2).cast("int").alias("days_active"),
        F.when(gwei_out == 0, 0).when(gwei_out < gwei_in / 2, 1).when(gwei_out <= gwei_in, 2).otherwise(3).alias("passed_on"),
    )


def scam_likeness(transfers: DataFrame, listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every recipient that is no listed contract: how much its transfers resemble those of reported scam addresses.

    Columns: address, score (0 to 1) and listed.  Only transfers are looked at,
    and no address is scored by counts that it is part of.
    """
    habits = transfer_habits(transfers)
    known = listings.select("address").filter("address IS NOT NULL").distinct()
    reported = registry.select("address").filter("address IS NOT NULL").distinct().withColumn("listed", F.lit(True))
    people = habits.join(broadcast_if_small(known), "address", "left_anti").join(broadcast_if_small(reported), "address", "left")
    people = people.withColumn("listed", F.coalesce("listed", F.lit(False)))
    return held_out_likeness(people, "address", "listed", [c for c in habits.columns if c != "address"])


def suspected_scam_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses by how much they behave like reported scams, to warn users before a report is filed.

    Logs how often a reported address scores above another one.
    """
    scored = scam_likeness(transactions(spark, tables_dir), contracts(spark, tables_dir), scam_registry(spark, tables_dir))
    scored = write_and_read(spark, scored, "scam-likeness")
    log.info("pairs of a reported and another address in the right order: %s", ordered_share(scored, "listed"))
    return scored.orderBy(F.desc("score"), "address")


CIRCULAR_PAYMENT_SCREENING_SQL = """
WITH pairs AS (SELECT from_address AS a, to_address AS b, sum(value) AS wei FROM transactions
               WHERE value > 0 AND from_address <> to_address GROUP BY 1, 2),
rings AS (SELECT x.a, x.b, any_value(x.wei) AS wei, count(*) AS n FROM pairs x
          JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = y.b AND z.b = x.a GROUP BY 1, 2),
sent AS (SELECT a, sum(wei) AS wei FROM pairs GROUP BY 1)
SELECT r.a AS address, CAST(sum(n) AS BIGINT) AS ring_count, CAST(any_value(sent.wei) AS DECIMAL(38,0)) AS sent_wei,
       CAST(sum(r.wei) AS DECIMAL(38,0)) AS circular_wei
FROM rings r JOIN sent ON sent.a = r.a GROUP BY 1 ORDER BY circular_wei DESC, address
"""
