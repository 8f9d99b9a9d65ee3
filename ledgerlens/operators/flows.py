"""Net flow per address: value received minus value sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.wei import zero_wei


def net_flow(transfers: DataFrame, amount: str = "value") -> DataFrame:
    """Received, sent and net amount per address, in the unit of ``amount``.

    Each transfer becomes two legs, a receipt for its recipient and a payment
    by its sender, and the legs are summed per address: one scan and one
    shuffle, aggregated partially in every task, so a busy address costs one
    row per task.  A NULL recipient forms its own row, which sends nothing.
    Columns: address, received, sent, net, all DECIMAL(38,0).
    """
    zero = zero_wei()
    value = F.col(amount).cast("decimal(38,0)")
    legs = transfers.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("to_address").alias("address"),
                    value.alias("received"),
                    zero.alias("sent"),
                    F.lit(True).alias("keep_null"),
                ),
                F.struct(
                    F.col("from_address").alias("address"),
                    zero.alias("received"),
                    value.alias("sent"),
                    F.lit(False).alias("keep_null"),
                ),
            )
        ).alias("leg")
    ).select("leg.*")
    totals = (
        legs.where(F.col("address").isNotNull() | F.col("keep_null"))
        .groupBy("address")
        .agg(
            F.coalesce(F.sum("received"), zero).cast("decimal(38,0)").alias("received"),
            F.coalesce(F.sum("sent"), zero).cast("decimal(38,0)").alias("sent"),
        )
    )
    return totals.withColumn("net", (F.col("received") - F.col("sent")).cast("decimal(38,0)"))
