"""Closed rounds of three in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read


def ringed_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of ``payments`` (src, dst, amount) that lie on a ring of three, and the addresses in them.

    Pairs: ``payer``, ``payee``, their total ``amount`` and number of ``rings``.
    Both ends are an ``id`` of the second table, which has ``address`` and ``sent``,
    all it paid to others, of every address that both pays and is paid.  So no text
    moves while rings are counted, and ``payments`` is read once.

    A ring is three addresses of which each pays the next and the last the first.
    Every ring is looked for once, from its member with the fewest partners.  Only
    partners with at least as many partners of their own are paired there, which
    are at most the square root of twice the number of pairs, however busy an
    address is.  Addresses that only pay or are only paid are dropped before.
    """
    spark = payments.sparkSession
    pairs = payments.filter("src <> dst").groupBy("src", "dst").agg(F.sum("amount").cast("decimal(38,0)").alias("amount"))
    pairs = write_and_read(spark, pairs, "ring-pairs")
    ends = F.array(
        F.struct(F.col("src").alias("address"), F.lit(1).alias("pays"), F.col("amount").alias("sent")),
        F.struct(F.col("dst").alias("address"), F.lit(0).alias("pays"), F.lit(None).cast("decimal(38,0)").alias("sent")),
    )
    nodes = pairs.select(F.explode(ends).alias("end")).groupBy("end.address").agg(
        F.count("*").alias("partners"), F.sum("end.pays").alias("pays"), F.sum("end.sent").cast("decimal(38,0)").alias("sent"),
    )
    nodes = nodes.filter("pays > 0 AND pays < partners").select("address", "partners", "sent", F.monotonically_increasing_id().alias("id"))
    nodes = write_and_read(spark, nodes, "ring-nodes")

    ranked = broadcast_if_small(nodes.select("address", "id", F.struct("partners", "id").alias("order")))
    source = ranked.select(F.col("address").alias("src"), F.col("id").alias("a"), F.col("order").alias("a_order"))
    target = ranked.select(F.col("address").alias("dst"), F.col("id").alias("b"), F.col("order").alias("b_order"))
    links = pairs.join(source, "src").join(target, "dst")
    links = write_and_read(spark, links.select("amount", "a", "b", (F.col("a_order") < F.col("b_order")).alias("rising")), "ring-links")

    leaving = links.filter("rising").select(F.col("a").alias("x"), F.col("b").alias("y"))
    returning = links.filter("NOT rising").select(F.col("b").alias("x"), F.col("a").alias("z"))
    rings = leaving.join(returning, "x").filter("y <> z").join(links.select(F.col("a").alias("y"), F.col("b").alias("z")), ["y", "z"])
    steps = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("xy", "yz", "zx")))
    counts = rings.select(F.explode(steps).alias("step")).groupBy("step.a", "step.b").agg(F.count("*").alias("rings"))
    ringed = links.join(counts, ["a", "b"]).select(F.col("a").alias("payer"), F.col("b").alias("payee"), "amount", "rings")
    return ringed, nodes.select("id", "address", "sent")
