"""Who holds ether, who matters in its flow, and who keeps using the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_day
from ledgerlens.operators.influence import flow_influence
from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.sources.tables import transactions

HOLDERS = 10
# Spans of 2^0 to 2^15 months reach over 2,700 years.
SPAN_LEVELS = 16


def _month_number(epoch: str):
    day = utc_day(epoch)
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: str):
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def month_end_holders(transfers: DataFrame, k: int = HOLDERS) -> DataFrame:
    """The ``k`` largest balances above 0 at the end of each month from the first transfer to the last.

    A balance holds from the month that moved it until the month before it moves
    again.  That stretch is cut into spans of 1, 2, 4, ... months, at most two of
    each length; only the ``k`` largest balances of each span are kept, and a
    month picks from the spans it lies in.  So no row is made for every address and
    month.  Columns: month, address, balance_wei; ties go by address.
    """
    month = _month_number("block_timestamp").alias("month")
    sides = F.array(F.struct(F.col("to_address").alias("address"), F.col("value").alias("wei")), F.struct(F.col("from_address").alias("address"), (-F.col("value")).alias("wei")))
    legs = transfers.select(month, F.explode(sides).alias("leg")).select("month", "leg.*").filter("address IS NOT NULL AND month IS NOT NULL")
    net = legs.groupBy("address", "month").agg(F.sum("wei").cast("decimal(38,0)").alias("wei"))
    first, last = transfers.select(month).agg(F.min("month"), F.max("month")).first()
    if first is None:
        first, last = 0, -1
    order = Window.partitionBy("address").orderBy("month")
    held = net.select(
        "address", (F.col("month") - first).alias("start"), F.coalesce(F.lead("month").over(order) - first, F.lit(last - first + 1)).alias("end"),
        F.sum("wei").over(order).cast("decimal(38,0)").alias("balance_wei"),
    ).filter("balance_wei > 0")

    spans = []
    for level in range(SPAN_LEVELS):
        low, high = F.ceil(F.col("start") / 2**level), F.floor(F.col("end") / 2**level)
        spans.append(F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("span"))))
        spans.append(F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("span"))))
    parts = held.select("address", "balance_wei", F.explode(F.array_compact(F.array(*spans))).alias("part")).select("address", "balance_wei", "part.*")
    best = top_k_per_group(parts, ["level", "span"], "balance_wei", k, ["address"])

    months = transfers.sparkSession.range(last - first + 1).select("id", F.explode(F.sequence(F.lit(0), F.lit(SPAN_LEVELS - 1))).alias("level"))
    months = months.select("id", "level", F.expr("shiftright(id, level)").alias("span"))
    ranked = top_k_per_group(best.join(months, ["level", "span"]), ["id"], "balance_wei", k, ["address"])
    return ranked.withColumn("number", F.col("id") + first).select(_month_name("number").alias("month"), "address", "balance_wei")


def sender_retention(transfers: DataFrame) -> DataFrame:
    """Of the addresses that first sent in a month, how many send in each later month.

    Columns: cohort_month, months_since, cohort_size, active_count.  Every month up
    to the last transfer has a row for each cohort, quiet months included.
    """
    month = _month_number("block_timestamp").alias("month")
    last = transfers.select(month).agg(F.max("month")).first()[0]
    active = transfers.filter("from_address IS NOT NULL").select("from_address", month).filter("month IS NOT NULL").distinct()
    joined = active.withColumn("cohort", F.min("month").over(Window.partitionBy("from_address")))
    counts = joined.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_count"))
    sizes = counts.filter("months_since = 0").select("cohort", F.col("active_count").alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(last or 0) - F.col("cohort"))).alias("months_since"))
    return grid.join(counts, ["cohort", "months_since"], "left").select(
        _month_name("cohort").alias("cohort_month"), "months_since", "cohort_size", F.coalesce("active_count", F.lit(0)).cast("long").alias("active_count")
    )


def top_holders_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten addresses that hold the most ether at the end of each month, as far as the transfers tell."""
    return month_end_holders(transactions(spark, tables_dir)).orderBy("month", F.desc("balance_wei"), "address")


def address_influence_score(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Every address by its place in the flow of value, most influential first."""
    payments = transactions(spark, tables_dir).select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"), F.col("value").alias("amount"))
    return flow_influence(payments, rounds).orderBy(F.desc("score"), "address")


def sender_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the senders that joined in a month are still active in each later month."""
    return sender_retention(transactions(spark, tables_dir)).orderBy("cohort_month", "months_since")


_MONTHS = """
bounds AS (SELECT min(date_trunc('month', make_timestamp(block_timestamp * 1000000))) AS lo,
                  max(date_trunc('month', make_timestamp(block_timestamp * 1000000))) AS hi FROM transactions),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM bounds)
"""

TOP_HOLDERS_BY_MONTH_END_SQL = f"""
WITH {_MONTHS},
legs AS (SELECT to_address AS address, value, make_timestamp(block_timestamp * 1000000) AS moment FROM transactions
         UNION ALL SELECT from_address, -value, make_timestamp(block_timestamp * 1000000) FROM transactions),
net AS (SELECT address, date_trunc('month', moment) AS m, sum(value) AS wei FROM legs WHERE address IS NOT NULL GROUP BY 1, 2),
held AS (SELECT months.m, address, CAST(sum(wei) AS DECIMAL(38,0)) AS balance_wei
         FROM months JOIN net ON net.m <= months.m GROUP BY 1, 2 HAVING sum(wei) > 0)
SELECT strftime(m, '%Y-%m') AS month, address, balance_wei FROM held
QUALIFY row_number() OVER (PARTITION BY m ORDER BY balance_wei DESC, address) <= {HOLDERS}
ORDER BY month, balance_wei DESC, address
"""

SENDER_COHORT_RETENTION_SQL = f"""
WITH {_MONTHS},
active AS (SELECT DISTINCT from_address AS a, date_trunc('month', make_timestamp(block_timestamp * 1000000)) AS m
           FROM transactions WHERE from_address IS NOT NULL),
joined AS (SELECT a, min(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM joined GROUP BY 1)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', s.cohort, months.m) AS INTEGER) AS months_since,
       s.n AS cohort_size, count(active.a) AS active_count
FROM sizes s JOIN months ON months.m >= s.cohort JOIN joined j ON j.cohort = s.cohort
LEFT JOIN active ON active.a = j.a AND active.m = months.m
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
