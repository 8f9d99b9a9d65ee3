"""Scam reports: the most common kinds, the most lucrative addresses, where proceeds went.

The registry is a list of entries (address, report, category, status ...) in
document order; later entries win.  Two views of it are used:

* the directory: per exact address string, its last entry;
* the reports: from the directory entries that carry a report id, category
  and status, per report id its last entry, with category and status
  lower-cased.

The registry is small and does not grow with the ledger; its size is checked
before it is broadcast, so matching transfers to it is a map-side filter with
no shuffle of the transfer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import month_label, utc_month_start, zero_wei
from ledgerlens.operators.hops import hop_trace
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.common import materialize
from ledgerlens.plans.sqltext import MONTH
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_csv, write_csv

DIRECTORY_FIELDS = ["report_id", "category", "subcategory", "url", "status"]
HOPS = 3

REGISTRY_DOCUMENT = T.StructType([
    T.StructField(
        "result",
        T.MapType(
            T.StringType(),
            T.StructType([
                T.StructField("id", T.StringType()),
                T.StructField("category", T.StringType()),
                T.StructField("subcategory", T.StringType()),
                T.StructField("url", T.StringType()),
                T.StructField("status", T.StringType()),
            ]),
        ),
    )
])


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """Registry JSON documents ``{"result": {address: record}}`` as registry entries.

    The map is declared, so no column is inferred per address; ``posexplode``
    keeps document order and repeated keys, which decides which entry wins.
    With several documents, entries are ordered by file path, then position:
    ``entry_pos`` is the file's rank in path order times 2^32 plus the
    position within the file.
    """
    doc = spark.read.schema(REGISTRY_DOCUMENT).option("multiLine", True).json(path)
    entries = doc.select(
        F.input_file_name().alias("_file"), F.posexplode("result").alias("_pos", "address", "r")
    )
    # One row per document file: a small table, broadcast back.
    files = entries.select("_file").distinct()
    ranks = files.select("_file", F.dense_rank().over(Window.orderBy("_file")).alias("_file_rank"))
    ranked = entries.join(F.broadcast(ranks), "_file")
    return ranked.select(
        (F.col("_file_rank").cast("bigint") * F.lit(1 << 32) + F.col("_pos")).alias("entry_pos"),
        "address",
        F.col("r.id").try_cast("bigint").alias("report_id"),
        F.col("r.category").alias("category"),
        F.col("r.subcategory").alias("subcategory"),
        F.col("r.url").alias("url"),
        F.col("r.status").alias("status"),
    )


def directory(registry: DataFrame) -> DataFrame:
    """Per exact address string, the fields of its last entry."""
    last = F.max_by(F.struct(*DIRECTORY_FIELDS), "entry_pos")
    return registry.groupBy("address").agg(last.alias("e")).select("address", *[F.col(f"e.{f}").alias(f) for f in DIRECTORY_FIELDS])


def normalized_reports(registry: DataFrame) -> DataFrame:
    """One record per report id: lower-cased category and status, later entries winning."""
    last_per_address = registry.groupBy("address").agg(
        F.max_by(F.struct("entry_pos", "report_id", "category", "status"), "entry_pos").alias("e")
    ).select("e.*")
    complete = last_per_address.where(
        F.col("report_id").isNotNull() & F.col("category").isNotNull() & F.col("status").isNotNull()
    )
    per_report = complete.groupBy("report_id").agg(
        F.max_by(F.struct("category", "status"), "entry_pos").alias("e")
    )
    return per_report.select(
        F.col("report_id").cast("string").alias("id"),
        F.lower("e.category").alias("category"),
        F.lower("e.status").alias("status"),
    )


def category_popularity(reports: DataFrame) -> DataFrame:
    """Reports per category."""
    return reports.groupBy("category").agg(F.count(F.lit(1)).alias("report_count"))


def _scam_addresses(registry: DataFrame) -> DataFrame:
    return broadcast_if_small(registry.select("address").where(F.col("address").isNotNull()).distinct())


def transfers_to_scams(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Every transfer to a directory address, with that address's category."""
    d = broadcast_if_small(directory(registry).select(F.col("address").alias("to_address"), "category"))
    return transactions.join(d, "to_address").select(
        "block_number", "from_address", "to_address", F.col("value").alias("value_wei"), "block_timestamp", "category"
    )


def scam_totals(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Exact wei and transfer count per scam address that received anything."""
    matched = transactions.join(_scam_addresses(registry).withColumnRenamed("address", "to_address"), "to_address", "left_semi")
    return matched.groupBy(F.col("to_address").alias("address")).agg(
        F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def most_lucrative(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """The scam address with the largest exact total, with its directory fields."""
    winner = top_k(scam_totals(transactions, registry), "total_wei", 1, ["address"])
    fields = directory(registry).select("address", "category", "subcategory", "url", "status")
    return fields.join(F.broadcast(winner), "address").select(
        "address", "total_wei", "category", "subcategory", "url", "status"
    )


def ranked_scams(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry addresses that received transfers, by wei received, with the fields of their last entry."""
    known = directory(registry)
    received = transactions.join(broadcast_if_small(known.select(F.col("address").alias("to_address"))), "to_address", "left_semi")
    totals = received.groupBy(F.col("to_address").alias("address")).agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"))
    return totals.join(known, "address").select("address", "total_wei", *DIRECTORY_FIELDS).orderBy(F.desc("total_wei"))


def category_received(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Wei, transfers and matched addresses per lower-cased category."""
    matched = transfers_to_scams(transactions, registry)
    return matched.groupBy(F.lower("category").alias("category")).agg(
        F.coalesce(F.sum("value_wei"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct("to_address").alias("address_count"),
    )


def report_inflow(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Wei, transfers and paid addresses per scam report: whole operations, not single addresses.

    Each directory address belongs to the report of its last entry; transfers
    are matched map-side against the broadcast directory and summed per
    report.  A NULL report id forms its own row.
    """
    d = broadcast_if_small(
        directory(registry).select(F.col("address").alias("to_address"), "report_id")
    )
    return (
        transactions.join(d, "to_address")
        .groupBy("report_id")
        .agg(
            F.count_distinct("to_address").alias("address_count"),
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        )
    )


def monthly_inflow(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC month: transfers to registry addresses, their wei and distinct paying senders."""
    matched = transactions.where(F.col("block_timestamp").isNotNull()).join(
        _scam_addresses(registry).withColumnRenamed("address", "to_address"), "to_address", "left_semi"
    )
    return (
        matched.groupBy(utc_month_start("block_timestamp").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
            F.count_distinct("from_address").alias("sender_count"),
        )
        .orderBy("_month")
        .select(month_label("_month").alias("month"), "tx_count", "total_wei", "sender_count")
    )


def proceeds_hops(transactions: DataFrame, registry: DataFrame, hops: int = HOPS) -> DataFrame:
    """Addresses reached from scam addresses within ``hops`` positive-value transfers."""
    scams = _scam_addresses(registry)
    touched = (
        transactions.select(F.col("from_address").alias("address"))
        .unionByName(transactions.select(F.col("to_address").alias("address")))
        .join(scams, "address", "left_semi")
        .distinct()
    )
    edges = transactions.where(F.col("value") > 0).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"), F.col("value").alias("amount")
    )
    reached = hop_trace(edges, touched, hops)
    return reached.select("address", F.col("hop").cast("int").alias("hop"), F.col("received").alias("received_wei"))


# ---- jobs -------------------------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
])

POPULARITY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("report_count", T.LongType()),
])


def scam_report_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised reports, written as headerless id,category,status lines and read back."""
    path = fresh_dir(spark, "scam-reports")
    write_csv(normalized_reports(tables.scam_registry(spark, tables_dir)), path, header=False)
    back = read_csv(spark, path, REPORT_SCHEMA, header=False, multiline=True)
    # Reports never hold NULLs, so a NULL read back is an empty text written as "".
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REPORT_SCHEMA.fieldNames()])


def scam_address_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact registry address string, the fields of its last entry."""
    return directory(tables.scam_registry(spark, tables_dir))


def scam_category_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per category, most common first, written one line per category."""
    counts = category_popularity(normalized_reports(tables.scam_registry(spark, tables_dir)))
    path = fresh_dir(spark, "scam-categories")
    write_csv(counts.orderBy(F.desc("report_count"), "category").coalesce(1), path, header=False)
    back = read_csv(spark, path, POPULARITY_SCHEMA, header=False, multiline=True)
    # Every counted category is non-NULL, so a NULL read back is an empty text written as "".
    back = back.select(F.coalesce(F.col("category"), F.lit("")).alias("category"), "report_count")
    return back.orderBy(F.desc("report_count"), F.asc_nulls_last("category"))


def most_common_scam_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most reported scam category and its report count."""
    counts = category_popularity(normalized_reports(tables.scam_registry(spark, tables_dir)))
    return top_k(counts, "report_count", 1, ["category"])


def most_lucrative_scam_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scam address that received the most wei; also written as a one-line text report."""
    winner = materialize(
        spark,
        most_lucrative(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir)),
        "lucrative-scam",
    )
    report = winner.select(
        F.format_string(
            "The most lucrative scam address is %s: it received %s wei (category %s, subcategory %s, status %s, url %s)",
            "address",
            F.col("total_wei").cast("string"),
            F.coalesce("category", F.lit("unknown")),
            F.coalesce("subcategory", F.lit("none")),
            F.coalesce("status", F.lit("unknown")),
            F.coalesce("url", F.lit("none")),
        ).alias("value")
    )
    report.coalesce(1).write.text(fresh_dir(spark, "lucrative-scam-report"))
    return winner


def scam_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer to a registry address, with the address's category."""
    return transfers_to_scams(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir))


def scam_address_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei and transfer count received by each registry address."""
    return scam_totals(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir))


def scam_category_received_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei, transfers and addresses per lower-cased scam category."""
    return category_received(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir))


def scam_report_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei, transfers and paid addresses per scam report, all of its addresses together."""
    return report_inflow(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir))


def scam_monthly_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: transfers to scam addresses, wei they took and distinct paying senders."""
    return monthly_inflow(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir))


def scam_proceeds_hop_trace(spark: SparkSession, tables_dir: str, hops: int = HOPS) -> DataFrame:
    """Addresses reached from scam addresses within three positive-value hops, with what each received."""
    return proceeds_hops(tables.transactions(spark, tables_dir), tables.scam_registry(spark, tables_dir), hops)


# ---- the same results in SQL ------------------------------------------------

_DIRECTORY = """
  SELECT address, report_id, category, subcategory, url, status FROM scam_registry
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY entry_pos DESC) = 1
"""

_REPORTS = """
  SELECT CAST(report_id AS VARCHAR) AS id, lower(category) AS category, lower(status) AS status
  FROM (SELECT * FROM scam_registry
        QUALIFY row_number() OVER (PARTITION BY address ORDER BY entry_pos DESC) = 1)
  WHERE report_id IS NOT NULL AND category IS NOT NULL AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY entry_pos DESC) = 1
"""

SCAM_REPORT_NORMALIZATION_SQL = _REPORTS

SCAM_ADDRESS_DIRECTORY_SQL = _DIRECTORY

SCAM_CATEGORY_POPULARITY_SQL = f"""
SELECT category, COUNT(*) AS report_count FROM ({_REPORTS}) GROUP BY category
ORDER BY report_count DESC, category
"""

MOST_COMMON_SCAM_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS report_count FROM ({_REPORTS}) GROUP BY category
ORDER BY report_count DESC, category ASC NULLS LAST LIMIT 1
"""

SCAM_TRANSFERS_SQL = f"""
SELECT t.block_number, t.from_address, t.to_address, t.value AS value_wei, t.block_timestamp, d.category
FROM transactions t JOIN ({_DIRECTORY}) d ON t.to_address = d.address
"""

SCAM_ADDRESS_TOTALS_SQL = """
SELECT to_address AS address, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei, COUNT(*) AS tx_count
FROM transactions WHERE to_address IN (SELECT address FROM scam_registry) GROUP BY to_address
"""

MOST_LUCRATIVE_SCAM_ADDRESS_SQL = f"""
SELECT w.address, w.total_wei, d.category, d.subcategory, d.url, d.status
FROM (SELECT to_address AS address, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei
      FROM transactions WHERE to_address IN (SELECT address FROM scam_registry)
      GROUP BY to_address ORDER BY total_wei DESC, address LIMIT 1) w
JOIN ({_DIRECTORY}) d ON d.address = w.address
"""

SCAM_CATEGORY_RECEIVED_VALUE_SQL = f"""
SELECT lower(d.category) AS category, CAST(COALESCE(SUM(t.value), 0) AS DECIMAL(38,0)) AS total_wei,
       COUNT(*) AS tx_count, COUNT(DISTINCT t.to_address) AS address_count
FROM transactions t JOIN ({_DIRECTORY}) d ON t.to_address = d.address
GROUP BY 1
"""

SCAM_REPORT_INFLOW_SQL = f"""
SELECT d.report_id, COUNT(DISTINCT t.to_address) AS address_count, COUNT(*) AS tx_count,
       CAST(COALESCE(SUM(t.value), 0) AS DECIMAL(38,0)) AS total_wei
FROM transactions t JOIN ({_DIRECTORY}) d ON t.to_address = d.address
GROUP BY d.report_id
"""

SCAM_MONTHLY_INFLOW_SQL = f"""
SELECT {MONTH} AS month, COUNT(*) AS tx_count, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS total_wei,
       COUNT(DISTINCT from_address) AS sender_count
FROM transactions
WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM scam_registry)
GROUP BY 1 ORDER BY 1
"""


def proceeds_hops_sql(hops: int = HOPS) -> str:
    """Hop levels unrolled as one CTE each."""
    parts = [
        """h0 AS (SELECT DISTINCT address, 0 AS hop, CAST(NULL AS DECIMAL(38,0)) AS received_wei
       FROM scam_registry
       WHERE address IN (SELECT from_address FROM transactions)
          OR address IN (SELECT to_address FROM transactions WHERE to_address IS NOT NULL))""",
        "edges AS (SELECT from_address AS src, to_address AS dst, SUM(value) AS amount FROM transactions"
        " WHERE value > 0 AND to_address IS NOT NULL GROUP BY 1, 2)",
    ]
    for k in range(1, hops + 1):
        earlier = " UNION ALL ".join(f"SELECT address FROM h{j}" for j in range(k))
        parts.append(
            f"""h{k} AS (SELECT e.dst AS address, {k} AS hop, CAST(SUM(e.amount) AS DECIMAL(38,0)) AS received_wei
       FROM edges e JOIN h{k - 1} p ON e.src = p.address
       WHERE e.dst NOT IN ({earlier}) GROUP BY e.dst)"""
        )
    levels = " UNION ALL ".join(f"SELECT address, hop, received_wei FROM h{k}" for k in range(hops + 1))
    return "WITH " + ",\n".join(parts) + f"\nSELECT address, CAST(hop AS INTEGER) AS hop, received_wei FROM ({levels})"


SCAM_PROCEEDS_HOP_TRACE_SQL = proceeds_hops_sql()
