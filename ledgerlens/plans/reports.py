"""The ledger's standing reports from a folder of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.activity import monthly_counts, monthly_mean_value
from ledgerlens.plans.rankings import top_contracts, top_miners
from ledgerlens.session import save_as, saved_path
from ledgerlens.sources.files import read_export_csv

REPORT = "report string, item string, amount decimal(38,0), mean_wei double"


def ledger_reports(transactions: DataFrame, contracts: DataFrame, blocks: DataFrame) -> dict[str, DataFrame]:
    """Monthly activity, top contracts and top miners by name, as rows of item, amount and mean_wei."""
    ranked = lambda rows, item, amount: rows.select(F.col(item).alias("item"), F.col(amount).cast("decimal(38,0)").alias("amount"), F.lit(None).cast("double").alias("mean_wei"))
    activity = monthly_counts(transactions).join(monthly_mean_value(transactions), "month", "left")
    return {
        "monthly_activity": activity.select(F.col("month").alias("item"), F.col("tx_count").cast("decimal(38,0)").alias("amount"), F.col("avg_wei").cast("double").alias("mean_wei")),
        "top_contracts": ranked(top_contracts(transactions, contracts), "address", "total_wei"),
        "top_miners": ranked(top_miners(blocks), "miner", "total_size"),
    }


def report_from_exports(spark: SparkSession, exports_dir: str, save_to: str, multiline: bool = False) -> DataFrame:
    """All reports from headed export files in ``transactions``, ``contracts`` and ``blocks`` below ``exports_dir``.

    Each report is saved as a folder of its name below ``save_to``, in place of what
    an earlier run saved there, and returned as saved.  ``multiline`` allows line
    breaks inside fields, as ``read_export_csv`` describes.
    """
    exports = [read_export_csv(spark, f"{exports_dir}/{table}", table, multiline) for table in ("transactions", "contracts", "blocks")]
    saved = None
    for name, rows in ledger_reports(*exports).items():
        save_as(rows, f"{save_to}/{name}")
        read = spark.read.schema(rows.schema).parquet(saved_path(spark, f"{save_to}/{name}")).select(F.lit(name).alias("report"), "*")
        saved = read if saved is None else saved.union(read)
    return saved
