"""A monthly report that follows a folder of exports, reading only what is new or was sent again."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_month
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import save_as, saved_path

EXPORT = "block_number long, from_address string, to_address string, value decimal(38,0), gas long, gas_price long, block_timestamp long"
_TAKEN = "name string, content long, times_loaded long, batch string"


def _export_name():
    """The name of the folder that a file is in; cut by slashes, since it is worked out for every transfer."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def _taken_in(spark: SparkSession, saved: str) -> DataFrame:
    """Which exports the saved report holds, in which state."""
    try:
        return spark.read.schema(_TAKEN).parquet(saved_path(spark, f"{saved}/taken"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _TAKEN)


def monthly_report(spark: SparkSession, saved: str) -> DataFrame:
    """The report as last updated: month, tx_count, total_wei, recipient_count and times_loaded (of the month's export)."""
    taken = _taken_in(spark, saved)
    totals = spark.read.schema("name string, month string, to_address string, tx_count long, wei decimal(38,0), batch string").parquet(f"{saved}/totals")
    months = totals.join(broadcast_if_small(taken.select("name", "batch", "times_loaded")), ["name", "batch"])
    # One row for each recipient first, so that counting them needs no second set of rows.
    people = months.groupBy("month", "to_address").agg(F.sum("tx_count").alias("tx_count"), F.sum("wei").alias("wei"), F.max("times_loaded").alias("times_loaded"))
    return people.groupBy("month").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("wei").cast("decimal(38,0)").alias("total_wei"),
        F.count("to_address").alias("recipient_count"), F.max("times_loaded").alias("times_loaded"),
    )


def refresh_monthly_report(spark: SparkSession, exports: str, saved: str) -> list[str]:
    """Bring the report saved under ``saved`` up to date with the folder ``exports``; returns the names read.

    Each export is a sub-folder of headed CSV files, as Spark writes them.  It is
    read when its name is new or its files are others than before (by path, size
    or time); an export that is gone leaves the report.  What an export adds is
    kept as totals per month and recipient.  The list of exports is saved last, so
    a run that breaks off leaves the old report and is made good by the next.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(exports)
    file = F.struct("path", "modificationTime", "length")
    found = files.select(_export_name().alias("name"), file.alias("file")).groupBy("name").agg(F.sort_array(F.collect_list("file")).alias("files"))
    now = found.select("name", F.xxhash64("files").alias("now"), "files.path").join(_taken_in(spark, saved), "name", "full")
    # One row for each export, also for those that are gone; transfers stay in Spark.
    known = sorted(now.collect(), key=lambda r: r.name)
    listed = [r for r in known if r.now is not None]
    changed = [r for r in listed if r.now != r.content]
    if not changed and len(listed) == len(known):
        return []
    batch = uuid.uuid4().hex
    if changed:
        rows = spark.read.schema(EXPORT).option("header", True).option("mode", "FAILFAST").csv([p for r in changed for p in r.path])
        rows = rows.select(_export_name().alias("name"), utc_month("block_timestamp").alias("month"), "to_address", "value")
        totals = rows.groupBy("name", "month", "to_address").agg(F.count("*").alias("tx_count"), F.sum("value").cast("decimal(38,0)").alias("wei"))
        totals.write.parquet(f"{saved}/totals/batch={batch}")
    taken = [(r.name, r.now, (r.times_loaded or 0) + 1, batch) if r.now != r.content else (r.name, r.content, r.times_loaded, r.batch) for r in listed]
    save_as(spark.createDataFrame(taken, _TAKEN), f"{saved}/taken")
    return [r.name for r in changed]
