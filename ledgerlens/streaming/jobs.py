"""Streaming versions of the ledger jobs.

Each job reads a table as a stream of its files, keeps its progress (and,
for aggregates, its running state) in a checkpoint folder, and writes to an
output folder:

* running aggregates emit, per micro-batch, only the keys that changed
  (update mode) into a keyed upsert table (``keyed_table``), which writes
  a full snapshot every few batches so reads stay bounded;
* row-level jobs append to a Parquet file sink, whose log makes each row
  land exactly once after a restart.

No watermark is set: late rows are counted whenever they arrive.  State is
one row per key (months, days, miners, recipients); for recipient totals at
scale, run the session with the RocksDB state store provider.

``start_*`` functions take a streaming DataFrame and folders and return the
running query; the functions named after a job run it over the table folder
until every file present has been processed, and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import (
    field,
    int_field,
    is_int_field,
    month_label,
    split_fields,
    utc_day,
    utc_month_start,
    utc_time,
    wei_to_eth,
    zero_wei,
)
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.fork import fork_window
from ledgerlens.plans.raw import TRANSACTION_LINES
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.tables import read_table_stream
from ledgerlens.streaming import keyed_table

TOP_K = 10


def _run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert_stream(
    aggregated: DataFrame,
    out: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = True,
) -> StreamingQuery:
    schema = aggregated.schema

    def write(batch: DataFrame, epoch_id: int) -> None:
        keyed_table.write_changes(batch, epoch_id, out)
        keyed_table.maybe_snapshot(batch.sparkSession, out, keys, schema, epoch_id)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _append_stream(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)


# ---- running aggregates ----------------------------------------------------

MONTHLY_SCHEMA = T.StructType([T.StructField("month_start", T.DateType()), T.StructField("tx_count", T.LongType())])
RECIPIENT_SCHEMA = T.StructType([T.StructField("address", T.StringType()), T.StructField("total_wei", T.DecimalType(38, 0))])
MINER_SCHEMA = T.StructType([
    T.StructField("miner", T.StringType()),
    T.StructField("block_count", T.LongType()),
    T.StructField("total_size", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("total_wei", T.DecimalType(38, 0)),
])


def start_monthly_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running monthly transfer counts, upserted per month."""
    counts = (
        stream.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    return _upsert_stream(counts, out, checkpoint, ["month_start"], available_now=available_now)


def read_monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current monthly counts, by month."""
    current = keyed_table.read_current(spark, out, ["month_start"], MONTHLY_SCHEMA)
    return current.orderBy("month_start").select(month_label("month_start").alias("month"), "tx_count")


def start_recipient_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running wei totals per recipient, upserted per address."""
    totals = stream.groupBy(F.col("to_address").alias("address")).agg(
        F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei")
    )
    return _upsert_stream(totals, out, checkpoint, ["address"], available_now=available_now)


def read_recipient_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current wei totals per recipient."""
    return keyed_table.read_current(spark, out, ["address"], RECIPIENT_SCHEMA)


def start_miner_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running block counts and bytes per miner, upserted per miner."""
    totals = stream.groupBy("miner").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.coalesce(F.sum(F.col("size").cast("decimal(38,0)")), F.lit(0)).cast("bigint").alias("total_size"),
    )
    return _upsert_stream(totals, out, checkpoint, ["miner"], available_now=available_now)


def read_miner_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current block counts and bytes per miner."""
    return keyed_table.read_current(spark, out, ["miner"], MINER_SCHEMA)


def start_daily_activity(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running transfers and wei per UTC day, upserted per day."""
    daily = (
        stream.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("value"), zero_wei()).cast("decimal(38,0)").alias("total_wei"),
        )
    )
    return _upsert_stream(daily, out, checkpoint, ["day"], available_now=available_now)


def read_daily_activity(spark: SparkSession, out: str) -> DataFrame:
    """The current per-day figures, by day."""
    return keyed_table.read_current(spark, out, ["day"], DAILY_SCHEMA).orderBy("day")


def start_top_contracts(
    stream: DataFrame, contracts: DataFrame, out: str, checkpoint: str, k: int = TOP_K, available_now: bool = True
) -> StreamingQuery:
    """Running totals of listed contracts, and after every batch the current top k.

    Only transfers to listed contracts enter the state (a stream-static semi
    join), so state holds one row per contract that received something.
    Totals of non-negative amounts only grow, so the new top k is the top k
    of the previous top k and the keys this batch changed: each batch costs
    what it changed.  The state also keeps each key's smallest amount; if one
    is ever negative, the top k is recomputed from all totals instead.
    """
    listed = contracts.select(F.col("address").alias("to_address")).where(F.col("to_address").isNotNull()).distinct()
    totals = stream.join(listed, "to_address", "left_semi").groupBy(F.col("to_address").alias("address")).agg(
        F.sum("value").cast("decimal(38,0)").alias("total_wei"), F.min("value").alias("_min_value")
    )
    totals_path, top_path = f"{out}/totals", f"{out}/top"

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()  # else each action below runs the stateful stage again
        try:
            changed = batch.select("address", "total_wei")
            keyed_table.write_changes(changed, epoch_id, totals_path)
            keyed_table.maybe_snapshot(spark, totals_path, ["address"], RECIPIENT_SCHEMA, epoch_id)
            previous = _latest_top(spark, top_path, before=epoch_id)
            any_negative = batch.where(F.col("_min_value") < 0).limit(1).count() > 0
            if previous is None or any_negative:
                pool = keyed_table.read_current(spark, totals_path, ["address"], RECIPIENT_SCHEMA)
            else:
                pool = previous.join(changed.select("address"), "address", "left_anti").unionByName(changed)
            top_k(pool, "total_wei", k, ["address"]).coalesce(1).write.mode("overwrite").parquet(
                f"{top_path}/epoch={epoch_id}"
            )
        finally:
            batch.unpersist()

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _top_snapshots(spark: SparkSession, top_path: str) -> DataFrame:
    full = T.StructType(RECIPIENT_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).option("basePath", top_path).parquet(f"{top_path}/epoch=*")


def _latest_top(spark: SparkSession, top_path: str, before: int) -> DataFrame | None:
    """The top-k snapshot of the latest batch before ``before``, or None if there is none."""
    try:
        snapshots = _top_snapshots(spark, top_path).where(F.col("epoch") < before)
        last = snapshots.agg(F.max("epoch")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    if last is None:
        return None
    return snapshots.where(F.col("epoch") == last).select("address", "total_wei")


def read_top_contracts(spark: SparkSession, out: str) -> DataFrame:
    """The top-k snapshot of the latest batch."""
    snapshots = _top_snapshots(spark, f"{out}/top")
    latest = snapshots.agg(F.max("epoch").alias("epoch"))
    return (
        snapshots.join(F.broadcast(latest), "epoch", "left_semi")
        .select("address", "total_wei")
        .orderBy(F.desc("total_wei"), "address")
    )


# ---- row-level jobs ----------------------------------------------------------

ALERT_SCHEMA = "block_number bigint, from_address string, to_address string, value_wei decimal(38,0), block_timestamp bigint"
CAPTURE_SCHEMA = "block_number bigint, from_address string, to_address string, value_eth decimal(38,18), block_time timestamp_ntz, phase string"


def start_scam_alerts(
    stream: DataFrame, registry: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One alert per arriving transfer to a registry address (a stream-static join).

    The registry's distinct addresses are broadcast once their count is
    checked, so arriving transfers are matched where they are read.
    """
    scams = broadcast_if_small(
        registry.select(F.col("address").alias("to_address")).where(F.col("to_address").isNotNull()).distinct()
    )
    alerts = stream.join(scams, "to_address", "left_semi").select(
        "block_number", "from_address", "to_address", F.col("value").alias("value_wei"), "block_timestamp"
    )
    return _append_stream(alerts, out, checkpoint, available_now)


def start_fork_capture(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, **window) -> StreamingQuery:
    """Start capturing fork-window transfers into an append-only folder."""
    captured = fork_window(stream, **window).select(
        "block_number",
        "from_address",
        "to_address",
        wei_to_eth("value").alias("value_eth"),
        utc_time("block_timestamp").alias("block_time"),
        "phase",
    )
    return _append_stream(captured, out, checkpoint, available_now)


GOOD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DecimalType(38, 0)),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
])


def classify_transaction_lines(lines: DataFrame) -> DataFrame:
    """Transaction lines with their typed fields and, for a bad line, the reason."""
    f = split_fields("line")
    k = TRANSACTION_LINES
    bad_field = F.lit(None).cast("string")
    for i in sorted(k.int_fields, reverse=True):
        bad_field = F.when(~is_int_field(field(f, i), k.int_fields[i]), F.lit(f"bad_number:field{i}")).otherwise(bad_field)
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.regexp_replace("line", r"^\s+|\s+$", "") == F.lit(k.header), F.lit("header"))
        .when(F.size(f) != k.width, F.lit("wrong_width"))
        .otherwise(bad_field)
    )
    return lines.where(F.col("file_name").startswith(k.prefix)).select(
        "line_id",
        "line",
        reason.alias("reason"),
        int_field(field(f, 1), "bigint").alias("block_number"),
        field(f, 2).alias("from_address"),
        F.nullif(field(f, 3), F.lit("")).alias("to_address"),
        int_field(field(f, 4), "decimal(38,0)").alias("value"),
        int_field(field(f, 5), "bigint").alias("gas"),
        int_field(field(f, 6), "bigint").alias("gas_price"),
        int_field(field(f, 7), "bigint").alias("block_timestamp"),
    )


def start_line_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Good lines to ``out/good``, every other line to ``out/quarantine`` with its reason."""
    classified = classify_transaction_lines(stream)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*GOOD_LINE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{out}/good/epoch={epoch_id}"
            )
            batch.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode("overwrite").parquet(
                f"{out}/quarantine/epoch={epoch_id}"
            )
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """The typed good lines written so far."""
    good = spark.read.schema(GOOD_LINE_SCHEMA).option("basePath", f"{out}/good").parquet(f"{out}/good/epoch=*")
    return good.select(*GOOD_LINE_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined lines with their reasons."""
    schema = T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ])
    bad = spark.read.schema(schema).option("basePath", f"{out}/quarantine").parquet(f"{out}/quarantine/epoch=*")
    return bad.select(*schema.fieldNames())


# ---- jobs over the table folders ----------------------------------------------

# Given a ``folder``, a job keeps its output and progress there, and a later call goes on from them.

def _folders(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    base = folder or fresh_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_monthly_transaction_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Monthly transfer counts kept current as transfers arrive, late rows counted; the final table."""
    out, ck = _folders(spark, "stream-monthly", folder)
    _run_until_caught_up(start_monthly_counts(read_table_stream(spark, tables_dir, "transactions"), out, ck))
    return read_monthly_counts(spark, out)


def streaming_recipient_totals_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Wei per recipient upserted as transfers arrive; the final table."""
    out, ck = _folders(spark, "stream-recipients", folder)
    _run_until_caught_up(start_recipient_totals(read_table_stream(spark, tables_dir, "transactions"), out, ck))
    return read_recipient_totals(spark, out)


def streaming_scam_transfer_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One alert per arriving transfer to a registry address."""
    out, ck = _folders(spark, "stream-scam-alerts", folder)
    stream = read_table_stream(spark, tables_dir, "transactions")
    _run_until_caught_up(start_scam_alerts(stream, tables.scam_registry(spark, tables_dir), out, ck))
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


def streaming_top_contracts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The ten listed contracts with the most wei, kept current as transfers arrive."""
    out, ck = _folders(spark, "stream-top-contracts", folder)
    stream = read_table_stream(spark, tables_dir, "transactions")
    _run_until_caught_up(start_top_contracts(stream, tables.contracts(spark, tables_dir), out, ck))
    return read_top_contracts(spark, out)


def streaming_miner_block_size_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Blocks and bytes per miner kept current as blocks arrive; the final table."""
    out, ck = _folders(spark, "stream-miners", folder)
    _run_until_caught_up(start_miner_totals(read_table_stream(spark, tables_dir, "blocks"), out, ck))
    return read_miner_totals(spark, out)


def streaming_fork_window_capture(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Fork-window transfers captured as they arrive, each exactly once."""
    out, ck = _folders(spark, "stream-fork", folder)
    _run_until_caught_up(start_fork_capture(read_table_stream(spark, tables_dir, "transactions"), out, ck))
    return spark.read.schema(CAPTURE_SCHEMA).parquet(out)


def streaming_daily_activity(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-day transfers and wei kept current as transfers arrive; the final table."""
    out, ck = _folders(spark, "stream-daily", folder)
    _run_until_caught_up(start_daily_activity(read_table_stream(spark, tables_dir, "transactions"), out, ck))
    return read_daily_activity(spark, out)


def streaming_raw_line_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Raw transaction lines ingested as they arrive: the typed good lines (bad ones go to a quarantine)."""
    out, ck = _folders(spark, "stream-lines", folder)
    _run_until_caught_up(start_line_ingest(read_table_stream(spark, tables_dir, "ledger_lines"), out, ck))
    return read_ingested_lines(spark, out)


# ---- the same results in SQL ------------------------------------------------

STREAMING_SCAM_TRANSFER_ALERTS_SQL = """
SELECT block_number, from_address, to_address, value AS value_wei, block_timestamp
FROM transactions WHERE to_address IN (SELECT address FROM scam_registry)
"""

STREAMING_MINER_BLOCK_SIZE_TOTALS_SQL = """
SELECT miner, COUNT(*) AS block_count, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS total_size
FROM blocks GROUP BY miner
"""
