"""Hourly transfer volume from a stream whose transfers may arrive late.

An hour is published once, when some transfer is at least ``delay`` seconds past its
end; what arrives for it afterwards goes to a table of late transfers.  Each
micro-batch reads the hours still open and the latest time seen by the batch before it,
and writes folders of its own number:

* ``arrived``: the hours still open before it and those of the batch, with both added up;
* ``hours``: the hours it closed, never changed later;
* ``late``: transfers of hours closed earlier;
* ``open`` and ``clock``: the hours still open and the latest time, for the next batch.

A repeated batch rewrites its own folders from the same state, so after a stop and
restart no hour is lost or published twice.  State is a row per open hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.time import utc_time
from ledgerlens.functions.wei import zero_wei

DELAY_SECONDS = 24 * 3600
HOURS = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("total_wei", T.DecimalType(38, 0)),
])
CLOCK = T.StructType([T.StructField("latest", T.LongType())])
END = 2**62
# Hours closed when the stream ended go to a folder that no batch writes.
LAST_HOURS = -1


def _start() -> Column:
    return (F.col("block_timestamp") - F.pmod("block_timestamp", F.lit(3600))).alias("start")


def _closed(latest: int | None, delay: int) -> Column:
    """Whether an hour was closed once ``latest`` had been seen."""
    return F.lit(False) if latest is None else F.col("start") + 3600 + delay <= F.lit(latest)


def _folder(out: str, table: str, batch: int) -> str:
    return f"{out.rstrip('/')}/{table}/batch={batch}"


def _state(spark: SparkSession, out: str, batch: int) -> tuple[DataFrame, int | None]:
    """The open hours and the latest time after ``batch``."""
    if batch < 0:
        return spark.createDataFrame([], HOURS), None
    latest = spark.read.schema(CLOCK).parquet(_folder(out, "clock", batch)).first()["latest"]
    return spark.read.schema(HOURS).parquet(_folder(out, "open", batch)), latest


def _write(rows: DataFrame, out: str, table: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(_folder(out, table, batch))


def _write_clock(spark: SparkSession, out: str, batch: int, latest: int | None) -> None:
    _write(spark.createDataFrame([(latest,)], CLOCK).coalesce(1), out, "clock", batch)


def start_hourly_volume(stream: DataFrame, out: str, checkpoint: str, delay: int = DELAY_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Start publishing the hours of ``stream`` (block_timestamp, value and more) to ``out``."""

    def publish(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        waiting, before = _state(spark, out, number - 1)
        rows = batch.filter("block_timestamp IS NOT NULL").withColumn("start", _start())
        came = rows.select("start", F.lit(1).alias("tx_count"), F.col("value").alias("total_wei"), F.col("block_timestamp").alias("latest"))
        sums = came.unionByName(waiting, allowMissingColumns=True).groupBy("start").agg(
            F.sum("tx_count").alias("tx_count"), F.sum("total_wei").cast("decimal(38,0)").alias("total_wei"), F.max("latest").alias("latest"),
        )
        _write(sums, out, "arrived", number)
        arrived = spark.read.schema(T.StructType([*HOURS.fields, *CLOCK.fields])).parquet(_folder(out, "arrived", number))
        late = _closed(before, delay)
        reached, late_hours = arrived.agg(F.max("latest"), F.count_if(late)).first()
        latest = max((t for t in (before, reached) if t is not None), default=None)
        # Only a batch with late transfers is read again.
        _write(rows.filter(late) if late_hours else rows.limit(0), out, "late", number)
        now = arrived.filter(~late).drop("latest")
        _write(now.filter(_closed(latest, delay)), out, "hours", number)
        _write(now.filter(~_closed(latest, delay)), out, "open", number)
        _write_clock(spark, out, number, latest)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def close_remaining_hours(spark: SparkSession, out: str) -> None:
    """Publish the hours still open, once no more transfers are to come; any that do are late."""
    batches = spark.read.schema(T.StructType([*CLOCK.fields, T.StructField("batch", T.LongType())])).parquet(f"{out.rstrip('/')}/clock")
    last = batches.agg(F.max("batch")).first()[0]
    waiting, _ = _state(spark, out, last)
    if not waiting.isEmpty():
        _write(waiting, out, "hours", LAST_HOURS)
        _write(spark.createDataFrame([], HOURS), out, "open", last)
    _write_clock(spark, out, last, END)


def read_late_transfers(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Transfers, with the columns of ``schema``, that came after their hour was closed; ``start`` is the hour."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("start", T.LongType())])).parquet(f"{out.rstrip('/')}/late")


def read_hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    """Every published hour, and hours of which all transfers were late: hour, tx_count, total_wei, late_count."""
    hours = spark.read.schema(HOURS).parquet(f"{out.rstrip('/')}/hours").select(*HOURS.fieldNames())
    late = read_late_transfers(spark, out, T.StructType([])).groupBy("start").agg(F.count("*").alias("late_count"))
    return hours.join(late, "start", "full").select(
        utc_time("start").alias("hour"), F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        F.coalesce("total_wei", zero_wei()).alias("total_wei"), F.coalesce("late_count", F.lit(0)).alias("late_count"),
    )
