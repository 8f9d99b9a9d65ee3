"""Hours are published once, across restarts and repeated batches, and late transfers are accounted for."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.schemas import TABLES
from ledgerlens.streaming import hourly

HOUR = 3600


def deliver(spark, folder: str, number: int, times: list[int]) -> None:
    """Made-up transfers of 1 wei for each time."""
    rows = [(number, "a", "b", Decimal(1), 1, 1, t) for t in times]
    spark.createDataFrame(rows, TABLES["transactions"]).coalesce(2).write.parquet(f"{folder}/in/{number}")
    stream = spark.readStream.schema(TABLES["transactions"]).option("recursiveFileLookup", True).parquet(f"{folder}/in")
    hourly.start_hourly_volume(stream, f"{folder}/out", f"{folder}/checkpoint", delay=2 * HOUR).awaitTermination()


def volumes(spark, folder: str) -> dict[int, tuple[int, int, int]]:
    rows = hourly.read_hourly_volume(spark, f"{folder}/out").collect()
    assert len({r.hour for r in rows}) == len(rows)
    return {int((r.hour - dt.datetime(1970, 1, 1)).total_seconds()) // HOUR: (r.tx_count, int(r.total_wei), r.late_count) for r in rows}


def test_closed_hours_and_late_transfers(spark, tmp_path):
    folder = str(tmp_path)
    deliver(spark, folder, 0, [0, 5, HOUR, 3 * HOUR - 1])
    assert volumes(spark, folder) == {}
    deliver(spark, folder, 1, [3, 3 * HOUR])  # reaches two hours after the end of hour 0
    assert volumes(spark, folder) == {0: (3, 3, 0)}
    deliver(spark, folder, 2, [7, HOUR + 1, 4 * HOUR - 1])
    assert volumes(spark, folder) == {0: (3, 3, 1)}
    deliver(spark, folder, 3, [40 * HOUR])
    assert volumes(spark, folder) == {0: (3, 3, 1), 1: (2, 2, 0), 2: (1, 1, 0), 3: (2, 2, 0)}
    deliver(spark, folder, 4, [20 * HOUR])  # an hour of which all transfers are late
    for _ in range(2):
        hourly.close_remaining_hours(spark, f"{folder}/out")
        assert volumes(spark, folder) == {0: (3, 3, 1), 1: (2, 2, 0), 2: (1, 1, 0), 3: (2, 2, 0), 20: (0, 0, 1), 40: (1, 1, 0)}
    late = hourly.read_late_transfers(spark, f"{folder}/out", TABLES["transactions"]).collect()
    assert sorted(r.block_timestamp for r in late) == [7, 20 * HOUR]


def test_a_batch_that_failed_midway_is_repeated(spark, tmp_path, monkeypatch):
    """The second batch stops after it has published its hours, and runs again from the checkpoint."""
    folder, write = str(tmp_path), hourly._write
    deliver(spark, folder, 0, [0, HOUR])

    def stop(rows, out, table, batch):
        write(rows, out, table, batch)
        if table == "hours":
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(hourly, "_write", stop)
    try:
        deliver(spark, folder, 1, [1, 9 * HOUR])
        raise AssertionError("the batch should have failed")
    except Exception as stopped:
        assert "stopped for the test" in str(stopped)
    monkeypatch.setattr(hourly, "_write", write)
    deliver(spark, folder, 2, [2])
    assert volumes(spark, folder) == {0: (2, 2, 1), 1: (1, 1, 0)}


def test_a_batch_without_late_transfers_is_read_once(spark, tmp_path):
    """Counts the made-up transfers each time they are read."""
    folder, read = str(tmp_path), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda t: read.add(1) or t, "long")
    for number, (times, reads) in enumerate([([0, 5, HOUR], 1), ([HOUR + 1, 9 * HOUR], 1), ([10 * HOUR, 2, 9 * HOUR], 2)]):
        before = read.value
        rows = [(number, "a", "b", Decimal(1), 1, 1, t) for t in times]
        spark.createDataFrame(rows, TABLES["transactions"]).coalesce(1).write.parquet(f"{folder}/in/{number}")
        stream = spark.readStream.schema(TABLES["transactions"]).option("recursiveFileLookup", True).parquet(f"{folder}/in")
        stream = stream.withColumn("block_timestamp", counted("block_timestamp"))
        hourly.start_hourly_volume(stream, f"{folder}/out", f"{folder}/checkpoint", delay=2 * HOUR).awaitTermination()
        assert read.value - before == reads * len(times)
    assert volumes(spark, folder) == {0: (2, 2, 1), 1: (2, 2, 0)}


def test_transfers_without_a_time_or_value(spark, tmp_path):
    """Made-up: one without a time is left out, one without a value counts, and so does each of two equal ones."""
    folder = str(tmp_path)
    for number, rows in enumerate([[(None, 1), (0, None), (HOUR, 2), (HOUR, 2)], [(HOUR, None), (9 * HOUR, 1)]]):
        rows = [(number, "a", "b", wei and Decimal(wei), 1, 1, t) for t, wei in rows]
        spark.createDataFrame(rows, TABLES["transactions"]).write.parquet(f"{folder}/in/{number}")
        stream = spark.readStream.schema(TABLES["transactions"]).option("recursiveFileLookup", True).parquet(f"{folder}/in")
        hourly.start_hourly_volume(stream, f"{folder}/out", f"{folder}/checkpoint", delay=2 * HOUR).awaitTermination()
    assert volumes(spark, folder) == {0: (1, 0, 0), 1: (3, 4, 0)}
