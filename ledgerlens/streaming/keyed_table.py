"""An upsert table for streaming results: a log of per-batch changes plus snapshots.

Layout under the table folder:

* ``changes/epoch=<batch id>``: the rows a micro-batch changed;
* ``snapshots/epoch=<batch id>``: the whole table as of that batch, written
  every few batches;
* ``snapshot_log/epoch=<batch id>``: a one-row marker, written after its
  snapshot is complete.

Every write overwrites its own batch folder, so a replayed batch rewrites
the same rows (exactly once), and a batch costs what it changed.  The
current table is, per key, the row of the latest batch among the newest
complete snapshot and the changes after it.  Only these folders are opened,
so a read touches one snapshot and a bounded number of change folders
however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_EVERY = 20


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])


def later_epochs(epoch: int) -> list[str]:
    """Path patterns that match the numbers above ``epoch`` and no others."""
    digits = str(epoch)
    longer = "[1-9]" + "[0-9]" * len(digits) + "*"
    return [longer] + [f"{digits[:i]}[{int(d) + 1}-9]" + "[0-9]" * (len(digits) - i - 1) for i, d in enumerate(digits) if d < "9"]


def _read_epochs(spark: SparkSession, folder: str, schema: T.StructType, epochs: str = "*") -> DataFrame | None:
    try:
        df = spark.read.schema(_with_epoch(schema)).option("basePath", folder).parquet(f"{folder}/epoch={epochs}")
        df.schema  # resolves the path now, so a missing folder is reported here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_changes(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows; safe to repeat for the same batch."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/changes/epoch={epoch_id}")


def _latest_snapshot(spark: SparkSession, path: str, before: int | None) -> int | None:
    marker = T.StructType([T.StructField("done", T.BooleanType())])
    log = _read_epochs(spark, f"{path.rstrip('/')}/snapshot_log", marker)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("epoch") < before)
    return log.agg(F.max("epoch")).first()[0]


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """Per key, the row written by the latest batch (up to batch ``upto``, when given)."""
    base = path.rstrip("/")
    before = None if upto is None else upto + 1
    return _current(spark, base, keys, schema, _latest_snapshot(spark, base, before), upto)


def _current(
    spark: SparkSession, base: str, keys: Sequence[str], schema: T.StructType, snap_epoch: int | None, upto: int | None
) -> DataFrame:
    parts = []
    changes = _read_epochs(spark, f"{base}/changes", schema, "*" if snap_epoch is None else f"{{{','.join(later_epochs(snap_epoch))}}}")
    if changes is not None:
        if upto is not None:
            changes = changes.where(F.col("epoch") <= upto)
        parts.append(changes)
    if snap_epoch is not None:
        parts.append(_read_epochs(spark, f"{base}/snapshots", schema, str(snap_epoch)))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def maybe_snapshot(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, epoch_id: int, every: int = SNAPSHOT_EVERY
) -> None:
    """Every ``every`` batches, write the whole table as of this batch, then its marker."""
    if every <= 0 or (epoch_id + 1) % every:
        return
    base = path.rstrip("/")
    # The base snapshot is strictly older than this batch, so a replayed batch
    # never reads the folder it is rewriting.
    current = _current(spark, base, keys, schema, _latest_snapshot(spark, base, epoch_id), epoch_id)
    current.write.mode("overwrite").parquet(f"{base}/snapshots/epoch={epoch_id}")
    spark.createDataFrame([(True,)], "done boolean").coalesce(1).write.mode("overwrite").parquet(
        f"{base}/snapshot_log/epoch={epoch_id}"
    )
