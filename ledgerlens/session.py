"""Where jobs put the files they write for themselves.

Round trips, exports and streaming checkpoints need a folder that every
executor can reach.  The cluster names one in ``spark.checkpoint.dir``; jobs
read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (ValueError otherwise).  A local-mode session
    runs on one machine, so there a private temporary folder is created and
    made the context's checkpoint folder when none is set.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder, for one run of one job."""
    return f"{work_dir(spark)}/ledgerlens/{label}-{uuid.uuid4().hex}"


def write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh shared folder and read it back.

    This cuts lineage in one pass (a DataFrame checkpoint of an uncached plan
    computes it twice), survives lost executors, and keeps any column computed
    during the write, such as a partition id, fixed from then on.
    """
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_as(df: DataFrame, path: str, write: Callable[[DataFrame, str], None] | None = None) -> None:
    """Save ``df`` under a name of the caller's: a folder that keeps every version and says which is the newest.

    Readers see the old version until the new one is complete, and a failed
    write changes nothing.  Old versions stay until someone removes them.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (write or (lambda rows, to: rows.write.parquet(to)))(df, f"{path}/data/{version}")
    df.sparkSession.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{path}/versions")


def saved_path(spark: SparkSession, path: str) -> str:
    """The folder that holds the newest version of what was saved under a name."""
    newest = spark.read.schema("version string").parquet(f"{path}/versions").selectExpr("max(version)").first()[0]
    return f"{path}/data/{newest}"
