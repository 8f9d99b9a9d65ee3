"""Heavy hitters without shuffling the long tail.

``DataFrame.stat.freqItems`` runs the frequent-element counter of Karp,
Schenker and Papadimitriou in every task, keeping at most ``1 / support``
counters, and merges those summaries: every key holding more than
``support`` of the rows is among the candidates it returns (some others may
be too).  The candidates, a bounded handful, are then counted exactly with a
broadcast semi-join: only rows of candidate keys reach the aggregation, and
partial aggregation folds even a key holding a third of all rows into one
row per task.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, support: float | None = None) -> DataFrame:
    """Keys of ``column`` with at least ``share`` of all rows: key, est_count (the exact count).

    ``support`` (default 90% of ``share``) sets the sketch's size, at most
    ``1 / support`` counters per task; it must stay below ``share`` so that no
    qualifying key can be missed.  NULL keys count in the row total but are
    never returned.
    """
    support = support if support is not None else 0.9 * share
    if not 1e-4 <= support < share <= 1:
        raise ValueError("need 1e-4 <= support < share <= 1")
    keys = df.select(F.col(column).cast("string").alias("key"))
    found = keys.stat.freqItems(["key"], support).first()[0]
    candidates = [k for k in found if k is not None]
    if not candidates:
        return keys.limit(0).select("key", F.lit(None).cast("double").alias("est_count"))
    total = df.count()
    # At most 1 / support candidate keys: a bounded broadcast.
    wanted = F.broadcast(df.sparkSession.createDataFrame([(k,) for k in candidates], "key string"))
    counts = keys.join(wanted, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select("key", F.col("n").cast("double").alias("est_count"))
