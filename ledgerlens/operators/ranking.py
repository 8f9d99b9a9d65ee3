"""Top-k rankings.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its
own k best rows and only those reach the final merge, so no partition ever
holds more than k rows per task.  Per-group rankings use ``row_number`` over a
window, which Spark prefilters with a per-task group limit before the
shuffle.  Ties are broken on the remaining output columns so results are
repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def top_k(df: DataFrame, measure: str, k: int, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``measure``, largest first."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*_order(measure, tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, k: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Up to k rows with the largest ``measure`` within each group."""
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*group).orderBy(*_order(measure, tie_breakers))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rows_at_maximum(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its largest value, ties and copies kept.

    The maximum is one row, so it is broadcast and the filter runs where the
    rows are: no shuffle of the input.
    """
    peak = df.agg(F.max(measure).alias("_peak"))
    return df.join(F.broadcast(peak), F.col(measure) == F.col("_peak"), "left_semi")
