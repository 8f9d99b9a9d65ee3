"""Joins with a size check before anything is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Estimated bytes that a side may hold and still be shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def _width(name: str, kind: DataType) -> Column:
    """Estimated bytes of a value: text by its length, nested values by their printed length, others 8."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.length(column.cast("string")), F.lit(0)) + 16
    return F.lit(8)


def estimated_bytes(df: DataFrame) -> int:
    """Rows of ``df`` times their estimated width, in one distributed aggregation."""
    widths = [_width(f.name, f.dataType) for f in df.schema.fields]
    return df.select(sum(widths, F.lit(8)).cast("long").alias("width")).agg(F.sum("width")).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is found to hold at most ``max_bytes``.

    The check reads ``df`` once, so give it a table that has been written or is
    cheap to compute.  Beyond the bound the plain DataFrame is returned and Spark
    plans a shuffle join, in which adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
