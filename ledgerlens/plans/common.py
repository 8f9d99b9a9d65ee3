"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import write_and_read


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one result feeds several outputs (a report and the returned
    rows): it is computed once, survives lost executors, and cuts lineage.
    """
    return write_and_read(spark, df, label)
