"""The ledger tables, read with declared schemas.

A table lives at ``<tables_dir>/<name>.parquet``, a file or a folder of part
files.  Reading with a declared schema skips inference, and Catalyst still
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One ledger table as a batch DataFrame."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


DEFAULT_FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """One ledger table as a stream of its files, in arrival order.

    A file stream source watches a folder.  A table stored as a single file is
    watched through its parent folder, filtered to that file's name.  At most
    ``files_per_batch`` files enter one micro-batch, so a backlog is worked
    off in bounded batches.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocks")


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contracts")


def scam_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scam_registry")


def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_prices")


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_lines")
