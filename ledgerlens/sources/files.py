"""Export files on storage: raw comma-separated lines, or CSV with a header.

``read_export_lines`` gives the same shape as the ``ledger_lines`` table, so
every raw-line job runs unchanged on a folder of export files.
``read_export_csv`` reads well-formed exports straight into a typed table,
with a declared schema instead of a schema-inference pass over the data.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import TABLES


def read_export_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every line of the text files under ``path``: line_id, file_name, line.

    ``file_name`` is the file's path relative to ``root`` (default: ``path``),
    so a folder holding ``transactions/``, ``contracts/`` and ``blocks/`` keeps
    the prefixes the raw-line jobs route on.  ``line_id`` is unique; a
    trailing carriage return stays part of the line, as in the export.  A file
    outside ``root`` is an error, never a line without a name.
    """
    base = unquote(urlsplit((root or path).replace("%", "%25").replace("?", "%3F").replace("#", "%23")).path).rstrip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    full = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))  # Spark gives the path as an encoded URI
    at = F.locate(base, full)
    outside = F.raise_error(F.concat(F.lit(f"not below {base}: "), full))
    name = F.when(at > 0, F.substring(full, at + len(base), F.length(full))).otherwise(outside)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        name.alias("file_name"),
        F.col("value").alias("line"),
    )


def read_export_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """A headed CSV export of one ledger table, parsed with its declared schema.

    Text comes back as written, white space included; quotes inside it are
    doubled.  Malformed rows fail the read (FAILFAST) rather than being dropped
    quietly, and so does a field with a line break, unless ``multiline`` is set.
    Then each file is read by one task, and its lines must end with a line feed
    alone.  Run dirty exports through ``read_export_lines`` and the raw-line jobs.
    """
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(TABLES)}")
    # Spark takes an absent field for nullValue: one that no text has tells it from a quoted empty text.
    reader = spark.read.schema(TABLES[table]).options(header=True, mode="FAILFAST", quote='"', escape='"', nullValue="\0")
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    # Without column pruning, every field of a row is checked, also those that a job does not use.
    return reader.option("columnPruning", False).csv(path)
