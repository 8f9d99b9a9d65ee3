"""Text results that later jobs read back.

Three formats pass results between jobs:

* keyed TSV: a double-quoted key, a tab and a value (``"0xab.."\t1234``);
  an empty key stands for NULL;
* CSV with a header, for time series that are smoothed or plotted later;
* headerless CSV, for normalised records.

Writers keep every digit (decimals are written as plain text) and never trim
white space; readers take a declared schema and fail on a malformed line
instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def keyed_tsv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One text line per row: the key in double quotes, a tab, the value.

    Nothing is escaped, so a key may hold quotes, tabs or carriage returns
    but not a line break.
    """
    return df.select(
        F.format_string('"%s"\t%s', F.coalesce(F.col(key), F.lit("")), F.col(value).cast("string")).alias("value")
    )


def write_keyed_tsv(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write keyed TSV lines as text files at ``path``."""
    keyed_tsv_lines(df, key, value).write.mode(mode).text(path)


# A keyed line: the key between the first and the last '"' before the final tab, then the value.
KEYED_LINE = r'(?s)^"(.*)"\t([^\t]*)$'


def read_keyed_tsv(
    spark: SparkSession, path: str, key: str, value: str, value_type: T.DataType
) -> DataFrame:
    """Keyed TSV back as (key, value) with the declared value type.

    Only the outer quotes are stripped, so a key that itself holds quotes or
    tabs comes back as written; an empty key means NULL.  A line that is not
    keyed TSV, or a value that does not parse as ``value_type``, fails the
    read instead of being dropped.
    """
    line = F.col("value")
    matches = line.rlike(KEYED_LINE)
    key_text = F.regexp_extract(line, KEYED_LINE, 1)
    value_text = F.regexp_extract(line, KEYED_LINE, 2)
    parsed = value_text.try_cast(value_type)
    good = matches & (parsed.isNotNull() | (value_text == F.lit("null")))
    failure = F.raise_error(F.concat(F.lit("not a keyed TSV line: "), line))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.when(good, F.nullif(key_text, F.lit(""))).otherwise(failure).cast("string").alias(key),
        F.when(good, parsed).otherwise(failure).cast(value_type).alias(value),
    )


def _csv_writer(df: DataFrame, header: bool, mode: str):
    return (
        df.write.mode(mode)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", NTZ_FORMAT)
    )


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", rows_per_file: int = 0) -> None:
    """CSV part files, white space kept and every decimal place written; ``rows_per_file`` limits their rows."""
    _csv_writer(df, header, mode).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, multiline: bool = False
) -> DataFrame:
    """A CSV folder with a declared schema; a malformed line fails the read.

    Quotes inside values are doubled, as the writer writes them.  Free text
    that may hold line breaks needs ``multiline``, which reads each file in
    one task, so it suits small report files, not large series.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .csv(path)
    )


def route_mixed_line(line: Column) -> tuple[Column, Column, Column]:
    """Classify a line of a mixed total/contract input by its shape.

    Exactly two tab-separated fields make a total (quoted key, exact wei);
    otherwise exactly five comma-separated fields make a contract listing
    (its first field); anything else is dropped.  Returns (kind, address,
    total_wei), kind being 'total', 'contract' or NULL.
    """
    from ledgerlens.functions.parsing import int_field

    tabs = F.split(line, "\t", -1)
    commas = F.split(line, ",", -1)
    is_total = F.size(tabs) == 2
    is_contract = ~is_total & (F.size(commas) == 5)
    kind = F.when(is_total, F.lit("total")).when(is_contract, F.lit("contract"))
    address = F.when(is_total, F.btrim(F.get(tabs, 0), F.lit('"'))).when(is_contract, F.get(commas, 0))
    total = F.when(is_total, int_field(F.get(tabs, 1), "decimal(38,0)"))
    return kind, address, total


def write_series(df: DataFrame, columns: list[str], path: str, time_col: str | None = None, mode: str = "errorifexists") -> None:
    """Chosen columns as CSV with a header, sorted by ``time_col`` when given.

    The sort is a range-partitioned global sort: part files are in time order
    and no single task holds the series.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    out = df.select(*columns)
    if time_col is not None:
        if time_col not in columns:
            raise ValueError("the time column must be one of the written columns")
        out = out.orderBy(time_col)
    write_csv(out, path, mode=mode)


def read_series(
    spark: SparkSession, path: str, schema: T.StructType, time_col: str, time_format: str | None = None, sep: str = ","
) -> DataFrame:
    """A delimited time series with a header, its time column parsed.

    ``time_col`` is read as text and parsed with ``time_format``: a
    'yyyy-MM' month becomes its first day, 'yyyy-MM-dd' a date, anything else
    a timestamp without zone; with no format, ISO text becomes a timestamp
    without zone.  Other columns take the declared schema.
    """
    fields = [T.StructField(f.name, T.StringType()) if f.name == time_col else f for f in schema.fields]
    raw = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if time_format in ("yyyy-MM", "yyyy-MM-dd"):
        parsed = F.to_date(F.col(time_col), time_format)
    elif time_format:
        parsed = F.to_timestamp_ntz(F.col(time_col), F.lit(time_format))
    else:
        parsed = F.to_timestamp_ntz(F.col(time_col))
    return raw.withColumn(time_col, parsed)
