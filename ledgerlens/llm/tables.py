"""Readers and small helpers that the training-text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read

# Words are runs of anything but the six ASCII white-space characters; bytes.split() cuts UTF-8 text the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def written_once(docs: DataFrame, label: str, **computed: Column) -> DataFrame:
    """``docs`` written once with ``computed`` columns: each row whole in ``row``, so that no names clash, and its number ``at``.

    Costly columns are then computed once however often they are read, and a row
    can be told from others that look the same.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(whole, F.monotonically_increasing_id().alias("at"), *(c.alias(name) for name, c in computed.items()))
    return write_and_read(docs.sparkSession, rows, label)


def in_small_batches(operator: Callable[..., DataFrame], rows: int = 2000) -> Callable[..., DataFrame]:
    """Let Spark hand at most ``rows`` rows at a time to Python in the jobs that ``operator(docs, ...)`` runs.

    Spark and Python each hold a whole batch per task, and texts are much wider
    than the rows that Spark's default is made for.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = conf.get(key)
        conf.set(key, str(min(int(before), rows) if int(before) > 0 else rows))
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(key, before)

    return run


def codes_of(words: list[bytes]) -> np.ndarray:
    """64-bit codes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``size`` bytes; one longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto
        del batch
        pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the arrays ``row`` that have the same ``at``; rows of one ``at`` must come to one task."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, row in zip(batch["at"].to_pylist(), matrix(batch["row"])):
            held[at] = held[at] + row if at in held else row.astype(np.result_type(row, np.int64))
    if held:
        yield pa.RecordBatch.from_pydict({"at": list(held), "row": [r.tolist() for r in held.values()]})
