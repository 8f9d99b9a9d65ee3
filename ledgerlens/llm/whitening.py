"""Whiten embedding vectors: uncorrelated components of unit variance.

Vectors that are equal on an integer grid are grouped first, and each different one
enters the fit once, weighted by how often it occurs.  Tasks multiply their centred
vectors to one matrix each and add those up row by row, so only a matrix of the
vectors' own dimension reaches the driver, however many vectors there are.  Each
different vector is whitened once and joined back to the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import add_rows, matrix
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

COMPONENTS = 8
GRID = 1024
OFFSET = 100_000
# Entries of this size or more leave no room for exact integer sums; they count as not finite.
LARGEST = float(2**32)
# Eigenvalues below this share of all variance are rounding errors of components that do not vary.
NO_VARIANCE = 1e-12


def on_grid(vector: Column) -> Column:
    """Each entry c of a vector as the integer floor(1024 c) + 100000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + OFFSET)


def covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of ``vectors`` (columns x: array of numbers, n: how often it counts) around ``mean``, divisor ``count``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch["x"]) - mean
            total += (centred * batch["n"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": range(len(mean)), "row": total.tolist()})

    parts = vectors.select("x", "n").mapInArrow(products, "at long, row array<double>")
    rows = parts.repartition("at").mapInArrow(add_rows, "at long, row array<double>").collect()
    return np.array([r.row for r in sorted(rows)]) / count


def _squared_distance(x: np.ndarray, sums: np.ndarray, count: int) -> list[Decimal]:
    """Exact sum over the entries of (count * x - sums)^2 for each row."""
    fits = int(np.abs(x).max(initial=0)) * count < 2**62
    gap = (x if fits else x.astype(object)) * count - sums
    if fits and np.abs(gap).max(initial=0) < 2**31 / np.sqrt(2 * len(sums)):
        return [Decimal(int(v)) for v in (gap * gap).sum(axis=1)]
    return [Decimal(sum(v * v for v in row)) for row in gap.tolist()]


def whiten(rows: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of each row of ``rows`` (vec_id, vector).

    ``whitened`` and ``explained`` are arrays with an entry for each of the leading
    ``components``.  The fit counts a vector as often as it occurs, or once if
    ``count_copies`` is false; ``n`` is the number it counted.  ``deviation`` is the
    exact sum over dimensions of (n x - S)^2, S the sums that were fitted, and
    ``identity_error`` the largest entry by which the covariance of the whitened
    vectors differs from the identity.

    Left out are vectors that are NULL or empty, hold a NULL, non-finite or huge
    entry, or are not as long as most (of two lengths equally frequent, the greater
    counts).  NULL and repeated ids stay as they are.  A component along which the
    vectors do not vary has NULL in ``whitened``.
    """
    spark = rows.sparkSession
    usable = F.size("vector") > 0
    usable &= F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < LARGEST))
    found = rows.select("vec_id", F.when(usable, on_grid(F.col("vector"))).alias("x")).filter("x IS NOT NULL")
    lengths = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    found = found.filter(F.size("x") == lengths["size"])
    distinct = write_and_read(spark, found.groupBy("x").agg(F.count("*").alias("n")), "vectors")
    fit = distinct if count_copies else distinct.withColumn("n", F.lit(1).cast("long"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            yield pa.RecordBatch.from_pydict({"at": [0], "row": [[int(n.sum()), *(n @ matrix(batch["x"])).tolist()]]})

    kind = "at long, row array<long>"
    count, *sums = fit.mapInArrow(totals, kind).repartition("at").mapInArrow(add_rows, kind).first()["row"]
    sums = np.array(sums)
    mean = sums / count
    spread = covariance(fit, mean, count)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    trace = float(np.trace(spread))
    varies = values > NO_VARIANCE * max(trace, 1e-300)
    to_unit = axes[:, varies] / np.sqrt(values[varies])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["n"], pa.array(_squared_distance(x, sums, count), pa.decimal128(38, 0)), pa.array(list((x - mean) @ to_unit), pa.list_(pa.float64()))],
                ["x", "n", "deviation", "whitened"],
            )

    once = write_and_read(spark, fit.mapInArrow(project, "x array<long>, n long, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = 0.0
    if varies.any():
        unit = covariance(once.select(F.col("whitened").alias("x"), "n"), np.zeros(int(varies.sum())), count)
        error = float(np.abs(unit - np.eye(len(unit))).max())
    shares = [float(v) / trace if known else 0.0 for v, known in zip(values, varies)]
    missing = F.array_repeat(F.lit(None).cast("double"), int((~varies).sum()))
    once = once.select("x", "deviation", F.concat("whitened", missing).alias("whitened"))
    return found.join(broadcast_if_small(once), "x").select(
        "vec_id", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares)).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and leading component: its whitened value, and how well the whole fit holds.

    ``deviation`` is NULL where it exceeds a long; ``exact_deviation`` always holds it.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    parts = whiten(rows).select("vec_id", "n", "deviation", "identity_error", each)
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error",
        F.col("deviation").alias("exact_deviation"),
    )
