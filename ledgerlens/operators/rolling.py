"""Trailing means over the last N rows of a globally ordered series.

A window with ``rowsBetween(1 - N, 0)`` and no partition key sends every row
to one task and costs rows x N.  Prefix sums spread the work instead:

1. Identical rows are collapsed into one group row with a count (partial
   aggregation, so even a huge run of copies costs one row per task).
2. Group rows are range-partitioned on the order key.  Their keys are
   distinct, so the ranges balance however skewed the time axis is.
3. Within each range, a window counts the rows so far.  The result is written
   to the shared folder once, which fixes the range each group fell in and cuts
   the lineage; the counts of whole ranges (one row per range) then give every
   row its global index.
4. Groups expand back to rows; one with very many copies is first cut into
   chunks that are spread over tasks.  The indexed rows are dealt to blocks of
   consecutive rows, each led by a copy of the N rows before it.  Within a block
   the window sum at row ``i`` is the running sum there less the one N rows back.

No sum ever spans more than one block and the N rows before it, and sums are exact
decimals, so the subtraction loses nothing.  A NULL value voids every window
holding it, as in pandas' ``rolling(N).mean()``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read

# Copies of one row expanded by a single task before the expansion is spread out.
EXPAND_CHUNK = 100_000


def ranged_running_counts(groups: DataFrame, order: Sequence[Column], parts: int) -> DataFrame:
    """Group rows range-partitioned on the order key, with the number of rows so far in their range.

    The only shuffles are the range partitioning and a hash exchange on the
    range id; no step gathers the series into one partition.
    """
    local = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = groups.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id())
    return ranged.withColumn("_le", F.sum("_c").over(local))


def trailing_means(
    df: DataFrame,
    *,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    n: int,
    finish: Mapping[str, Callable[[Column], Column]] | None = None,
    keep: Sequence[str] = (),
    partitions: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Row index, kept columns and a trailing mean per entry of ``sums``.

    Rows are ordered by ``order_by``, then by the averaged values; rows equal
    on all of these are interchangeable.  ``sums`` maps an output name to an
    exact DECIMAL expression.  Sums must fit it over ``block_rows`` + ``n`` rows
    (default: 100,000 or four times ``n``, whichever is more).
    ``finish`` maps an output name to a function from the exact window sum to
    the mean; the default divides the sum, as a double, by N.  ``keep``
    columns are carried to the output and must not split identical rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if not sums:
        raise ValueError("nothing to average")
    spark: SparkSession = df.sparkSession
    finish = dict(finish or {})
    names = list(sums)
    vals = [f"_v_{name}" for name in names]
    keys = list(dict.fromkeys([*order_by, *keep]))
    order = [F.col(c).asc_nulls_last() for c in [*order_by, *vals]]
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    rows = df.select(*[F.col(c) for c in keys], *[sums[name].alias(f"_v_{name}") for name in names])
    groups = rows.groupBy(*keys, *vals).agg(F.count(F.lit(1)).alias("_c"))

    # Written once: the range ids stay fixed for every later use.
    counted = write_and_read(spark, ranged_running_counts(groups, order, parts), "rolling-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("_range").agg(F.max("_le").alias("_rn"))
    # One row per range: as many rows as shuffle partitions.
    offsets = F.broadcast(sizes.select("_range", F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on")))
    starts = counted.join(offsets, "_range").withColumn("_s", F.col("_on") + F.col("_le") - F.col("_c"))

    # Expand groups to rows; big groups go out in chunks spread over tasks.
    small = starts.where(F.col("_c") <= EXPAND_CHUNK).withColumn(
        "_j", F.explode(F.sequence(F.lit(1), F.col("_c").cast("int")))
    )
    big = (
        starts.where(F.col("_c") > EXPAND_CHUNK)
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / F.lit(EXPAND_CHUNK)).cast("int"))))
        .repartition(parts, *keys, "_k")
        .withColumn(
            "_j",
            F.explode(
                F.sequence(
                    F.col("_k") * EXPAND_CHUNK + 1,
                    F.least(F.col("_c"), (F.col("_k") + 1) * EXPAND_CHUNK).cast("int"),
                )
            ),
        )
        .drop("_k")
    )
    expanded = small.unionByName(big)
    rows = expanded.select((F.col("_s") + F.col("_j")).alias("row_index"), *[F.col(c) for c in keep], *vals)
    size = max(block_rows or max(4 * n, 100_000), n)
    own = F.floor((F.col("row_index") - 1) / F.lit(size))
    leads_next = F.col("row_index") > (own + 1) * size - n
    blocks = F.explode(F.when(leads_next, F.array(own, own + 1)).otherwise(F.array(own))).alias("_block")
    dealt = rows.select("*", blocks)

    series = Window.partitionBy("_block").orderBy("row_index")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.select(
        "*",
        *[F.coalesce(F.sum(f"_v_{name}").over(so_far), F.lit(0)).alias(f"_p_{name}") for name in names],
        *[F.count(f"_v_{name}").over(so_far).alias(f"_n_{name}") for name in names],
    )
    out = [F.col("row_index"), *[F.col(c) for c in keep]]
    for name in names:
        inside = lambda column: F.col(column) - F.coalesce(F.lag(column, n).over(series), F.lit(0))
        to_mean = finish.get(name, lambda s: s.cast("double") / F.lit(float(n)))
        out.append(F.when(inside(f"_n_{name}") == n, to_mean(inside(f"_p_{name}"))).alias(name))
    return running.select("_block", *out).where(F.col("_block") == own).drop("_block")
