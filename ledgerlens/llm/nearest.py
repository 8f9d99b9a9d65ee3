"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lengthened by one component that makes all of them equally long; then
the largest inner product is the smallest distance, and the triangle inequality
holds.  Each vector is filed under its nearest pivot and its distance from it.
Sorted so, runs of vectors form annuli around the pivots.  A query first searches
the annulus that it lies in, which gives it k scores to beat; then it goes on to
the other annuli, but only to those whose distance bounds allow a better score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

PIVOT_SAMPLE = 4096  # vectors that the pivots are chosen from


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from all before."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if far.max() <= 0:
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def lengthen(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that brings each vector to the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _file(pivots: np.ndarray, longest: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = lengthen(_matrix(rows["vector"]), longest)
                distance = np.sqrt(np.maximum(0, longest + (pivots**2).sum(axis=1) - 2 * x @ pivots.T))
                yield rows.assign(pivot=distance.argmin(axis=1).astype(np.int32), distance=distance.min(axis=1))

    return run


def _blocks(rows_each: int):
    """Bundle sorted vectors in annuli of up to ``rows_each``, never over two pivots."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.reset_index(drop=True)
            nth = rows.groupby("pivot").cumcount() // rows_each
            out = [(int(p), g["distance"].iloc[0], g["distance"].iloc[-1], g["id"].tolist(), _matrix(g["vector"]).astype(np.int64).tobytes()) for (p, _), g in rows.groupby(["pivot", nth])]
            yield pd.DataFrame(out, columns=["pivot", "near", "far", "ids", "vectors"])

    return run


def _search(k: int, width: int):
    """The k best of a block for each query of another."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                read = lambda x: np.frombuffer(x, np.int64).reshape(-1, width)
                queries, vectors = read(row.q_vectors), read(row.vectors)
                small = max(np.abs(queries).max(), np.abs(vectors).max()) ** 2 * width < 2**53  # floats are exact and faster
                scores = (queries.astype(float) @ vectors.astype(float).T).astype(np.int64) if small else queries @ vectors.T
                ids = np.asarray(row.ids)
                by_id = np.argsort(ids, kind="stable")
                best = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :k]]
                n = best.shape[1]
                yield pd.DataFrame({"query": np.repeat(np.asarray(row.q_ids), n), "id": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_distinct(vectors: DataFrame, queries: DataFrame, k: int, width: int, pivots: int, rows_each: int) -> DataFrame:
    """``query``, ``id``, ``score``: the k best ``vectors`` (id, vector) for each of the ``queries`` (id, vector), a subset of them."""
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(vectors.agg(F.max(squares)).first()[0])
    sample = np.array([r.vector for r in vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).collect()], float)
    centres = choose_pivots(lengthen(sample, longest), pivots)
    file = _file(centres, longest)

    def index(rows: DataFrame, each: int) -> DataFrame:
        filed = rows.mapInPandas(file, "id long, vector array<long>, pivot int, distance double")
        filed = filed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
        blocks = filed.mapInPandas(_blocks(each), "pivot int, near double, far double, ids array<long>, vectors binary")
        return write_and_read(spark, blocks.withColumn("block", F.monotonically_increasing_id()), "nearest-index")

    annuli = index(vectors, rows_each)
    asking = index(queries, max(1, rows_each // 8)).select(*(F.col(c).alias(f"q_{c}") for c in ("pivot", "near", "far", "ids", "vectors", "block")))
    search = lambda pairs: pairs.select("q_ids", "q_vectors", "ids", "vectors").mapInPandas(_search(k, width), "query long, id long, score long")

    # The annuli that hold the queries themselves give each query scores to beat.
    home = (F.col("pivot") == F.col("q_pivot")) & (F.col("near") <= F.col("q_far")) & (F.col("far") >= F.col("q_near"))
    first = write_and_read(spark, _best(search(asking.join(annuli, home)), k), "nearest-first")
    scores = first.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("score"))
    members = asking.select("q_block", F.explode("q_ids").alias("query"))
    # A NULL score, where there were fewer than k vectors, makes the whole block search everything.
    to_beat = members.join(scores, "query", "left").groupBy("q_block").agg(F.when(F.count("score") == F.count("*"), F.min("score")).alias("to_beat"))

    # How near an annulus comes to a block of queries: all that is known are distances from the two pivots.
    gap = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    gaps = spark.createDataFrame([(i, j, float(g)) for i, row in enumerate(gap) for j, g in enumerate(row)], "q_pivot int, pivot int, gap double")
    apart = F.greatest(F.lit(0.0), F.col("gap") - F.col("q_far") - F.col("far"), F.col("near") - F.col("gap") - F.col("q_far"), F.col("q_near") - F.col("gap") - F.col("far"))
    most = longest - apart * apart / 2
    pairs = asking.select("q_block", "q_pivot", "q_near", "q_far").join(to_beat, "q_block").join(F.broadcast(gaps), "q_pivot").join(annuli.select("block", "pivot", "near", "far"), "pivot")
    pairs = pairs.filter(~F.coalesce((F.col("pivot") == F.col("q_pivot")) & (F.col("near") <= F.col("q_far")) & (F.col("far") >= F.col("q_near")), F.lit(False)))
    pairs = pairs.filter(F.col("to_beat").isNull() | (most + 1e-6 * longest + 1 >= F.col("to_beat"))).select("q_block", "block")
    pairs = write_and_read(spark, pairs, "nearest-pairs")
    rest = search(pairs.join(broadcast_if_small(asking), "q_block").join(annuli, "block"))
    return _best(first.drop("rank").union(rest), k).select("query", "id", "score")


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = 32, rows_each: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k vectors with the largest inner products with each query.

    ``vectors`` has vec_id and vector (whole numbers), ``is_query`` is a condition
    on them, and a query is no candidate for itself.  Ties go to the smaller
    vec_id.  Equal vectors are searched once; of each, only the k + 1 smallest ids
    can be in a result.  Vectors that are NULL or empty or hold a NULL, and rows
    without an id, take no part; a repeated row counts once.  Vectors of different
    lengths are not compared.  Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.filter("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector")
    rows = write_and_read(spark, rows.withColumn("content", F.xxhash64("vector")), "nearest-vectors")
    same = Window.partitionBy("content", "vector").orderBy("vec_id")
    ids = rows.withColumn("nth", F.dense_rank().over(same)).filter(F.col("nth") <= k + 1).distinct()
    ids = write_and_read(spark, ids, "nearest-ids")
    asked = write_and_read(spark, rows.filter(is_query).distinct(), "nearest-queries")
    results = None
    for width in sorted(r[0] for r in asked.select(F.size("vector")).distinct().collect()):
        alike = F.size("vector") == width
        distinct = ids.filter(alike & (F.col("nth") == 1)).select(F.col("vec_id").alias("id"), "vector")
        leaders = ids.filter("nth = 1").join(asked.select("content", "vector").distinct(), ["content", "vector"], "left_semi")
        found = _search_distinct(distinct, leaders.filter(alike).select(F.col("vec_id").alias("id"), "vector"), k + 1, width, pivots, rows_each)
        results = found if results is None else results.union(found)
    if results is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # From different vectors back to ids: of the vectors found, then of the queries.
    leader = ids.filter("nth = 1").select(F.col("vec_id").alias("id"), "content", "vector")
    copies = ids.join(leader, ["content", "vector"]).select("id", "vec_id")
    results = _best(results.join(copies, "id").select("query", F.col("vec_id").alias("id"), "score"), k + 1).select("query", "id", "score")
    who = asked.join(leader.withColumnRenamed("id", "query"), ["content", "vector"]).select("query", F.col("vec_id").alias("query_id"))
    answers = who.join(results, "query").filter("query_id <> id").select(F.col("query_id").alias("query"), "id", "score")
    return _best(answers, k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by inner product in steps of 1/256, of every embedding whose id is divisible by 50."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return top_inner_products(rows.filter(finite).select("vec_id", whole.alias("vector")), "vec_id % 50 = 0")
