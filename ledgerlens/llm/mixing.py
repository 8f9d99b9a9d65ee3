"""Mix sources to target weights with the cube method.

A source's target divided by its size says how often each of its documents should
appear on average: so many times for certain, and once more with the fraction left
over as probability.  The cube method draws that one more so that the sample's
number of documents and of words stay what the probabilities promise: it moves the
probabilities of a few documents at a time along the directions that change neither
total, until each is 0 or 1.  What is left over per block, two documents at most,
goes on to a next round.  In the last round a source's dozen largest documents are
kept back, and settled together with what is left so that its words fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, word_count, written_once
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MOST_COPIES = 2
LANDING_ROWS = 12
SLACK = 0.001


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``rows`` and ``target`` of each source of ``sizes`` (source, size).

    Sources in code-point order, NULL last, weigh WEIGHTS in turn and share
    BUDGET_PERCENT of all sizes.  None gets more than MOST_COPIES times its size;
    the excess is shared by the others' weights.  Sorting the sources by the share
    at which they reach their limit finds the common share in one pass; the global
    windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (nth % len(WEIGHTS) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    open_budget = F.sum("source_size").over(everything) * BUDGET_PERCENT / 100 - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = open_budget / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = limits.withColumn("share", F.when(share * F.col("weight") <= F.col("most"), share))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.max("share").over(everything) * F.col("weight"), F.col("most")).cast("double"))
    return shared.select("source", "source_size", "rows", target.alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chance`` to 0 or 1 for all but at most two rows, keeping its sum and its sum weighted by ``size``."""
    chance = chance.tolist()
    size, draws = size.tolist(), rng.random(len(chance) + 1).tolist()
    active: list[int] = []
    for i, draw in enumerate([*draws[:-1]]):
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (size[k] for k in active)
        step = (c - b, a - c, b - a) if (a, b) != (b, c) else (1, -1, 0)
        up = min((1 - chance[k]) / s if s > 0 else chance[k] / -s for k, s in zip(active, step) if s)
        down = min(chance[k] / s if s > 0 else (1 - chance[k]) / -s for k, s in zip(active, step) if s)
        move = up if draw * (up + down) < down else -down
        for k, s in zip(active, step):
            chance[k] += move * s
            if min(chance[k], 1 - chance[k]) < 1e-9:
                chance[k] = round(chance[k])
        active = [k for k in active if 0 < chance[k] < 1]
    return np.array(chance)


def landing(chance: np.ndarray, size: np.ndarray, slack: float = 0.0) -> np.ndarray:
    """Settle a dozen rows or so: of the choices that miss the promised words by ``slack`` at most, that closest in number.

    If all miss them by more, the one that misses them least.
    """
    choices = (np.arange(1 << len(chance))[:, None] >> np.arange(len(chance))) & 1
    words, number = np.abs((choices - chance) @ size), np.abs(choices.sum(axis=1) - chance.sum())
    return choices[np.lexsort((words, number, np.maximum(words, slack)))[0]].astype(float)


def _draw(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "size", "doc_id"], ignore_index=True)
        open_ = np.flatnonzero((rows["chance"] > 0) & (rows["chance"] < 1))
        chance, size = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy(float)
        # In the last round the largest documents wait for the landing: nothing smaller could make up for one of them.
        moved = open_[np.argsort(-size[open_], kind="stable")[LANDING_ROWS:]] if last else open_
        moved.sort()
        seed = [len(open_), int(rows["draw"].iloc[0]) & 0x7FFFFFFF]
        chance[moved] = flight(chance[moved], size[moved], np.random.default_rng(seed))
        left = np.flatnonzero((chance > 0) & (chance < 1))
        if last and len(left):
            chance[left] = landing(chance[left], size[left], SLACK * rows["target"].iloc[0])
        return rows.assign(chance=chance)

    return run


def mix_sources(docs: DataFrame, block: int = 10_000, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``copies`` (0 to 2) of each row of ``docs`` (doc_id, source, size).

    The same rows get the same copies in every run, however they are partitioned.
    Rows with a NULL source form a source; NULL or repeated ids and repeated rows
    take part like others; documents without words are taken 0 times.  Sources
    of any size are drawn in blocks of about ``block`` rows.  Columns named in
    ``also`` stay with their rows.
    """
    spark = docs.sparkSession
    sizes = write_and_read(spark, docs.select("doc_id", "source", "size", *also), "mix-sizes")
    targets = write_and_read(spark, source_targets(sizes), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.col("source").eqNullSafe(F.col("of"))
    rows = sizes.join(broadcast_if_small(targets.withColumnRenamed("source", "of")), same).drop("of")
    rows = rows.withColumns({"sure": F.floor(rate).cast("int"), "chance": F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0), "draw": F.xxhash64("doc_id", "size")})
    done, most = None, targets.agg(F.max("rows")).first()[0] or 0
    while True:
        last = most <= block
        blocks = F.ceil(F.col("rows") / block) if done is None else F.lit(-(-most // block))
        rows = rows.withColumn("block", F.pmod("draw", blocks))
        drawn = write_and_read(spark, rows.groupBy("source", "block").applyInPandas(_draw(last), rows.schema), "mix-drawn")
        settled = drawn.filter("chance IN (0, 1)")
        done = settled if done is None else done.union(settled)
        if last:
            break
        rows = drawn.filter("chance NOT IN (0, 1)")
        most = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    copies = F.when(F.col("size") > 0, F.col("sure") + F.col("chance").cast("int")).otherwise(0)
    return done.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"), *also)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source and more) with each row as often as the mix takes it, also where ids are missing or repeated."""
    rows = written_once(docs, "mix-rows", size=word_count(F.col("text")))
    taken = mix_sources(rows.select("row.doc_id", "row.source", "size", "at"), also=["at"]).filter("copies > 0")
    taken = write_and_read(docs.sparkSession, taken.select("at", "copies"), "mix-taken")
    mixed = rows.join(broadcast_if_small(taken), "at")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes of it."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
