"""How alike rows are to labelled rows, by how often their traits occur among both kinds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import write_and_read

FOLDS = 5
LEVELS = 32
# A level's own counts outweigh the overall share of that level once it holds more rows than this.
SMOOTHING = 5.0


def held_out_likeness(rows: DataFrame, key: str, label: str, traits: list[str]) -> DataFrame:
    """``key``, ``score`` and ``label`` of each of ``rows``; a score above 0.5 means more like the labelled rows than the others.

    ``traits`` are integer columns, cut to the levels 0 to ``LEVELS`` - 1.  For each
    level, the share of labelled rows that have it is compared with the share of
    the others, and a row's comparisons are multiplied.  Rows fall into ``FOLDS``
    parts by their key, and each part is scored by counts of the other parts alone,
    so no row's own label plays a part.  All scores are 0 if no row is labelled or all are.

    Only counts reach Python: at most one for each part, trait, level and label.
    """
    spark = rows.sparkSession
    levels = F.array(*(F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.coalesce(F.col(t), F.lit(0)))).cast("int") for t in traits))
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")
    rows = write_and_read(spark, rows.select(key, F.col(label), fold.alias("fold"), levels.alias("levels")), "likeness-traits")
    found = rows.select(label, "fold", F.posexplode("levels").alias("trait", "level")).groupBy(label, "fold", "trait", "level").count()
    counts = np.zeros((2, FOLDS, len(traits), LEVELS))
    for r in found.collect():
        counts[int(r[0]), r["fold"], r["trait"], r["level"]] = r["count"]
    if not counts[0].any() or not counts[1].any():
        return rows.select(key, F.lit(0.0).alias("score"), label)

    others = counts.sum(axis=1, keepdims=True) - counts
    total = others.sum(axis=3, keepdims=True)
    usual = others.sum(axis=0) / np.maximum(total.sum(axis=0), 1)
    share = (others + SMOOTHING * usual) / (total + SMOOTHING)
    weights = np.log(np.where(usual > 0, share[1], 1)) - np.log(np.where(usual > 0, share[0], 1))

    table = spark.createDataFrame([(weights.ravel().tolist(),)], "weights array<double>")
    at = [(F.col("fold") * len(traits) + i) * LEVELS + F.col("levels")[i] for i in range(len(traits))]
    evidence = sum((F.get("weights", place) for place in at), F.lit(0.0))
    # One row of a fixed number of weights joins every row.
    return rows.crossJoin(F.broadcast(table)).select(key, (1 / (1 + F.exp(-evidence))).alias("score"), label)


def ordered_share(scored: DataFrame, label: str) -> float | None:
    """Share of pairs of a labelled and another row in which the labelled one scores higher, equal scores counting half.

    Scores from 0 to 1 are compared to four decimals, so only as many counts leave
    Spark.  None if there is no such pair.
    """
    steps = scored.groupBy(F.round("score", 4).alias("step")).agg(F.count_if(F.col(label)).alias("labelled"), F.count_if(~F.col(label)).alias("others"))
    below = won = labelled = 0
    for r in sorted(steps.collect()):
        won += r.labelled * (below + r.others / 2)
        below += r.others
        labelled += r.labelled
    pairs = labelled * below
    return won / pairs if pairs else None
