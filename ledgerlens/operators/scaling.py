"""Z-scores with the population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zscore_columns(df: DataFrame, columns: Mapping[str, str]) -> dict[str, Column]:
    """Z-score expressions for ``{output name: input column}``.

    Mean and population deviation come from one aggregate over the whole
    table (partial aggregation, one small row back); NULL stays NULL and a
    constant column scales to 0.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m_{out}") for out, c in columns.items()],
        *[F.stddev_pop(c).alias(f"s_{out}") for out, c in columns.items()],
    ).first()
    exprs = {}
    for out, c in columns.items():
        mean, sd = stats[f"m_{out}"], stats[f"s_{out}"]
        if mean is None:
            exprs[out] = F.lit(None).cast("double")
        elif not sd:
            exprs[out] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[out] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
    return exprs
