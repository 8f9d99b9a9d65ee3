"""Ordinary least squares from co-moments.

One aggregation pass computes the means and population covariances of the
label and features (Spark merges them stably across tasks); the tiny normal
equations, features x features, are then solved on the driver.  Centring
through covariances keeps the fit accurate when features are strongly
correlated, as daily open, high and low prices are.  Grouped fits run the
same aggregation per group in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...]
    rows: int

    def predict(self) -> Column:
        """The fitted value as a column expression."""
        out = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            out = out + F.lit(b) * F.col(name)
        return out


def _moment_aggs(label: str, features: Sequence[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias(f"mean_{label}")]
    aggs += [F.avg(f).alias(f"mean_{f}") for f in features]
    for i, a in enumerate(features):
        aggs.append(F.covar_pop(a, label).alias(f"cov_{a}__{label}"))
        for b in features[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"cov_{a}__{b}"))
    return aggs


def _solve(row, label: str, features: Sequence[str]) -> LinearModel | None:
    n = row["n"]
    if not n:
        return None
    k = len(features)
    sxx = np.empty((k, k))
    sxy = np.empty(k)
    for i, a in enumerate(features):
        sxy[i] = row[f"cov_{a}__{label}"]
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = row[f"cov_{a}__{features[j]}"]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = row[f"mean_{label}"] - float(np.dot(beta, [row[f"mean_{f}"] for f in features]))
    return LinearModel(float(intercept), tuple(float(b) for b in beta), tuple(features), int(n))


def fit_ols(df: DataFrame, label: str, features: Sequence[str]) -> LinearModel | None:
    """Least-squares fit of ``label`` on ``features`` with an intercept, no penalty."""
    row = df.agg(*_moment_aggs(label, features)).first()
    return _solve(row, label, features)


def fit_ols_spark_ml(df: DataFrame, label: str, features: Sequence[str]) -> LinearModel | None:
    """The same fit through Spark ML: features packed into a vector, normal-equation solver.

    Useful where a pipeline already works with vector columns; the result is
    the same model as ``fit_ols`` (an intercept, no penalty).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if df.limit(1).count() == 0:
        return None
    packed = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df.select(label, *features))
    fitted = LinearRegression(
        featuresCol="_features", labelCol=label, regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True
    ).fit(packed)
    return LinearModel(
        float(fitted.intercept),
        tuple(float(b) for b in fitted.coefficients.toArray()),
        tuple(features),
        int(fitted.summary.numInstances),
    )


def fit_ols_by_group(df: DataFrame, group: str, label: str, features: Sequence[str]) -> dict:
    """One least-squares fit per value of ``group``, all from one aggregation pass.

    The number of groups is the number of models asked for (such as backtest
    months), so the per-group moments brought back are bounded by the caller.
    """
    rows = df.groupBy(group).agg(*_moment_aggs(label, features)).collect()
    return {r[group]: _solve(r, label, features) for r in rows}


def models_frame(spark: SparkSession, models: dict, group: str, group_type: T.DataType) -> DataFrame:
    """Per-group coefficients as a small DataFrame: group, intercept, b_<feature>..."""
    fitted = {g: m for g, m in models.items() if m is not None}
    if not fitted:
        features: tuple[str, ...] = ()
    else:
        features = next(iter(fitted.values())).features
    schema = T.StructType(
        [
            T.StructField(group, group_type),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("train_rows", T.LongType()),
        ]
        + [T.StructField(f"b_{f}", T.DoubleType()) for f in features]
    )
    data = [(g, m.intercept, m.rows, *m.coefficients) for g, m in fitted.items()]
    return spark.createDataFrame(data, schema)


def grouped_prediction(features: Sequence[str]) -> Column:
    """Fitted value from the coefficient columns of ``models_frame``."""
    out = F.col("intercept")
    for f in features:
        out = out + F.col(f"b_{f}") * F.col(f)
    return out


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """MAE, RMSE and R² aggregates over predicted rows; R² is NULL for a constant label."""
    r = label - prediction
    sst = F.var_pop(label) * F.count(label)
    return [
        F.avg(F.abs(r)).alias("mae"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.sum(r * r) / sst).alias("r2"),
    ]
