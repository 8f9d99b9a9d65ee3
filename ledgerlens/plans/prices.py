"""The daily close price model, its hold-out scores, and checks of the price file.

The model fits the close by least squares on the same day's open, high and
low.  High and low are only known once the day is over, so its high R²
measures a fit, not a forecast; ``price_model_previous_day_features`` is the
genuine forecast from the previous day's prices.  Fits use one aggregation
pass of co-moments (see ``ledgerlens.operators.regression``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.regression import (
    fit_ols,
    fit_ols_by_group,
    grouped_prediction,
    models_frame,
    regression_metrics,
)
from ledgerlens.operators.scaling import zscore_columns
from ledgerlens.plans.sqltext import least_squares_sql
from ledgerlens.session import fresh_dir
from ledgerlens.sources import tables
from ledgerlens.sources.text import read_csv, write_csv

LABEL = "close_usd"
SAME_DAY_FEATURES = ["open_usd", "high_usd", "low_usd"]
PRICE_COLUMNS = ["close_usd", "open_usd", "high_usd", "low_usd"]
CUTOFF = "2019-06-01"
BACKTEST_MONTHS = ("2019-01", "2019-07")


def complete_rows(prices: DataFrame) -> DataFrame:
    """Rows with all four prices; repeated rows are kept as they are."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return prices.where(cond)


def _cutoff(cutoff: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff


def predictions(prices: DataFrame, cutoff: str | dt.date = CUTOFF, features: list[str] | None = None) -> DataFrame:
    """Test-day close and its prediction from a model fitted on the days before ``cutoff``."""
    features = features or SAME_DAY_FEATURES
    rows = complete_rows(prices)
    day = _cutoff(cutoff)
    model = fit_ols(rows.where(F.col("price_day") < F.lit(day)), LABEL, features)
    test = rows.where(F.col("price_day") >= F.lit(day))
    if model is None:
        return test.select("price_day", LABEL, F.lit(None).cast("double").alias("prediction")).limit(0)
    return test.select("price_day", LABEL, model.predict().alias("prediction"))


def metrics(predicted: DataFrame) -> DataFrame:
    """MAE, RMSE and R² over predicted rows."""
    return predicted.agg(*regression_metrics(F.col(LABEL), F.col("prediction")))


def standardized(prices: DataFrame) -> DataFrame:
    """The four price columns as population z-scores, one row per price row."""
    z = zscore_columns(prices, {f"{c[:-4]}_z": c for c in PRICE_COLUMNS})
    return prices.select("price_day", *[z[name].alias(name) for name in z])


def previous_day_examples(prices: DataFrame) -> DataFrame:
    """Each day with a row for the calendar day before, all eight prices present.

    The label is the day's close; the features are the previous day's four
    prices.  Identical repeated rows count once.
    """
    distinct = complete_rows(prices.select("price_day", *PRICE_COLUMNS).distinct())
    prev = distinct.select(
        F.date_add("price_day", 1).alias("price_day"), *[F.col(c).alias(f"prev_{c}") for c in PRICE_COLUMNS]
    )
    return distinct.select("price_day", LABEL).join(prev, "price_day")


def previous_day_predictions(prices: DataFrame, cutoff: str | dt.date = CUTOFF) -> DataFrame:
    """Test-day predictions of the close from the previous day's four prices."""
    examples = previous_day_examples(prices)
    features = [f"prev_{c}" for c in PRICE_COLUMNS]
    day = _cutoff(cutoff)
    model = fit_ols(examples.where(F.col("price_day") < F.lit(day)), LABEL, features)
    test = examples.where(F.col("price_day") >= F.lit(day))
    if model is None:
        return test.select("price_day", LABEL, F.lit(None).cast("double").alias("prediction")).limit(0)
    return test.select("price_day", LABEL, model.predict().alias("prediction"))


def _month_starts(first: str, last: str) -> list[dt.date]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_backtest(prices: DataFrame, first: str = BACKTEST_MONTHS[0], last: str = BACKTEST_MONTHS[1]) -> DataFrame:
    """Refit at the start of each month and score on that month.

    A row trains every model whose month starts after it, so it is repeated
    once per such month (at most the number of months asked for) and one
    grouped aggregation fits all models.
    """
    spark = prices.sparkSession
    starts = _month_starts(first, last)
    rows = complete_rows(prices)
    starts_col = F.array(*[F.lit(s) for s in starts])
    train = rows.select(
        "*", F.explode(F.filter(starts_col, lambda s: s > F.col("price_day"))).alias("model_month")
    )
    models = fit_ols_by_group(train, "model_month", LABEL, SAME_DAY_FEATURES)
    # One row per backtest month.
    coefficients = F.broadcast(models_frame(spark, models, "model_month", T.DateType()))
    test = rows.withColumn("model_month", F.trunc("price_day", "MM")).where(
        F.col("model_month").isin(*[F.lit(s) for s in starts])
    )
    scored = test.join(coefficients, "model_month").withColumn("prediction", grouped_prediction(SAME_DAY_FEATURES))
    return (
        scored.groupBy("model_month")
        .agg(
            F.first("train_rows").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            *regression_metrics(F.col(LABEL), F.col("prediction")),
        )
        .orderBy("model_month")
        .select(
            F.date_format("model_month", "yyyy-MM").alias("month"), "train_rows", "test_rows", "mae", "rmse", "r2"
        )
    )


def validation_findings(prices: DataFrame) -> DataFrame:
    """Missing calendar days, repeated days and days with a NULL price."""
    days = prices.where(F.col("price_day").isNotNull())
    span = days.agg(F.min("price_day").alias("lo"), F.max("price_day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("price_day"))
    present = days.select("price_day").distinct()
    missing = calendar.join(present, "price_day", "left_anti").select(
        "price_day", F.lit("missing").alias("issue"), F.lit(0).cast("bigint").alias("row_count")
    )
    repeated = (
        days.groupBy("price_day")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
        .select("price_day", F.lit("repeated").alias("issue"), "row_count")
    )
    any_null = F.lit(False)
    for c in PRICE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    nulls = (
        days.where(any_null)
        .groupBy("price_day")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("price_day", F.lit("null_field").alias("issue"), "row_count")
    )
    return missing.unionByName(repeated).unionByName(nulls).orderBy("price_day", "issue")


# ---- jobs -------------------------------------------------------------------

PREDICTION_SCHEMA = T.StructType([
    T.StructField("price_day", T.DateType()),
    T.StructField("close_usd", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])


def price_model_predictions(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Test-day predictions, written by day as CSV and read back."""
    path = fresh_dir(spark, "price-predictions")
    write_csv(predictions(tables.daily_prices(spark, tables_dir), cutoff).orderBy("price_day").coalesce(1), path)
    return read_csv(spark, path, PREDICTION_SCHEMA).orderBy("price_day")


def price_model_metrics(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """MAE, RMSE and R² of the same-day close model on the days from the cutoff on."""
    return metrics(predictions(tables.daily_prices(spark, tables_dir), cutoff))


def standardized_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores (population deviation) of the four price columns."""
    return standardized(tables.daily_prices(spark, tables_dir))


def price_model_previous_day_features(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """A genuine forecast: each day's close from the previous day's four prices, on the test days."""
    return previous_day_predictions(tables.daily_prices(spark, tables_dir), cutoff).orderBy("price_day")


def price_model_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The close model refitted at the start of each month of 2019 and scored on that month."""
    return monthly_backtest(tables.daily_prices(spark, tables_dir))


def price_series_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing calendar days, repeated days and days with a NULL price in the price table."""
    return validation_findings(tables.daily_prices(spark, tables_dir))


# ---- the same results in SQL ------------------------------------------------

def _cramer3_sql(train: str, test: str) -> str:
    """Predictions of close_usd from open, high and low: 3x3 normal equations solved by Cramer's rule."""
    return f"""
WITH train AS ({train}), test AS ({test}),
m AS (
  SELECT avg(close_usd) AS my, avg(open_usd) AS m1, avg(high_usd) AS m2, avg(low_usd) AS m3,
         covar_pop(open_usd, open_usd) AS a11, covar_pop(open_usd, high_usd) AS a12,
         covar_pop(open_usd, low_usd) AS a13, covar_pop(high_usd, high_usd) AS a22,
         covar_pop(high_usd, low_usd) AS a23, covar_pop(low_usd, low_usd) AS a33,
         covar_pop(open_usd, close_usd) AS y1, covar_pop(high_usd, close_usd) AS y2,
         covar_pop(low_usd, close_usd) AS y3
  FROM train),
d AS (
  SELECT *,
    a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
    y1 * (a22 * a33 - a23 * a23) - a12 * (y2 * a33 - a23 * y3) + a13 * (y2 * a23 - a22 * y3) AS d1,
    a11 * (y2 * a33 - y3 * a23) - y1 * (a12 * a33 - a23 * a13) + a13 * (a12 * y3 - y2 * a13) AS d2,
    a11 * (a22 * y3 - a23 * y2) - a12 * (a12 * y3 - y2 * a13) + y1 * (a12 * a23 - a22 * a13) AS d3
  FROM m),
c AS (SELECT d1 / det AS b1, d2 / det AS b2, d3 / det AS b3,
             my - (d1 * m1 + d2 * m2 + d3 * m3) / det AS b0 FROM d)
SELECT t.price_day, t.close_usd, c.b0 + c.b1 * t.open_usd + c.b2 * t.high_usd + c.b3 * t.low_usd AS prediction
FROM test t, c
"""


_COMPLETE = "SELECT * FROM daily_prices WHERE close_usd IS NOT NULL AND open_usd IS NOT NULL AND high_usd IS NOT NULL AND low_usd IS NOT NULL"

PRICE_MODEL_PREDICTIONS_SQL = (
    _cramer3_sql(f"{_COMPLETE} AND price_day < DATE '{CUTOFF}'", f"{_COMPLETE} AND price_day >= DATE '{CUTOFF}'")
    + " ORDER BY t.price_day"
)

PRICE_MODEL_METRICS_SQL = f"""
SELECT avg(abs(close_usd - prediction)) AS mae,
       sqrt(avg((close_usd - prediction) * (close_usd - prediction))) AS rmse,
       1 - sum((close_usd - prediction) * (close_usd - prediction)) / (var_pop(close_usd) * count(*)) AS r2
FROM ({_cramer3_sql(f"{_COMPLETE} AND price_day < DATE '{CUTOFF}'", f"{_COMPLETE} AND price_day >= DATE '{CUTOFF}'")})
"""

STANDARDIZED_PRICE_FEATURES_SQL = "SELECT price_day, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c[:-4]}_z"
    for c in PRICE_COLUMNS
) + " FROM daily_prices"

PRICE_SERIES_VALIDATION_SQL = """
WITH days AS (SELECT * FROM daily_prices WHERE price_day IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(MIN(price_day), MAX(price_day), INTERVAL 1 DAY)) AS DATE) AS price_day FROM days)
SELECT price_day, 'missing' AS issue, CAST(0 AS BIGINT) AS row_count
FROM cal WHERE price_day NOT IN (SELECT price_day FROM days)
UNION ALL
SELECT price_day, 'repeated', COUNT(*) FROM days GROUP BY price_day HAVING COUNT(*) >= 2
UNION ALL
SELECT price_day, 'null_field', COUNT(*) FROM days
WHERE close_usd IS NULL OR open_usd IS NULL OR high_usd IS NULL OR low_usd IS NULL GROUP BY price_day
ORDER BY price_day, issue
"""


def _backtest_sql(first: str = BACKTEST_MONTHS[0], last: str = BACKTEST_MONTHS[1]) -> str:
    starts = ", ".join(f"(DATE '{d.isoformat()}')" for d in _month_starts(first, last))
    return f"""
WITH complete AS ({_COMPLETE}),
months AS (SELECT * FROM (VALUES {starts}) t(start)),
train AS (SELECT m.start, c.* FROM complete c JOIN months m ON c.price_day < m.start),
test AS (SELECT m.start, c.* FROM complete c JOIN months m ON CAST(date_trunc('month', c.price_day) AS DATE) = m.start),
m AS (
  SELECT start, COUNT(*) AS train_rows,
         avg(close_usd) AS my, avg(open_usd) AS m1, avg(high_usd) AS m2, avg(low_usd) AS m3,
         covar_pop(open_usd, open_usd) AS a11, covar_pop(open_usd, high_usd) AS a12,
         covar_pop(open_usd, low_usd) AS a13, covar_pop(high_usd, high_usd) AS a22,
         covar_pop(high_usd, low_usd) AS a23, covar_pop(low_usd, low_usd) AS a33,
         covar_pop(open_usd, close_usd) AS y1, covar_pop(high_usd, close_usd) AS y2,
         covar_pop(low_usd, close_usd) AS y3
  FROM train GROUP BY start),
d AS (
  SELECT *,
    a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
    y1 * (a22 * a33 - a23 * a23) - a12 * (y2 * a33 - a23 * y3) + a13 * (y2 * a23 - a22 * y3) AS d1,
    a11 * (y2 * a33 - y3 * a23) - y1 * (a12 * a33 - a23 * a13) + a13 * (a12 * y3 - y2 * a13) AS d2,
    a11 * (a22 * y3 - a23 * y2) - a12 * (a12 * y3 - y2 * a13) + y1 * (a12 * a23 - a22 * a13) AS d3
  FROM m),
c AS (SELECT start, train_rows, d1 / det AS b1, d2 / det AS b2, d3 / det AS b3,
             my - (d1 * m1 + d2 * m2 + d3 * m3) / det AS b0 FROM d),
pred AS (SELECT t.start, t.close_usd, c.train_rows,
                c.b0 + c.b1 * t.open_usd + c.b2 * t.high_usd + c.b3 * t.low_usd AS prediction
         FROM test t JOIN c ON t.start = c.start)
SELECT strftime(start, '%Y-%m') AS month, MAX(train_rows) AS train_rows, COUNT(*) AS test_rows,
       avg(abs(close_usd - prediction)) AS mae,
       sqrt(avg((close_usd - prediction) * (close_usd - prediction))) AS rmse,
       CASE WHEN var_pop(close_usd) * COUNT(*) > 0
            THEN 1 - sum((close_usd - prediction) * (close_usd - prediction)) / (var_pop(close_usd) * COUNT(*)) END AS r2
FROM pred GROUP BY start ORDER BY start
"""


PRICE_MODEL_MONTHLY_BACKTEST_SQL = _backtest_sql()


_EXAMPLES = f"""
  SELECT d.price_day, d.close_usd, p.close_usd AS prev_close_usd, p.open_usd AS prev_open_usd,
         p.high_usd AS prev_high_usd, p.low_usd AS prev_low_usd
  FROM (SELECT DISTINCT price_day, close_usd, open_usd, high_usd, low_usd FROM ({_COMPLETE})) d
  JOIN (SELECT DISTINCT price_day, close_usd, open_usd, high_usd, low_usd FROM ({_COMPLETE})) p
    ON p.price_day = d.price_day - INTERVAL 1 DAY
"""

PRICE_MODEL_PREVIOUS_DAY_FEATURES_SQL = least_squares_sql(
    f"SELECT * FROM ({_EXAMPLES}) WHERE price_day < DATE '{CUTOFF}'",
    f"SELECT * FROM ({_EXAMPLES}) WHERE price_day >= DATE '{CUTOFF}'",
    LABEL,
    [f"prev_{c}" for c in PRICE_COLUMNS],
    "price_day",
) + " ORDER BY t.price_day"
