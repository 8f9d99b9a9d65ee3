"""Least-squares fits against NumPy, and the model's edge cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.regression import fit_ols
from ledgerlens.plans import prices
from ledgerlens.sources import tables


def _lstsq(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def test_exact_linear_relation_is_recovered(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        o, h, l = rng.uniform(1, 100, 3)
        rows.append((dt.date(2019, 4, 1) + dt.timedelta(days=i), "ETH", float(1 + 2 * o + 3 * h - l), float(o), float(h), float(l)))
    df = spark.createDataFrame(rows, "price_day date, currency string, close_usd double, open_usd double, high_usd double, low_usd double")
    model = fit_ols(df, "close_usd", ["open_usd", "high_usd", "low_usd"])
    assert model.intercept == pytest.approx(1, abs=1e-8)
    assert model.coefficients == pytest.approx((2, 3, -1), abs=1e-9)
    scored = prices.metrics(prices.predictions(df, "2019-05-01")).first()
    assert scored.mae == pytest.approx(0, abs=1e-8)
    assert scored.r2 == pytest.approx(1, abs=1e-12)
    first_test = prices.predictions(df, "2019-05-01").agg(F.min("price_day")).first()[0]
    assert first_test == dt.date(2019, 5, 1)


def test_same_day_model_matches_numpy(spark, sf001):
    p = tables.daily_prices(spark, sf001)
    pdf = prices.complete_rows(p).toPandas()
    train = pdf[pdf.price_day < dt.date(2019, 6, 1)]
    test = pdf[pdf.price_day >= dt.date(2019, 6, 1)].sort_values("price_day")
    beta = _lstsq(train[["open_usd", "high_usd", "low_usd"]].to_numpy(), train.close_usd.to_numpy())
    expected = beta[0] + test[["open_usd", "high_usd", "low_usd"]].to_numpy() @ beta[1:]
    got = prices.predictions(p).orderBy("price_day").toPandas()
    np.testing.assert_allclose(got.prediction.to_numpy(), expected, rtol=1e-6)


def test_previous_day_model_matches_numpy(spark, sf001):
    p = tables.daily_prices(spark, sf001)
    pdf = p.toPandas().drop_duplicates().dropna(subset=["close_usd", "open_usd", "high_usd", "low_usd"])
    prev = pdf.copy()
    prev["price_day"] = prev.price_day + dt.timedelta(days=1)
    cols = ["close_usd", "open_usd", "high_usd", "low_usd"]
    ex = pdf[["price_day", "close_usd"]].merge(
        prev[["price_day"] + cols].rename(columns={c: f"prev_{c}" for c in cols}), on="price_day"
    ).dropna()
    feats = [f"prev_{c}" for c in cols]
    train = ex[ex.price_day < dt.date(2019, 6, 1)]
    test = ex[ex.price_day >= dt.date(2019, 6, 1)].sort_values("price_day")
    beta = _lstsq(train[feats].to_numpy(), train.close_usd.to_numpy())
    got = prices.previous_day_predictions(p).orderBy("price_day").toPandas()
    assert list(got.price_day) == list(test.price_day)
    np.testing.assert_allclose(got.prediction.to_numpy(), beta[0] + test[feats].to_numpy() @ beta[1:], rtol=1e-6)


def test_monthly_backtest_matches_numpy(spark, sf001):
    p = tables.daily_prices(spark, sf001)
    pdf = prices.complete_rows(p).toPandas()
    got = {r.month: r for r in prices.monthly_backtest(p).collect()}
    feats = ["open_usd", "high_usd", "low_usd"]
    for m in range(1, 8):
        start, end = dt.date(2019, m, 1), dt.date(2019, m + 1, 1)
        train = pdf[pdf.price_day < start]
        test = pdf[(pdf.price_day >= start) & (pdf.price_day < end)]
        if test.empty:
            assert f"2019-{m:02d}" not in got
            continue
        beta = _lstsq(train[feats].to_numpy(), train.close_usd.to_numpy())
        r = test.close_usd.to_numpy() - (beta[0] + test[feats].to_numpy() @ beta[1:])
        row = got[f"2019-{m:02d}"]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.mae == pytest.approx(np.abs(r).mean(), rel=1e-6)
        assert row.rmse == pytest.approx(np.sqrt((r**2).mean()), rel=1e-6)
        sst = ((test.close_usd - test.close_usd.mean()) ** 2).sum()
        assert row.r2 == pytest.approx(1 - (r**2).sum() / sst, rel=1e-6)


def test_zscores_use_the_population_deviation(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 1, d), 1.0 * d, 5.0, 5.0, None) for d in (1, 2, 3)],
        "price_day date, close_usd double, open_usd double, high_usd double, low_usd double",
    )
    rows = prices.standardized(df).orderBy("price_day").collect()
    assert [r.close_z for r in rows] == pytest.approx([-1.224744871, 0, 1.224744871])
    assert [r.open_z for r in rows] == [0.0, 0.0, 0.0]
    assert [r.low_z for r in rows] == [None, None, None]


def test_spark_ml_fit_agrees(spark, sf001):
    from ledgerlens.operators.regression import fit_ols_spark_ml

    rows = prices.complete_rows(tables.daily_prices(spark, sf001)).where(F.col("price_day") < F.lit(dt.date(2019, 6, 1)))
    feats = ["open_usd", "high_usd", "low_usd"]
    a, b = fit_ols(rows, "close_usd", feats), fit_ols_spark_ml(rows, "close_usd", feats)
    assert a.rows == b.rows
    assert b.intercept == pytest.approx(a.intercept, rel=1e-6, abs=1e-6)
    assert b.coefficients == pytest.approx(a.coefficients, rel=1e-6, abs=1e-9)
