"""Trailing means from prefix sums equal pandas' rolling means."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.rolling import trailing_means
from ledgerlens.plans import fork, gas
from ledgerlens.sources import tables


def _means(spark, values, n, partitions=3):
    rows = [(i, i * 1, None if v is None else int(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "t bigint, k bigint, v bigint").withColumn("v", F.col("v").cast("decimal(38,0)"))
    out = trailing_means(df, order_by=["t", "k"], sums={"m": F.col("v")}, n=n, partitions=partitions)
    return [r.m for r in out.orderBy("row_index").collect()]


def test_first_rows_are_null_then_trailing_mean(spark):
    got = _means(spark, [1, 2, 3, 4, 10], 3)
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([2.0, 3.0, 17 / 3])


def test_a_missing_value_voids_every_window_holding_it(spark):
    assert _means(spark, [1, None, 3, 5], 2) == [None, None, None, 4.0]


def test_window_spanning_many_buckets(spark):
    values = list(range(1, 200))
    got = _means(spark, values, 50, partitions=7)
    expected = pd.Series(values, dtype="float64").rolling(50).mean().tolist()
    assert [g is None for g in got] == [np.isnan(e) for e in expected]
    assert [g for g in got if g is not None] == pytest.approx([e for e in expected if not np.isnan(e)], rel=1e-12)


@pytest.mark.parametrize("n", [1, 7, 120])
def test_fork_series_matches_pandas(spark, sf001, n):
    window = fork.fork_window(tables.transactions(spark, sf001))
    got = fork.rolling_value_mean(window, n).orderBy("row_index").toPandas()
    src = window.select("block_timestamp", "value").toPandas().sort_values(["block_timestamp", "value"], kind="stable")
    expected = (src["value"].astype(float) / 1e18).rolling(n).mean().to_numpy()
    assert list(got["row_index"]) == list(range(1, len(src) + 1))
    np.testing.assert_allclose(got["value_eth_mean"].astype(float).to_numpy(), expected, rtol=1e-9, equal_nan=True)


def test_gas_series_matches_pandas(spark, sf001):
    n = 25
    transfers = gas.top_contract_transfers(tables.transactions(spark, sf001), tables.contracts(spark, sf001))
    got = gas.gas_rolling_means(transfers, n).orderBy("row_index").toPandas()
    src = transfers.toPandas().sort_values(
        ["block_timestamp", "contract_total_wei", "gas", "gas_price"], kind="stable"
    )
    assert len(got) == len(src)
    np.testing.assert_allclose(
        got["gas_mean"].to_numpy(dtype=float), src["gas"].astype(float).rolling(n).mean().to_numpy(), rtol=1e-9, equal_nan=True
    )
    np.testing.assert_allclose(
        got["gas_price_eth_mean"].to_numpy(dtype=float),
        (src["gas_price"].astype(float) / 1e18).rolling(n).mean().to_numpy(),
        rtol=1e-9,
        equal_nan=True,
    )
    np.testing.assert_allclose(
        got["contract_total_eth_mean"].to_numpy(dtype=float),
        (src["contract_total_wei"].astype(float) / 1e18).rolling(n).mean().to_numpy(),
        rtol=1e-9,
        equal_nan=True,
    )


def test_long_runs_of_identical_rows_expand_in_chunks(spark, monkeypatch):
    import ledgerlens.operators.rolling as rolling

    monkeypatch.setattr(rolling, "EXPAND_CHUNK", 4)
    values = [5] * 23 + [1, 2, 3] + [7] * 9
    rows = [(0 if i < 23 else i, int(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "t bigint, v bigint").withColumn("v", F.col("v").cast("decimal(38,0)"))
    out = rolling.trailing_means(df, order_by=["t"], sums={"m": F.col("v")}, n=6, partitions=4)
    got = [r.m for r in out.orderBy("row_index").collect()]
    expected = pd.Series(values, dtype="float64").rolling(6).mean().tolist()
    assert [g is None for g in got] == [np.isnan(e) for e in expected]
    assert [g for g in got if g is not None] == pytest.approx([e for e in expected if not np.isnan(e)], rel=1e-12)


def test_sums_span_one_block_only(spark):
    """Twelve values of 10^37 sum to more than a DECIMAL(38,0) holds; windows of two do not."""
    df = spark.range(12).select("id", F.lit("1" + "0" * 37).cast("decimal(38,0)").alias("v"))
    out = trailing_means(df, order_by=["id"], sums={"m": F.col("v")}, n=2, block_rows=4)
    assert [r.m for r in out.orderBy("row_index").collect()] == [None] + [1e37] * 11
