"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest

from ledgerlens.plans import activity
from ledgerlens.sources import tables
from oracle import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_senders_within_five_percent(spark, scale):
    from conftest import data_root

    d = f"{data_root()}/{scale}"
    _, exact = duckdb_rows(d, "SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m'), COUNT(DISTINCT from_address) FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1")
    got = {r.month: r.est_senders for r in activity.approx_distinct_senders(tables.transactions(spark, d)).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS m, CAST(value AS DOUBLE) / 1e18 FROM transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL")
    by_month: dict[str, list[float]] = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = {r.month: r for r in activity.approx_value_quantiles(tables.transactions(spark, sf001)).collect()}
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        for q, est in ((0.5, got[m].p50_eth), (0.9, got[m].p90_eth)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(est, rel=1e-12, abs=0)]
            assert any(abs(r - target) <= slack for r in ranks), (m, q)


def test_heavy_hitters_cover_every_one_percent_recipient(spark, sf001):
    _, counts = duckdb_rows(sf001, "SELECT to_address, COUNT(*) FROM transactions WHERE to_address IS NOT NULL GROUP BY 1")
    _, total = duckdb_rows(sf001, "SELECT COUNT(*) FROM transactions")
    n = total[0][0]
    got = {r.address: r.est_count for r in activity.heavy_recipients(tables.transactions(spark, sf001)).collect()}
    exact = dict(counts)
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(est - exact[a]) <= 0.001 * n for a, est in got.items())


def test_heavy_hitters_near_the_thresholds(spark):
    from ledgerlens.operators.sketches import heavy_hitters

    parts, per_part = 20, 1000
    rows = []
    for p in range(parts):
        block = ["h"] * 10 + ["t"] * (9 if p % 2 else 8) + ["x"] * (11 if p < 2 else 0)
        block += [f"u{p}-{i}" for i in range(per_part - len(block))]
        rows += [(p, k) for k in block]
    df = spark.createDataFrame(rows, "p int, k string").repartition(parts, "p")
    got = {r.key: r.est_count for r in heavy_hitters(df, "k").collect()}
    n = parts * per_part
    assert got.get("h") == 200
    assert "t" not in got  # 170 rows: 0.85% of all, below 0.9%
    assert "x" not in got  # 22 rows, far below
    assert all(not key.startswith("u") for key in got)
