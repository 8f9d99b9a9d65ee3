"""Whitened vectors against numpy on all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm.whitening import whiten, whitened_embeddings


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    vectors[:100] = vectors[0]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0, 2.0])]
    rows = [(i // 2 if i > 280 else None if i == 7 else i, v) for i, v in enumerate(vectors.tolist())] + odd
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    for copies in (True, False):
        x = np.floor(1024 * vectors).astype(np.int64) + 100_000
        fit = x if copies else np.unique(x, axis=0)
        n, sums = len(fit), fit.sum(axis=0)
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        want = np.abs((x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
        deviation = ((n * x - sums) ** 2).sum(axis=1)
        got = whiten(df, components=3, count_copies=copies).collect()
        assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows[:300])
        place = sorted(range(300), key=lambda i: (deviation[i], str(rows[i][0])))
        got.sort(key=lambda r: (r.deviation, str(r.vec_id)))
        assert [(r.vec_id, int(r.deviation), r.n) for r in got] == [(rows[i][0], deviation[i], n) for i in place]
        assert np.allclose(np.abs([r.whitened for r in got]), want[place], atol=1e-9)
        assert np.allclose(got[0].explained, values[::-1][:3] / values.sum()) and got[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[[1.0, 2.0]], [[1.0, 2.0]] * 5, [[1.0, 2.0], [1.0, 3.0]]])
def test_components_without_variance_are_null(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    rows = whiten(df).collect()
    varying = int(vectors[0] != vectors[-1])
    assert len(rows) == len(vectors) and all([v is None for v in r.whitened] == [False] * varying + [True] * (2 - varying) for r in rows)
    assert whiten(df.limit(0)).count() == 0


def test_sums_beyond_a_long(spark, tmp_path):
    """Made-up entries so large that the exact deviation needs more than 64 bits."""
    df = spark.createDataFrame([(1, [4e9, 0.0]), (2, [-4e9, 1.0])], "vec_id long, embedding array<double>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    x = [[int(4e9) * 1024, 0], [-int(4e9) * 1024, 1024]]
    exact = (x[0][0] - x[1][0]) ** 2 + 1024**2
    assert {(r.deviation, int(r.exact_deviation)) for r in whitened_embeddings(spark, str(tmp_path)).collect()} == {(None, exact)}
