"""Near-duplicate groups and exact search against comparing everything with everything."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm.nearest import top_inner_products
from ledgerlens.llm.simhash import fingerprint, near_duplicate_groups, one_of_each_group


def test_groups_match_all_comparisons(spark):
    """Made-up texts in families that differ by a few words."""
    draw, rows = random.Random(2), []
    for _ in range(10):
        base = draw.choices([f"w{i}" for i in range(50)], k=draw.randint(3, 300))
        for _ in range(12):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = draw.choice(["x", "y"])
            rows.append(" ".join(text))
    rows = list(enumerate([*rows, None, "", " ", "A b", "a B"]))
    prints = [fingerprint((t or "").encode()) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == {i: (prints[i], root[i]) for i, _ in rows}
    repeated = df.union(df.limit(20))
    assert sorted(r.doc_id for r in one_of_each_group(repeated).collect()) == sorted(set(root))


def test_rows_without_ids(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, None), (4, "")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_duplicate_groups(df).collect()) == ["4", "4", "None", "None"]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_each_group_keeps_a_document_whatever_its_id(spark):
    """Made-up texts: three without an id and two with the same id, all different, and a copy of one."""
    texts = ["red green blue", "one two three four", "north south east west", "spring summer autumn", "iron copper tin zinc"]
    df = spark.createDataFrame([*zip([None, None, None, 7, 7], texts), (None, texts[0]), (9, texts[3])], "doc_id long, text string")
    assert sorted(r.text for r in one_of_each_group(df).collect()) == sorted(texts)


@pytest.mark.parametrize("n,k,options", [(300, 4, {"pivots": 5, "rows_each": 8}), (3, 5, {})])
def test_search_is_exact(spark, n, k, options):
    draw = random.Random(1)
    vectors = np.array([[draw.randint(-9, 9) for _ in range(4)] for _ in range(n)])
    vectors[: n // 3] = vectors[0]
    ids = draw.sample(range(3 * n), n)
    odd = [(None, [1, 2, 3, 4]), (10**6, None), (10**6 + 5, []), (10**6 + 10, [1, None, 3, 4])]
    df = spark.createDataFrame([*zip(ids, vectors.tolist()), *odd], "vec_id long, vector array<long>").repartition(3)
    want = []
    for i in range(n):
        if ids[i] % 5 == 0:
            best = sorted((-int(vectors[i] @ vectors[j]), ids[j]) for j in range(n) if j != i)[:k]
            want += [(ids[i], rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    assert sorted(map(tuple, top_inner_products(df, "vec_id % 5 = 0", k, **options).collect())) == sorted(want)
    assert top_inner_products(df.limit(0), "vec_id % 5 = 0", k).count() == 0
