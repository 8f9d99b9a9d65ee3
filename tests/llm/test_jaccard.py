"""Groups of similar documents against comparing all with all."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import jaccard
from ledgerlens.llm.jaccard import similar_documents


def all_comparisons(texts: list[str | None], percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("percent,cell", [(90, 4_000_000), (90, 3000), (70, 4_000_000)])
def test_groups_match_all_comparisons(spark, monkeypatch, percent, cell):
    """Made-up families of texts that differ by few words, with small cells as well."""
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", cell)
    draw, texts = random.Random(percent), [None, "", " \n", "A b", "a B", "a", "a b c", "A  b\tC", "ö b c", "Ö b c"]
    for _ in range(12):
        base = [f"w{draw.randrange(300)}" for _ in range(draw.choice([3, 30, 150, 600]))]
        for _ in range(15):
            text = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 60)):
                text[draw.randrange(len(text))] = draw.choice("xyz")
            texts.append(" ".join(text))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, percent=percent).collect()}
    assert got == dict(enumerate(all_comparisons(texts, percent)))


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text + " x"), (5, "one two three four"), (5, text + " y"), (None, None), (8, None), (5, "one two three four")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_shingles, str(r.component_id)) for r in similar_documents(df).collect())
    assert got == sorted([(98, "5"), (99, "5"), (2, "5"), (99, "5"), (0, "None"), (0, "8"), (2, "5")])
    assert similar_documents(df.limit(0)).count() == 0
