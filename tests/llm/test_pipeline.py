"""The whole pipeline on made-up documents with odd ids and extra columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture
def docs(spark):
    draw = random.Random(6)
    words = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "nrst"]

    def prose(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    passage = prose(60)
    texts = [prose(draw.randint(80, 400)) for _ in range(60)]
    texts[:6] = [f"{t} {passage} {prose(20)}" for t in texts[:6]]
    texts += texts[10:15] + [None, "", "too short", "### " * 100]
    rows = [(None if i % 9 == 0 else i // 2 if i % 7 == 0 else i, t, draw.choice(["a", "b", None]), len(t or ""), f"s{i}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, spans string, n_words int, _copy string").repartition(3)


def test_each_stage_does_its_part(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    before = {r.spans: r for r in docs.collect()}
    kept = stages["quality rules"](spark, docs, "")
    assert {r.spans for r in kept.collect()} == {f"s{i}" for i in range(65)}
    single = stages["near duplicates"](spark, kept, "")
    assert Counter(r.text for r in single.collect()) == Counter({r.text for r in kept.collect()})
    cut = stages["repeated passages"](spark, single, "")
    rows = {r.spans: r for r in cut.collect()}
    assert len(rows) == single.count() and cut.schema.names == docs.schema.names
    for name, row in rows.items():
        gone = len(before[name].text.split()) - len(row.text.split())
        assert (gone, row.n_chars) == (60 if int(name[1:]) < 6 else 0, len(row.text)) and row.n_words == before[name].n_words
    mixed = stages["source mix"](spark, cut, "").collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    assert sum(words.values()) == pytest.approx(1.5 * sum(len(r.text.split()) for r in rows.values()), rel=0.02)
    assert max(Counter(r.spans for r in mixed).values()) <= 2 and {r.spans: r for r in mixed}.items() <= rows.items()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_run_packs_what_is_left(spark, docs, tmp_path):
    docs.withColumnRenamed("spans", "name").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and all(p.length <= 2048 for p in pieces)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(pieces)
