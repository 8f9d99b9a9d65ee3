"""Token counts, packing, mixing, quality, licences and toxicity on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.licenses import find_licenses, known_licenses
from ledgerlens.llm.mixing import flight, mix_sources
from ledgerlens.llm.packing import hilbert_key, pack_documents
from ledgerlens.llm.quality import features, good_documents
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.toxicity import ToxicityNetwork, held_out, score_toxicity

WORDS = "the of and thing other".split()


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(0)
    parts = [*" \t\n\r\x0b\x1c\x85\xa0　abcde'stréll01²½٣中😀-_.,!?", "<|endoftext|>", "'ll", "  ", "the ", "\n\n", "aaaa"]
    return [None, "", "a" * 5000, *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(2000))]


def test_token_counts_equal_the_library(spark, odd_texts):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    for r in count_tokens(df, path).collect():
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 512, len((r.text or "").encode())), r.text


def test_packed_pieces_hold_every_token_once(spark, odd_texts):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3), path, 64).collect()
    texts: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        texts[p.doc_id] += p.ids
    assert texts == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(odd_texts)}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(hilbert_key(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    chance, size = rng.random(500), rng.integers(1, 900, 500).astype(float)
    moved = flight(chance, size, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and moved @ size == pytest.approx(chance @ size)


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.choice([0, 1, 50, 51, 400])) for i in range(3000)]
    df = spark.createDataFrame([*rows, (None, None, 7), (None, None, 7)], "doc_id long, source string, size long")
    got = mix_sources(df, block=200).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(7), block=200).collect()))
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total) and all(r.target <= 2 * r.source_size for r in got)
    for source, target in targets.items():
        assert sum(r.size * r.copies for r in got if r.source == source) == pytest.approx(target, abs=400)
    assert mix_sources(df.limit(0)).count() == 0


def test_features_and_good_documents(spark):
    draw = random.Random(4)
    prose = [" ".join(draw.choices([a + b for a in WORDS for b in WORDS], k=90)) for _ in range(60)]
    junk = [" ".join(w + "###" for w in t.split()) for t in prose[:8]]
    df = spark.createDataFrame([(t,) for t in [*prose, *junk, None, "", "too short"]], "text string")
    assert sorted(r.text for r in good_documents(df).collect()) == sorted(prose)
    row = spark.createDataFrame([("a b c\na b c\n \n \nx#é|",)], "text string").select(features(F.col("text")).alias("f")).select("f.*").first()
    assert row[:5] == (7, 10, 2, 1, 6)
    assert good_documents(df.limit(0)).count() == 0


def test_licenses_in_any_spelling(spark):
    known = known_licenses(spark)
    text = {r.license: r.text for r in known.collect() if "\n" in r.text.strip()}["ISC"]
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + text.upper().replace(",", " ,")), (2, "Prose.\nReleased under the MIT Licence"), (3, None), (None, ""), (5, "the MIT License is long")]
    got = {r.doc_id: (r.license, r.notices) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {1: ("ISC", []), 2: (None, ["MIT"]), 3: (None, []), None: (None, []), 5: (None, [])}


def test_licenses_as_published(spark):
    """Licence texts with titles, copyright lines of made-up holders and the usual line breaks."""
    known = known_licenses(spark)
    texts = {r.license: r.text for r in known.collect() if len(r.text) > 500}
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = []
    for name, text in texts.items():
        rows += [(name, text), (name, re.sub(r"(?i)(?<=[a-z,]) +(?=copyright (?!\(c\)|[\[<\d]))", "\n", text))]
    for name, title in (("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"), ("BSD-3-Clause", "BSD 3-Clause License")):
        body = "\n".join(textwrap.fill(p, 72) for p in texts[name].splitlines())
        rows += [(name, f"{title}\n\n{line}\n\n{body}") for line in ("Copyright (c) 2020 Some Body", "© 2020 Some Body", "(c) 2020 Some Body", "Copyright Some Body\nAll rights reserved.")]
    got = find_licenses(spark.createDataFrame(rows, "name string, text string"), known)
    assert [(r.name, r.license, r.text[:60]) for r in got.collect() if r.license != r.name] == []


def test_copyright_placeholder_over_two_lines(spark):
    """The blanks of a licence form, with a line break inside the brackets; what follows them still counts."""
    known = known_licenses(spark)
    text = {r.license: r.text for r in known.collect() if "\n" in r.text.strip()}["ISC"]
    lines = ["Copyright [yyyy] [name of\ncopyright owner]", "Copyright <name of\nauthor>", "Copyright (c) {year} {full\nname}, all rights reserved"]
    rows = [*(("ISC", f"{line}\n\n{text}") for line in lines), ("none", f"Copyright [yyyy] [name\nMore words\n\n{text}")]
    got = find_licenses(spark.createDataFrame(rows, "name string, text string"), known).collect()
    assert len(got) == 4 and all((r.license or "none") == r.name for r in got)


def test_notices_of_each_version(spark):
    gnu = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."
    rows = [("GPL-2.0", f"# A tool.\n#\n{gnu}\n#\n# More."), ("LGPL-2.1", "Text.\nLicensed under the GNU Lesser General Public License, version 2.1."), ("CC-BY-SA-4.0", "Text.\nLicensed under CC BY-SA 4.0."), ("MPL-2.0", "x = 1\n// SPDX-License-Identifier: MPL-2.0")]
    got = find_licenses(spark.createDataFrame(rows, "name string, text string"), known_licenses(spark)).collect()
    assert {r.name: r.notices for r in got} == {name: [name] for name, _ in rows}


def test_toxic_words_are_learned(spark):
    """Made-up documents; a single insult somewhere in a long text marks it toxic."""
    draw = random.Random(5)
    texts, labels = [], []
    for i in range(500):
        words = draw.choices([a + b for a in WORDS for b in WORDS], k=draw.randint(5, 150))
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(["blockhead", "nitwit"]))
        texts.append(" ".join(words))
        labels.append(float(i % 3 == 0))
    network = ToxicityNetwork().fit([t.encode() for t in texts[:400]], np.array(labels[:400]), rounds=8)
    df = spark.createDataFrame([*((i, t) for i, t in enumerate(texts[400:])), (None, None), (1000, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(df, network).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, label in enumerate(labels[400:])]) > 0.95
    assert 0 <= got[None] == got[1000] <= 1
    kept = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in kept)
