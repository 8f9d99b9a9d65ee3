"""Removal of repeated passages and byte strings against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.repeats import Units, with_repeated_spans
from ledgerlens.llm.substring_dedup import deep_nodes, remove_repeated_passages
from ledgerlens.llm.suffix_dedup import equal_neighbours, remove_repeated_bytes, suffix_array


def covered(sequences, length):
    count = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        mask = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[tuple(s[i : i + length])] > 1:
                mask[i : i + length] = [True] * length
        yield mask


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: few words so that much repeats, empty and NULL texts, periodic ones, and copies."""
    draw = random.Random(1)
    rows = [" ".join(draw.choices(["a", "b", "é", "ça", "dd", "e"], k=draw.randint(0, 60))) for _ in range(120)]
    rows += [None, "", " \n ", "a " * 80, "ab" * 50, "a b c d e f g h" * 9]
    return rows + rows[:9]


def test_repeated_passages_go(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id AS n_words", "'x' AS spans").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(df, 5).collect()}
    words = [(t or "").encode().split() for t in texts]
    for i, (w, mask) in enumerate(zip(words, covered(words, 5))):
        kept = b" ".join(x for x, gone in zip(w, mask) if not gone).decode()
        assert (got[i].kept_text, got[i].n_words, got[i].n_removed) == (kept, len(w), sum(mask))


def test_repeated_bytes_go(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_bytes(df, 12).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (d, mask) in enumerate(zip(data, covered(data, 12))):
        starts = sum(b and not a for a, b in zip([False, *mask], mask))
        assert (bytes(got[i].kept_bytes), got[i].n_removed, got[i].n_spans) == (bytes(x for x, gone in zip(d, mask) if not gone), sum(mask), starts)


@pytest.mark.parametrize("spec", [Units("words", 6, 4, deep_nodes(6)), Units("bytes", 14, 8, equal_neighbours(14))], ids=["words", "bytes"])
def test_splitting_crowded_prefixes_changes_nothing(spark, texts, spec):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = with_repeated_spans(df, spec).collect()
    split = with_repeated_spans(df, spec, crowded=1, parts=3, index_bytes=100).collect()
    assert sorted(map(str, whole)) == sorted(map(str, split))


@pytest.mark.parametrize("common", [9, 40], ids=["line", "passage"])
@pytest.mark.parametrize("kind,gram,index", [("words", 4, deep_nodes(12)), ("bytes", 8, equal_neighbours(12))], ids=["words", "bytes"])
def test_no_index_holds_a_common_text_of_all_documents(spark, kind, gram, index, common):
    """Made-up documents with one line or passage in common, amid text that differs."""
    draw = random.Random(6)
    letters = [chr(i) for i in range(0x21, 0x7F)]
    text = lambda n: draw.choices(letters, k=n)
    middle = text(common)
    units = [text(30) + middle + text(30) for _ in range(400)]
    rows = [(" " if kind == "words" else "").join(u) for u in units]

    def small_index(units, starts):
        if len(starts) > 200:
            raise MemoryError(f"{len(starts)} windows at once")
        return index(units, starts)

    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in with_repeated_spans(df, Units(kind, 12, gram, small_index), crowded=10, index_bytes=100).collect()}
    edges = [np.flatnonzero(np.diff([0, *mask, 0])).tolist() for mask in covered(units, 12)]
    assert got == {i: e or None for i, e in enumerate(edges)}


def test_no_index_holds_a_long_group_of_few_pieces(spark):
    """Made-up documents with one line in common: fewer than a crowd, but too long for one index."""
    draw = random.Random(7)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    rows = [text(30) + "=common==" + text(30) for _ in range(400)]

    def small_index(units, starts):
        if len(units) > 1000:
            raise MemoryError(f"{len(units)} units at once")
        return equal_neighbours(12)(units, starts)

    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in with_repeated_spans(df, Units("bytes", 12, 8, small_index), index_bytes=100, crowded_units=500).collect()}
    edges = [np.flatnonzero(np.diff([0, *mask, 0])).tolist() for mask in covered([list(r) for r in rows], 12)]
    assert got == {i: e or None for i, e in enumerate(edges)}


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0 and remove_repeated_bytes(df).count() == 0


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = np.tile(rng.integers(1, rng.integers(2, 5), rng.integers(0, 15)), rng.integers(1, 5))
        assert suffix_array(text, 10**6).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
