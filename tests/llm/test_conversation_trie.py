"""The conversation trie against one built as a plain dictionary of prefixes.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm.conversation_trie import conversation_prefixes, prefix_trie, range_min, turn_sequences
from ledgerlens.llm.parentheses import Parentheses

TURNS = "conv_id long, turn long, role string, text string"


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items() if conv is not None}


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    rows = set()
    for prefix, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        above = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(own), len(prefix), above, len(own), children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("per_shard", [20, 500_000])
def test_trie_matches_plain_prefixes(spark, per_shard):
    draw, rows = random.Random(3), [(None, 0, "user", "no conversation")]
    for conv in draw.sample(range(-50, 20_000), 150):
        for turn in range(draw.choice([1, 2, 3, 5, 30])):
            text = draw.choice(["hello", "hello", "hello", "wie geht's? ö", None, ""])
            rows.append((conv, draw.choice([turn] * 9 + [None]), draw.choice(["user"] * 5 + [None]), text))
    rows += [(30_000 + i, t, "user", "the same") for i in range(40) for t in range(3)] + rows[:5]
    sequences = turn_sequences(spark.createDataFrame(rows, TURNS).repartition(5))
    got = [tuple(r) for r in prefix_trie(sequences, per_shard).collect()]
    want = plain_trie(in_order(rows))
    assert len(got) == len(want) and set(got) == want


def test_conversations_without_turns_belong_to_the_root(spark):
    df = spark.createDataFrame([(1, []), (2, []), (7, ["0" * 32])], "conv_id long, turns array<string>")
    assert {r[:7] for r in map(tuple, prefix_trie(df).collect())} == {(1, 0, None, 3, 1, 1, 0), (7, 1, 1, 1, 0, 1, 0)}
    assert prefix_trie(df.limit(0)).count() == 0


def test_continued_conversations(spark, tmp_path):
    draw = random.Random(5)
    rows = [(c, t, "user", draw.choice("ab")) for c in [*range(1, 40), 205, 206, 207] for t in range(draw.randint(1, 12))]
    spark.createDataFrame(rows, TURNS).write.parquet(f"{tmp_path}/conversations.parquet")
    own = in_order(rows)
    begun = {c: own.get(c - c % 5, [])[: (h := zlib.crc32(str(c).encode()) % 9)] + own[c][h:] for c in own}
    assert {tuple(r) for r in conversation_prefixes(spark, str(tmp_path)).collect()} == plain_trie(begun)


@pytest.mark.parametrize("block", [1, 4, 64])
def test_closing_parentheses(block):
    draw = random.Random(block)
    opens, depth = [True], 1
    while depth:
        opens.append(len(opens) < 500 and draw.random() < 0.52 or depth == 1 and len(opens) < 400)
        depth += 1 if opens[-1] else -1
    stack, close = [], {}
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            close[stack.pop()] = at
    at = np.array(sorted(close))
    assert Parentheses(np.array(opens), block).close(at).tolist() == [close[i] for i in at]


def test_range_min():
    draw = np.random.default_rng(1)
    values, start = draw.integers(0, 99, 200), draw.integers(0, 199, 300)
    end = np.array([draw.integers(s + 1, 201) for s in start])
    assert range_min(values, start, end).tolist() == [values[a:b].min() for a, b in zip(start, end)]
