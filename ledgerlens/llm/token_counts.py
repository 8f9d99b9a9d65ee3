"""Token counts of a byte-level BPE vocabulary, by merging ragged arrays of symbols.

Texts are split into pre-tokens.  Those not seen before by a task are held
together as one ragged array of byte symbols.  In each round every pre-token
applies the merge of lowest rank among its neighbouring pairs, all at once; the
symbols left when no pair merges are its tokens.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import documents

# The vocabulary's split pattern.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True, eq=False)
class MergeTable:
    """Merges as sorted pair keys with their ranks and results, byte symbols, and special strings."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    of_byte: np.ndarray
    special: tuple[str, ...]
    path: str


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 as is, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> MergeTable:
    """Read the merges of a byte-level BPE file in the tokenizers library's JSON format."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    ids, merges = content["model"]["vocab"], content["model"]["merges"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    results = np.array([ids[a + b] for a, b in merges], np.int64)
    of_byte = np.zeros(256, np.int64)
    for char, byte in _printable_bytes().items():
        of_byte[byte] = ids[char]
    order = np.argsort(pairs)
    return MergeTable(pairs[order], order, results[order], of_byte, tuple(x["content"] for x in content["added_tokens"]), path)


def _merge_finder(table: MergeTable, bits: int = 20):
    """A function from pair keys to places in the merge table, -1 for pairs that do not merge, by open addressing."""
    slots = np.full(1 << bits, -1, np.int64)
    slot = lambda keys: ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
    for place, at in enumerate(slot(table.pairs).tolist()):
        while slots[at] >= 0:
            at = (at + 1) % len(slots)
        slots[at] = place

    def find(keys: np.ndarray) -> np.ndarray:
        at = slot(keys)
        found = slots[at]
        open_ = np.flatnonzero((found >= 0) & (table.pairs[found] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(slots)
            found[open_] = slots[at[open_]]
            open_ = open_[(found[open_] >= 0) & (table.pairs[found[open_]] != keys[open_])]
        return found

    return find


def merged_lengths(words: list[bytes], table: MergeTable, find=None) -> np.ndarray:
    """Number of tokens of each pre-token."""
    find = find or _merge_finder(table)
    size = np.array([len(w) for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), size)
    symbol = table.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.where(size > 0, 1, 0)
    none = len(table.pairs)
    while len(symbol) > 1:
        place = find(symbol[:-1] << 32 | symbol[1:])
        rank = np.where((place >= 0) & (owner[:-1] == owner[1:]), table.ranks[place], none)
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        best = np.minimum.reduceat(np.append(rank, none), first)
        going = best < none
        length = np.diff(first, append=len(owner))
        counts[owner[first[~going]]] = length[~going]  # nothing left to merge: what stands are the tokens
        where = np.flatnonzero((rank == np.repeat(best, length)[:-1]) & (rank < none))
        # Of overlapping pairs, as in "aaa", every other one from the left merges.
        nth = np.arange(len(where))
        begins = np.diff(where, prepend=-2) > 1
        where = where[(nth - np.maximum.accumulate(np.where(begins, nth, 0))) % 2 == 0]
        symbol[where] = table.results[place[where]]
        keep = np.repeat(going, length)
        keep[where + 1] = False
        symbol, owner = symbol[keep], owner[keep]
    if len(symbol):
        counts[owner] = 1
    return counts


def token_counter(table: MergeTable, memory: int = 200_000):
    """A function from a list of texts to their token counts; it remembers up to ``memory`` stretches of text.

    No pre-token reaches over a single space between other characters than white
    space, so such texts are counted stretch by stretch, each with the space before it.
    """
    split = regex.compile(PRE_TOKEN).findall
    special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
    find = _merge_finder(table)
    known: dict[str, int] = {}

    def count_afresh(texts: list[str]) -> list[int]:
        parts = [special.split(t) if special else [t] for t in texts]  # a special string is one token
        words = [[w for part in x for w in split(part)] for x in parts]
        new = list({w for x in words for w in x})
        count = dict(zip(new, merged_lengths([w.encode() for w in new], table, find).tolist()))
        return [sum(map(count.__getitem__, x)) + len(part) - 1 for x, part in zip(words, parts)]

    def count_stretches(stretches: list[str]) -> list[int]:
        """Tokens of each stretch with a space before it, all split in one go."""
        text = " " + " ".join(stretches)
        if not stretches or special and special.search(text):
            return count_afresh([" " + x for x in stretches])
        words = split(text)
        tokens = np.append(merged_lengths([w.encode() for w in words], table, find), 0)
        begins = np.cumsum([0, *map(len, words)])
        stretch = np.cumsum([0, *(len(x) + 1 for x in stretches[:-1])])
        return np.add.reduceat(tokens, np.searchsorted(begins, stretch)).tolist()

    def count(texts: list[str]) -> list[int]:
        totals, at = [], 0
        while at < len(texts):
            upto, size = at, 0
            while upto < len(texts) and size < 2_000_000:
                size += len(texts[upto])
                upto += 1
            stretches = [t.split(" ") for t in texts[at:upto]]
            plain = [not any(" " + c in t or c + " " in t for c in filter(str.isspace, set(t))) for t in texts[at:upto]]
            if len(known) > memory:
                known.clear()
            new = list({w for x, easy in zip(stretches, plain) if easy for w in x[1:]}.difference(known))
            rest = [x[0] if easy else t for t, x, easy in zip(texts[at:upto], stretches, plain)]
            known.update(zip(new, count_stretches(new)))
            totals += [n + (sum(map(known.__getitem__, x[1:])) if easy else 0) for n, x, easy in zip(count_afresh(rest), stretches, plain)]
            at = upto
        return totals

    return count


# The counter of the vocabulary last used, kept for all tasks of a worker process.
_COUNTERS: dict = {}


def _counter_of(table: MergeTable):
    if table.path not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[table.path] = token_counter(table)
    return _COUNTERS[table.path]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), replacing columns so named.

    ``vocabulary`` is the path of a byte-level BPE file, read once here; the merges
    go to the tasks.  No begin or end tokens are added; a special string within a
    text counts as the one token it stands for.  NULL counts as an empty text, with
    no tokens.  Rows with NULL ids and repeated rows are kept as they are.
    """
    table = read_merges(vocabulary)
    @pandas_udf(StructType().add("n_bytes", "long").add("n_tokens", "long"))
    def counts(texts: pd.Series) -> pd.DataFrame:
        texts = ["" if t is None else t for t in texts]
        return pd.DataFrame({"n_bytes": [len(t.encode()) for t in texts], "n_tokens": _counter_of(table)(texts)})

    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), counts("text").alias("counts"))
    return counted.select("row.*", "counts.*", (F.col("counts.n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than 512; by default of byte_bpe_50k.json in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)\
        .select("doc_id", "n_bytes", "n_tokens", "over_limit")
