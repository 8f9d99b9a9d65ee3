"""Remove byte strings that occur more than once, with suffix arrays built by a difference cover.

Spark deals the suffixes that can repeat to partitions (``repeats``).  Each
partition sorts its own with the difference-cover algorithm: the suffixes at two
of every three places are named by their sorted triples, the names are sorted by
recursion, the remaining suffixes are merged in, and neighbours in the finished
order are compared over the wanted length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from ledgerlens.llm.repeats import Units, gram_hashes, with_repeated_spans
from ledgerlens.llm.tables import documents


def _names(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Order of the triples, the rank of each from 1 (equal for equal triples), and whether all differ."""
    if max(a.max(), b.max(), c.max()) < 2**21:
        keys = (a << 42) | (b << 21) | c
        order = np.argsort(keys)
        new = np.diff(keys[order]) != 0
    else:
        order = np.lexsort((c, b, a))
        new = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0) | (np.diff(c[order]) != 0)
    rank = np.empty(len(a), np.int64)
    rank[order] = np.cumsum(np.concatenate([[1], new]))
    return order, rank, bool(new.all())


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (positive integers), sorted by at least their first ``depth`` symbols."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([text.astype(np.int64), [0, 0, 0]])
    # The sample: places 1 and 2 of every three; a last triple of zeros keeps the two halves apart.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    order, rank, differ = _names(t[sample], t[sample + 1], t[sample + 2])
    if not differ and depth > 3:
        order = suffix_array(rank, -(-depth // 3))
        rank = np.empty(len(sample), np.int64)
        rank[order] = np.arange(1, len(sample) + 1)
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = rank
    sample = sample[order]
    sample = sample[sample < n]
    # The rest starts with one symbol and goes on with a suffix of the sample.
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort((t[rest] << 32) | ranks[rest + 1])]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted((t[first] << 32) | ranks[first + 1], (t[rest] << 32) | ranks[rest + 1])
    pair = lambda i: ((t[i] << 32) | t[i + 1], ranks[i + 2])
    before += _search_pairs(pair(second), pair(rest))
    return np.insert(sample, before, rest)


def _search_pairs(among: tuple[np.ndarray, np.ndarray], wanted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many sorted pairs are smaller than each wanted pair."""
    heads = among[0][np.concatenate([[True], among[0][1:] != among[0][:-1]])[: len(among[0])]]

    def place(pair):
        at = np.searchsorted(heads, pair[0])
        known = np.append(heads, -1)[at] == pair[0]
        return (at << 32) | np.where(known, pair[1], 0)

    return np.searchsorted(place(among), place(wanted))


def equal_neighbours(length: int):
    """An index of byte strings: which starts share their first ``length`` bytes with a neighbour in the suffix array."""

    def index(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(data), bool)
        wanted[starts] = True
        order = suffix_array(data.astype(np.int64) + 1, length)
        order = order[wanted[order]]
        left, right = order[:-1], order[1:]
        half = 1 << (length.bit_length() - 1)
        hashes = gram_hashes(data, half)  # two of these overlap to cover the length
        same = (hashes[left] == hashes[right]) & (hashes[left + length - half] == hashes[right + length - half])
        twice = np.zeros(len(data), bool)
        twice[left[same]] = twice[right[same]] = True
        return twice[starts]

    return index


@pandas_udf(StructType().add("kept_bytes", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long"))
def _keep_bytes(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for t, s in zip(text, spans):
        data = t.encode() if t is not None else b""
        cuts = [0, *(s if s is not None else []), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        out.append((kept, len(data), len(data) - len(kept), len(cuts) // 2 - 1))
    return pd.DataFrame(out, columns=["kept_bytes", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's UTF-8 bytes without those in strings of ``length`` bytes that also start anywhere else.

    Matches never cross documents; overlapping occurrences count, every
    occurrence is removed, and repeats are judged on the texts as given.  Adds
    ``kept_bytes`` (which may cut a character in two), ``n_bytes``, ``n_removed``
    and ``n_spans``, the number of separate stretches removed, replacing columns
    of those names.  NULL counts as an empty text; repeated rows count as separate
    documents; an empty table gives an empty one.
    """
    spans = with_repeated_spans(docs, Units("bytes", length, min(32, 1 << (length.bit_length() - 1)), equal_neighbours(length)))
    kept = [c for c in docs.columns if c not in ("kept_bytes", "n_bytes", "n_removed", "n_spans", "spans")]
    return spans.withColumn("spans", _keep_bytes("text", "spans")).select(*kept, "spans.*")


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes in repeated strings of 400, stretches removed, and the digest of the rest."""
    kept = remove_repeated_bytes(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
