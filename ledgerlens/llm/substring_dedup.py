"""Remove passages of many words that occur more than once, with prefix-partitioned suffix trees.

Suffixes are dealt to Spark partitions by prefixes of variable length
(``repeats``), so each group fits in memory.  A partition descends the suffix
tree of its group: nodes with one suffix below them are leaves and drop out, and
the internal nodes that reach the wanted depth are the repeats.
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


def deep_nodes(depth: int, edge: int = 8):
    """An index of suffixes: which of them share a tree node at ``depth`` words or deeper.

    An edge carries up to ``edge`` words (a power of two), compared by a 64-bit hash.
    """

    def index(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        twice = np.arange(len(starts))
        node = np.zeros(len(starts), np.uint64)
        at = 0
        while at < depth and len(twice):
            width = edge
            while at + width > depth:
                width //= 2
            label = gram_hashes(words, width)[starts[twice] + at]
            _, node, below = np.unique(label + node * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
            branching = below[node] > 1
            twice, node = twice[branching], node[branching].astype(np.uint64)
            at += width
        found = np.zeros(len(starts), bool)
        found[twice] = True
        return found

    return index


@pandas_udf(StructType().add("kept_text", "string").add("n_words", "long").add("n_removed", "long"))
def _keep_words(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for t, s in zip(text, spans):
        words = t.encode().split() if t is not None else []
        n = len(words)
        if s is not None:
            for a, b in zip(s[-2::-2], s[::-2]):
                del words[a:b]
        out.append((b" ".join(words).decode(), n, n - len(words)))
    return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])


# A caller's filter on the results must not make Spark cut each text twice, with two Python workers a task.
_keep_words_once = _keep_words.asNondeterministic()


def remove_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """Each document with its words that are in no repeated passage, joined by single spaces.

    A passage of ``words`` consecutive words repeats if the same words also start
    anywhere else, in the same text or another; every occurrence is removed, and
    repeats are judged on the texts as given.  White space between words does not
    count.  Adds ``kept_text``, ``n_words`` and ``n_removed`` (replacing columns of
    those names).  A NULL or blank text has no words and an empty ``kept_text``;
    repeated rows count as separate documents; an empty table gives an empty one.
    """
    spans = with_repeated_spans(docs, Units("words", words, min(8, 1 << (words.bit_length() - 1)), deep_nodes(words)))
    kept = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed", "spans")]
    return spans.withColumn("spans", _keep_words_once("text", "spans")).select(*kept, "spans.*")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages of 35 words, and the digest of the rest."""
    kept = remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
