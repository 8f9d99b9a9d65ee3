"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints within three bits of each other agree in one of their two halves up
to a single bit.  So each fingerprint is filed under both of its halves, and looks
into the Hamming ball of radius one around each half; what shares a table entry
is compared in full.  Of two halves one bit apart only the one that has the bit
looks up the other, which halves the lookups and loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.llm.components import connected_components, roots
from ledgerlens.llm.tables import documents, written_once
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 if most of the text's shingle hashes have it; 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text, words: int = SHINGLE_WORDS):
    """Column of SimHash fingerprints as signed 64-bit integers."""

    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = [fingerprint((t or "").encode(), words) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def _link(distance: int, block: int = 4_000_000):
    """Compare the fingerprints that share a table entry; entries arrive whole and sorted, those filed there first."""

    def links(entry: np.ndarray, filed: np.ndarray, print_: np.ndarray) -> pa.RecordBatch | None:
        start = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        end = np.repeat(np.append(start[1:], len(entry)), np.diff(start, append=len(entry)))
        left = np.flatnonzero(filed & (end - np.arange(len(entry)) > 1))
        if not len(left):
            return None
        nodes, node = np.unique(print_, return_inverse=True)
        root = np.arange(len(nodes))
        todo = np.cumsum(end[left] - left - 1)
        at = 0
        while at < len(left):
            upto = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + block, "right")))
            some = left[at:upto]
            n = end[some] - some - 1
            a = np.repeat(some, n)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            near = np.bitwise_count(print_[a] ^ print_[b]) <= distance
            a, b = node[a[near]], node[b[near]]
            root = roots(np.concatenate([np.arange(len(nodes)), a]), np.concatenate([root, b]), len(nodes))
            at = upto
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved].view(np.int64)), pa.array(nodes[root[moved]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("entry", "visits", "fingerprint")])
            held.append(rows)
            if sum(x.shape[1] for x in held) < 200_000:
                continue
            rows = np.concatenate(held, axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1]))
            held = [rows[:, cut:]]
            if cut and (found := links(rows[0, :cut], rows[1, :cut] == 0, rows[2, :cut].view(np.uint64))):
                yield found
        rows = np.concatenate(held, axis=1) if held else np.empty((3, 0), np.int64)
        if rows.shape[1] and (found := links(rows[0], rows[1] == 0, np.ascontiguousarray(rows[2]).view(np.uint64))):
            yield found

    return run


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and ``root`` of every fingerprint within ``distance`` bits (3 at most) of another.

    ``prints`` holds different fingerprints.  Fingerprints that reach each other
    over any number of links have the same root.
    """
    if not 0 <= distance <= 3:
        raise ValueError("halves and balls of radius one cover distances from 0 to 3")
    entries = None
    for half in (0, 1):
        value = F.col("fingerprint").bitwiseAND(0xFFFFFFFF) if half == 0 else F.shiftrightunsigned("fingerprint", 32)
        own = prints.select("fingerprint", value.alias("value"))
        ball = F.expr(f"transform(filter(sequence(0, 31), i -> getbit(value, i) = 1), i -> 2 * (value ^ shiftleft(1L, i)) + {half})")
        filed = own.select((F.col("value") * 2 + half).alias("entry"), F.lit(0).alias("visits"), "fingerprint")
        visits = own.select(F.explode(ball).alias("entry"), F.lit(1).alias("visits"), "fingerprint")
        entries = filed.union(visits) if entries is None else entries.union(filed).union(visits)
    entries = entries.repartition("entry").sortWithinPartitions("entry", "visits", "fingerprint")
    found = connected_components(entries.mapInArrow(_link(distance), "a long, b long"))
    return found.select(F.col("node").alias("fingerprint"), "root").union(found.select(F.col("root").alias("fingerprint"), "root").distinct())


def _groups(rows: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, ``component_id`` and ``root``, which names a group also where ids are missing, of ``rows`` (doc_id, fingerprint)."""
    spark = rows.sparkSession
    distinct = write_and_read(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints-distinct")
    linked = link_fingerprints(distinct.select("fingerprint"), distance)
    known = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    known = write_and_read(spark, known, "fingerprints-known")
    component = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return known.join(component, "root").select("fingerprint", "component_id", "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs`` (columns doc_id, text).

    The component is the smallest doc_id reachable over links between
    fingerprints of at most ``distance`` differing bits.  Texts that are NULL,
    empty or blank have fingerprint 0 and link like any other; rows with a NULL
    doc_id take part, and their component is NULL only if no other id is in it;
    repeated rows stay repeated.
    """
    rows = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    rows = write_and_read(docs.sparkSession, rows, "fingerprints")
    return rows.join(_groups(rows, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group: that with its smallest doc_id.

    Of a group without any id, and of rows of a group that repeat its smallest id,
    one row stays.  Groups stay apart even if they share an id or have none.
    """
    rows = written_once(docs, "fingerprints", fingerprint=fingerprints(F.col("text"), shingle_words))
    found = rows.select("at", F.col("row.doc_id").alias("doc_id"), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at"))["at"].alias("at")
    chosen = found.join(_groups(found, distance).select("fingerprint", "root"), "fingerprint").groupBy("root").agg(first)
    chosen = write_and_read(docs.sparkSession, chosen.select("at"), "fingerprints-chosen")
    return rows.join(broadcast_if_small(chosen), "at", "left_semi").select("row.*")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
