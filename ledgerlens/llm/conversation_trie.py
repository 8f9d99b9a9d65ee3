"""The prefix trie of conversations: what they share from their first turn on.

Each turn becomes a record of 16 bytes, and a conversation the sequence of its
records, so sorting conversations puts those with a common beginning next to each
other.  The sorted sequences are cut into shards.  A shard writes its part of the
trie as balanced parentheses: where a node closes delimits its subtree, and running
sums over the nodes give what a subtree holds.  All figures of a node are sums or
minima, so nodes that several shards share, along their common spines, are merged by
adding up; each shard is told how many turns it shares with its neighbours, so that
nothing is counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from ledgerlens.llm.parentheses import Parentheses
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

RECORD = 16
IDS_PER_PIECE_BITS = 12
SEQUENCES = "key binary, members long, least long, ends string"
NODES = (
    "spine binary, parent_spine binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order, of each conversation of ``turns`` (conv_id, turn, role, text).

    A turn is a record in hexadecimal: 12 bytes of a digest of role and text, and 4
    bytes of the text's length in bytes.  NULL turns come first; equal ones go by
    role and text.  NULL roles and texts are empty; rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    record = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    # The beginning of the text settles nearly all ties; the digest settles the rest.
    place = F.struct(F.col("turn").isNotNull(), "turn", role, F.substring(text, 1, 32), record.alias("record"))
    ordered = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.record").alias("turns"))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from sorted pieces: how many conversations it has, the least, and a digest of their ids."""
    names, key, state = [f.split()[0] for f in SEQUENCES.split(", ")], None, None
    for batch in batches:
        done = []
        for now, ids, members, least in zip(*(batch[c].to_pylist() for c in ("key", "ids", "members", "least"))):
            if now != key:
                if state:
                    done.append((key, *state[:2], state[2].hexdigest()))
                key, state = now, [0, least, hashlib.sha256()]
            else:
                state[2].update(b",")
            state[0] += members
            state[2].update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done))))
    if state:
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([key], [state[0]], [state[1]], [state[2].hexdigest()]))))


def _common(a: bytes, b: bytes) -> int:
    """Number of records with which both sequences begin."""
    size = min(len(a), len(b)) // RECORD
    left, right = (np.frombuffer(x, "<u8", size * 2).reshape(-1, 2) for x in (a, b))
    differ = np.flatnonzero((left != right).any(axis=1))
    return int(differ[0]) if len(differ) else size


@pandas_udf(LongType())
def _common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else _common(x, y) for x, y in zip(a, b)], dtype="int64")


def range_min(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each of many ranges, none of them empty."""
    out, level = np.empty(len(start), values.dtype), np.frexp(end - start)[1] - 1
    for height in range(int(level.max(initial=-1)) + 1):
        some, width = np.flatnonzero(level == height), 1 << height
        out[some] = np.minimum(values[start[some]], values[end[some] - width])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
    return out


def _spine_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each of the first beginnings of a sequence, from no turn to ``depth`` turns."""
    digest, names = hashlib.blake2b(digest_size=RECORD), []
    for at in range(depth + 1):
        names.append(digest.copy().digest())
        digest.update(key[at * RECORD : (at + 1) * RECORD])
    return names


def _subtrees(shard: pa.Table) -> pa.Table:
    """The nodes of a shard's sequences; those shared with a neighbouring shard carry a name in ``spine``."""
    shard = shard.sort_by("key")
    keys = shard["key"].to_pylist()
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    joined = b"".join(keys)
    records, sizes = np.frombuffer(joined, "<u8").reshape(-1, 2), np.frombuffer(joined, ">u4")[3::4].astype(np.int64)
    length = np.array([len(k) // RECORD for k in keys])
    start = np.cumsum(length) - length

    # Turns that each sequence shares with the one before it, and so the nodes that it adds.
    both = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(both)), both)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((records[start[pair] + turn] != records[start[pair + 1] + turn]).any(axis=1))
    shared = np.concatenate([[0], both])
    which, first = np.unique(pair[differ], return_index=True)
    shared[which + 1] = turn[differ[first]]
    fresh = length - shared
    nodes = 1 + int(fresh.sum())
    of = np.repeat(np.arange(len(keys)), fresh)
    depth = np.zeros(nodes, np.int64)
    depth[1:] = shared[of] + 1 + np.arange(nodes - 1) - np.repeat(np.cumsum(fresh) - fresh, fresh)
    size = np.zeros(nodes, np.int64)
    size[1:] = sizes[start[of] + depth[1:] - 1]

    # Parentheses: the root opens; each sequence closes what it does not share and opens what it adds.
    runs = np.zeros(2 * len(keys) + 4, np.int64)
    runs[1], runs[3:-2:2], runs[-2] = 1, fresh, length[-1] + 1
    runs[4:-2:2] = length[:-1] - shared[1:]
    opens = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    opened = np.flatnonzero(opens)
    node = np.arange(nodes)
    end = np.cumsum(opens)[Parentheses(opens).close(opened)]

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[node]

    last = np.cumsum(fresh)
    ending, least = np.zeros(nodes, np.int64), np.full(nodes, np.iinfo(np.int64).max)
    ending[last], least[last] = shard["members"].to_numpy(), shard["least"].to_numpy()
    least = range_min(least, node, end)
    leaf = ~opens[opened + 1]
    leaf[last[-1]] &= after != length[-1]
    own = node > before
    members = below(ending)
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted(depth[by_depth] * nodes + by_depth, (depth - 1) * nodes + node) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:][own[1:]], minlength=nodes)

    names = dict(enumerate(_spine_names(keys[0], before)))
    rightmost = np.flatnonzero((end == nodes) & (depth <= after))
    names |= dict(zip(rightmost.tolist(), _spine_names(keys[-1], after)))
    spine, ends = np.full(nodes, None), np.full(nodes, None)
    spine[list(names)] = list(names.values())
    ends[last] = shard["ends"].to_pylist()
    parent_spine = spine[parent]
    parent_spine[0] = None
    unknown = np.array([name is not None for name in parent_spine])
    unknown[0] = True
    return pa.Table.from_arrays(
        [
            pa.array(spine, pa.binary()), pa.array(parent_spine, pa.binary()), pa.array(depth), pa.array(least),
            pa.array(least[parent], mask=unknown), pa.array(members), pa.array(children), pa.array(below(leaf)),
            pa.array(below(members * size) - below(own * size)), pa.array(ends, pa.string()),
        ],
        [f.split()[0] for f in NODES.split(", ")],
    )


def prefix_trie(sequences: DataFrame, turns_per_shard: int = 500_000) -> DataFrame:
    """The nodes of the trie of ``sequences`` (conv_id, and turns as ``turn_sequences`` writes them).

    A node stands for a beginning of ``depth`` turns, from the root of none.
    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the node above (NULL for the root); ``n_children`` and
    ``n_leaves`` count nodes directly below and childless nodes in the subtree, the
    node included.  ``saved_tokens`` adds up, over the subtree, the bytes of each
    node's last text times the conversations that need not hold it again.
    ``ends_sha256`` is the digest of the ids, in order, of conversations that end here.

    No sequences make no nodes.  A conversation is held as one row of 16 bytes a
    turn; ids are unique, as ``turn_sequences`` makes them.
    """
    spark = sequences.sparkSession
    key = F.unhex(F.array_join("turns", "")).alias("key")
    keyed = write_and_read(spark, sequences.select("conv_id", key), "sequences")
    turns = keyed.agg(F.sum(F.length("key"))).first()[0]
    if turns is None:
        return spark.createDataFrame([], NODES).drop("spine", "parent_spine")
    # A conversation with very many copies comes in pieces of ids, not as a row for each.
    piece = F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = keyed.groupBy("key", piece).agg(ids.alias("ids"), F.count("*").alias("members"), F.min("conv_id").alias("least"))
    ranged = pieces.repartitionByRange(turns // RECORD // turns_per_shard + 1, "key").sortWithinPartitions("key", "piece")
    distinct = ranged.mapInArrow(_distinct, SEQUENCES).withColumn("shard", F.spark_partition_id())
    distinct = write_and_read(spark, distinct, "sequences-distinct")

    # One row per shard: how many turns its first and last sequences share with the neighbours.
    order = Window.orderBy("shard")
    edges = distinct.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = edges.select("shard", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    edges = edges.select("shard", _common_turns("previous", "first").alias("before"), _common_turns("last", "next").alias("after"))
    shards = distinct.join(broadcast_if_small(write_and_read(spark, edges, "shard-edges")), "shard")
    nodes = write_and_read(spark, shards.groupBy("shard").applyInArrow(_subtrees, NODES), "trie")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.filter("spine IS NOT NULL").groupBy("spine").agg(
        F.max("parent_spine").alias("parent_spine"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = write_and_read(spark, merged, "trie-spines")
    above = merged.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("above"))
    whole = nodes.filter("spine IS NULL").unionByName(merged).join(broadcast_if_small(above), "parent_spine", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that continue one another.

    Of every five conversations in a row, each begins with some turns of the first
    and goes on with its own turns after as many: sampled replies to a shared
    beginning, whose length a checksum of the conversation's id decides.
    """
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    own = write_and_read(spark, turn_sequences(turns), "conversations")
    first = own.select(F.col("conv_id").alias("base"), F.col("turns").alias("beginning"))
    joined = own.withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(5))).join(first, "base", "left")
    shared = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    begun = F.coalesce(F.slice("beginning", 1, shared), F.array().cast("array<string>"))
    rest = F.slice("turns", shared + 1, F.size("turns"))
    return prefix_trie(joined.select("conv_id", F.concat(begun, rest).alias("turns")))
