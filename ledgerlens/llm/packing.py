"""Pack documents into training sequences along a space-filling curve.

Each document becomes a point in a few dimensions: the mean of fixed random vectors
of its tokens.  Similar documents get near points.  Sorted by their place on a
Hilbert curve, which keeps near points together, the documents form one stream of
tokens that is cut every ``length`` tokens, so only its end can need padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.tables import documents, in_small_batches, slices
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

DIMENSIONS = 3
BITS = 16
END = 1


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of points (rows of integers below 2^bits)."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations of the cells that hold the point, from the largest in
        low = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


class WordEncoder:
    """Token ids of columns of words.

    The vocabulary drops white space, so words can be encoded apart.  It also parts
    letters from marks, and a token that closes a run of letters is known by its
    ending, so many words of letters go through the library in one call.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.size = max(tokens.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.closes = np.zeros(self.size, bool)
        self.closes[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _encode_parts(self, parts: pa.StringArray) -> pa.ListArray:
        letters = pc.match_substring_regex(parts, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        order = np.argsort(~letters, kind="stable")
        words, n = parts.take(pa.array(order)).to_pylist(), int(letters.sum())
        ids, lengths = [np.empty(0, self.dtype)], [np.zeros(1, np.int64)]
        for at in [*range(0, n, 500), *range(n, len(words))]:
            some = words[at : min(at + 500, n)] if at < n else [words[at]]
            found = self._encode(" ".join(some))
            ends = np.flatnonzero(self.closes[found]) + 1 if at < n else np.array([len(found)])
            if len(ends) != len(some):  # not what the vocabulary takes for letters
                each = [self._encode(w) for w in some]
                found, ends = np.concatenate(each), np.cumsum([len(x) for x in each])
            ids.append(found)
            lengths.append(np.diff(ends, prepend=0))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(lengths)), pa.int32()), pa.array(np.concatenate(ids)))
        return lists.take(pa.array(np.argsort(order)))

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word; marks behind letters are encoded apart from them."""
        parts = pc.split_pattern(pc.replace_substring_regex(words, r"^(\p{L}+)([!-/:-@\[-`{-~]+)$", r"\1 \2"), " ")
        different = parts.flatten().dictionary_encode()
        ids = self._encode_parts(different.dictionary).take(different.indices)
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(pa.array(ends[parts.offsets.to_numpy()], pa.int32()), ids.flatten())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """The encoder of the vocabulary last used, kept for all tasks of a worker process."""
    return WordEncoder(vocabulary)


def _tokenize(vocabulary: str):
    """Token ids as bytes, with an end token, their number, and the curve key of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        vectors = np.random.default_rng(11).standard_normal((DIMENSIONS, encode.size))
        for batch in slices(batches, size=8_000_000):  # each different word of a slice is encoded once
            text = batch["text"].fill_null("")
            if not pc.any(pc.match_substring(text, "<|")).as_py():  # special strings keep their case
                text = pc.ascii_lower(text)
            words = pc.ascii_split_whitespace(text)
            bounds, words = words.offsets.to_numpy(), words.flatten().dictionary_encode()
            known, word = encode(words.dictionary), words.indices
            del text, words
            before = np.append(0, np.cumsum(known.value_lengths().to_numpy().astype(np.int64)[word]))
            ends = before[bounds[1:]]
            del before
            ids = np.insert(known.take(word).flatten().to_numpy(), ends, END)
            ends = ends + np.arange(1, len(ends) + 1)
            starts = np.append(0, ends[:-1])
            mean = np.column_stack([np.add.reduceat(v[ids], starts) for v in vectors]) / np.sqrt(ends - starts)[:, None]
            scaled = (1 / (1 + np.exp(-mean / 4)) * (2**BITS - 1)).astype(np.int64)
            offsets = pa.array(np.append(0, ends) * encode.dtype.itemsize, pa.int32())
            column = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column, pa.array(ends - starts), pa.array(hilbert_key(scaled))], ["doc_id", "ids", "tokens", "place"])

    return run


def _run_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the tokens of a partition, in the order in which its rows arrive."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        tokens = batch["tokens"].to_numpy()
        before = total + np.cumsum(tokens) - tokens
        total += int(tokens.sum())
        yield pa.RecordBatch.from_arrays([batch["row"], batch["tokens"], pa.array(np.full(len(batch), part, np.int32)), pa.array(before)], ["row", "tokens", "part", "before"])


def _cut(length: int):
    """Cut documents where a sequence ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            total, position = batch["tokens"].to_numpy(), batch["position"].to_numpy()
            pieces = (position + total - 1) // length - position // length + 1
            of = np.repeat(np.arange(len(batch)), pieces)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = position[of] // length + nth
            begins = np.maximum(position[of], sequence * length)
            size = np.minimum(position[of] + total[of], (sequence + 1) * length) - begins
            data = b"".join(batch["ids"].to_pylist())
            ids = np.frombuffer(data, f"<u{len(data) // int(total.sum())}").astype("<u4")
            ends = np.cumsum(size)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - size).tolist(), ends.tolist())]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view("<i4")))
            numbers = [begins - position[of], size, np.array(crc, np.int64), total[of], sequence, begins - sequence * length]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of)), *map(pa.array, numbers), lists],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


@in_small_batches
def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Pieces of the documents (doc_id, text) with their place in sequences of ``length`` tokens.

    ``vocabulary`` is the path of a tokenizers file that drops white space.  Every
    document ends with the token END, which is all that a NULL or empty one has.
    Each token lies in one piece: ``ids``, with its document's ``doc_tokens``, the
    piece's ``start`` there, and ``sequence_id`` and ``offset``.  All sequences are
    full but the last, which is to be padded.  Rows with a NULL id and repeated
    rows are packed like any other.  Pieces come in no particular order: only keys
    and lengths are sorted along the curve, the tokens stay where they are.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        tokenize = _tokenize(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, ids binary, tokens long, place long")
    tokens = write_and_read(spark, tokens.withColumn("row", F.monotonically_increasing_id()), "pack-tokens")
    ordered = tokens.select("place", "row", "tokens").repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    numbered = write_and_read(spark, ordered.select("row", "tokens").mapInArrow(_run_on, "row long, tokens long, part int, before long"), "pack-order")
    parts = numbered.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = write_and_read(spark, parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier")), "pack-parts")
    places = numbered.join(broadcast_if_small(parts), "part").select("row", (F.col("earlier") + F.col("before")).alias("position"))
    places = write_and_read(spark, places, "pack-places")
    placed = tokens.join(broadcast_if_small(places), "row").select("doc_id", "ids", "tokens", "position")
    return placed.mapInArrow(_cut(length), f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: where it lies in the sequences of 2048 tokens; by default of word_bpe_49k.json in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, tables_dir), vocabulary).drop("ids")
