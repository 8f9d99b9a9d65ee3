"""Where windows of a fixed length occur more than once in a corpus.

Two operators remove long repeated passages: one counts in words, the other in
bytes.  Both must compare every window with every other, but indexing every
suffix of the corpus would cost many times its size.  This module deals the
suffixes out so that only those that can repeat are indexed, losing none:

1. In each window the n-gram with the smallest hash (the leftmost one, if tied)
   is its *anchor*.  The anchor depends on the window's content alone, so equal
   windows have equal anchors at equal places.  Consecutive windows with the
   same anchor form one *piece* of text.
2. Pieces whose anchor occurs once in the corpus hold no repeat.  Pieces that
   are equal as a whole repeat in every window.  Neither kind needs an index.
3. The rest, one copy of each different piece, is partitioned by anchor.  The
   pieces of an anchor that too many share are cut into parts of fewer windows,
   each filed under all the text that its windows have in common, before and
   behind the anchor.  Parts go through step 2 again, and are cut further while
   too many share a text; a part of one window is filed under that whole window,
   so what shares it is equal and the cutting ends.
4. Each partition indexes its pieces with the operator's own index and reports
   the windows that it finds twice.

Texts are identified by a 64-bit hash and their length, not by document ids, so
NULL or repeated ids do no harm and copies of a text are handled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import codes_of, in_small_batches, slices, utf8
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

_BASE = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_PLACES = "text_hash long, text_size int, key long, piece long, start int, windows int, lead int"
_PARTS = f"{_PLACES}, copies long"


@dataclass(frozen=True)
class Units:
    """How long a repeat must be, and in which units texts are compared.

    ``index(units, starts)`` gets the concatenated pieces of a partition and the
    places where windows start, and returns a mask of the starts whose window
    occurs at another start too.
    """

    kind: str
    window: int
    gram: int
    index: Callable[[np.ndarray, np.ndarray], np.ndarray]

    @property
    def dtype(self) -> type:
        return np.uint64 if self.kind == "words" else np.uint8

    def reader(self) -> Callable[[bytes], np.ndarray]:
        if self.kind == "words":
            return lambda text: codes_of(text.split())
        return lambda text: np.frombuffer(text, np.uint8)


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all n-grams; ``gram`` is a power of two and the hash of 2n units comes from two of n."""
    h = _BYTE_CODES[units] if units.dtype == np.uint8 else units
    n = 1
    while n < gram:
        h = h[:-n] * np.uint64(pow(_BASE, n, 2**64)) + h[n:]
        n *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, from running minima of blocks of that width."""
    rows = np.concatenate([x, np.full(-len(x) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def cut_pieces(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor's distance from the first window and anchor hash of each piece."""
    hashes = gram_hashes(units, gram)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (sliding_min(order, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return start, np.diff(start, append=len(anchor)), anchor[start] - start, hashes[anchor[start]]


def _find_pieces(spec: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        read = spec.reader()
        for batch in slices(batches):
            out = [[] for _ in range(7)]
            for h, size, text in zip(batch["text_hash"].to_numpy(), batch["text_size"].to_numpy(), utf8(batch["text"])):
                units = read(text)
                if len(units) < spec.window:
                    continue
                start, windows, lead, key = cut_pieces(units, spec.window, spec.gram)
                view = memoryview(units)
                ends = start + windows + spec.window - 1
                piece = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), ends.tolist())]
                row = (np.full(len(start), h), np.full(len(start), size), key.view(np.int64), np.array(piece, np.uint64).view(np.int64), start, windows, lead)
                for column, values in zip(out, row):
                    column.append(values)
            if out[0]:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                names = [x.split()[0] for x in _PLACES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), kind) for x, kind in zip(out, kinds)], names)

    return run


def _split_pieces(spec: Units, step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the wanted pieces into parts of at most ``step`` windows, keyed by the text that all windows of a part share."""

    def parts(view, p):
        anchor = p["start"] + p["lead"]
        first, last = p["lead"] - p["windows"] + 1, p["lead"]  # distances of the anchor from the piece's windows
        for near in range(first // step * step, last + 1, step):
            far = min(near + step - 1, spec.window - spec.gram)
            low, high = max(first, near), min(last, far)
            start, windows = anchor - high, high - low + 1
            key = xxhash.xxh3_64_intdigest(view[anchor - near : anchor + spec.window - far], seed=near + 1)
            piece = xxhash.xxh3_64_intdigest(view[start : start + windows + spec.window - 1])
            yield key, piece, start, windows, high, p["copies"]

    def run(batches):
        read = spec.reader()
        for batch in slices(batches):
            rows = []
            for h, size, text, wanted in zip(batch["text_hash"].to_pylist(), batch["text_size"].to_pylist(), utf8(batch["text"]), batch["wanted"].to_pylist()):
                view = memoryview(read(text))
                rows += [(h, size, *part) for p in wanted for part in parts(view, p)]
            if rows:
                h, size, key, piece, *rest = zip(*rows)
                signed = [np.array(x, np.uint64).view(np.int64) for x in (key, piece)]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
                names = [x.split()[0] for x in _PARTS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((h, size, *signed, *rest), kinds)], names)

    return run


def _read_pieces(spec: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fetch the content of the wanted pieces."""

    def run(batches):
        read, seen = spec.reader(), set()
        for batch in slices(batches):
            rows = []
            for h, size, text, wanted in zip(batch["text_hash"].to_pylist(), batch["text_size"].to_pylist(), utf8(batch["text"]), batch["wanted"].to_pylist()):
                if (h, size) in seen:
                    continue
                seen.add((h, size))
                units = read(text)
                for p in wanted:
                    rows.append((p["key"], h, size, p["start"], p["copies"], units[p["start"] : p["start"] + p["windows"] + spec.window - 1].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["key", "text_hash", "text_size", "start", "copies", "units"])

    return run


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _index_pieces(spec: Units, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index pieces that arrive sorted by key, some whole keys of about ``size`` bytes in all at a time."""

    def found(batch: pa.Table) -> pa.RecordBatch:
        texts = batch["units"].to_pylist()
        units = np.frombuffer(b"".join(texts), spec.dtype)
        lengths = np.array([len(x) for x in texts]) // np.dtype(spec.dtype).itemsize
        offset = np.cumsum(lengths) - lengths
        valid = np.ones(len(units), bool)
        tail = np.repeat(offset + lengths, spec.window - 1) - np.tile(np.arange(1, spec.window), len(texts))
        valid[tail] = False
        starts = np.flatnonzero(valid)
        twice = np.zeros(len(units), bool)
        twice[starts[spec.index(units, starts)]] = True
        a, b = runs(twice)
        of = np.searchsorted(offset, a, "right") - 1
        keep = batch["copies"].to_numpy()[of] == 1  # pieces with copies repeat as a whole and are marked already
        a, b, of = a[keep], b[keep], of[keep]
        shift = batch["start"].to_numpy()[of] - offset[of]
        columns = [batch["text_hash"].to_numpy()[of], batch["text_size"].to_numpy()[of], (a + shift).astype(np.int32), (b + shift + spec.window - 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["text_hash", "text_size", "first", "last"])

    def run(batches):
        held, n = [], 0
        for batch in slices(batches, "units", size):
            held.append(batch)
            n += batch["units"].nbytes
            if n < size:
                continue
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield found(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                n = sum(x["units"].nbytes for x in held)
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the overlapping spans of each text."""
    for batch in batches:
        merged = []
        for spans in batch["spans"].to_pylist():
            out = []
            for x in sorted((s["first"], s["last"]) for s in spans):
                if out and x[0] <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], x[1])
                else:
                    out.append([*x])
            merged.append([y for x in out for y in x])
        yield pa.RecordBatch.from_arrays([batch["text_hash"], batch["text_size"], pa.array(merged, pa.list_(pa.int32()))], ["text_hash", "text_size", "spans"])


@in_small_batches
def with_repeated_spans(docs: DataFrame, spec: Units, crowded: int = 20_000, parts: int = 8, index_bytes: int = 1_000_000, crowded_units: int = 1_000_000) -> DataFrame:
    """``docs`` with a column ``spans``: starts and ends, in turn, of the covered stretches of each text, in units.

    A stretch is a union of windows of ``spec.window`` units that start anywhere
    else as well, in the same text or another; NULL where a text has none.
    ``crowded`` is the number of different pieces, and ``crowded_units`` their length in
    all, above which a group is split, by cutting each of its pieces in up to ``parts``
    parts (2 at least); no larger group is indexed, since an index takes over 100 bytes
    for each unit.  ``docs`` needs a column ``text``; a column
    ``spans`` of its own is replaced.
    """
    spark = docs.sparkSession
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "spans")).alias("row")
    named = docs.select(rest, F.col("text"), F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("text_size"))
    texts = named.filter(F.col("text_size") >= spec.window).select("text_hash", "text_size", "text")
    places = write_and_read(spark, texts.mapInArrow(_find_pieces(spec), _PLACES), "repeat-pieces")
    keys = write_and_read(spark, places.groupBy("key").count().filter("count > 1").select("key"), "repeat-keys")
    shared = write_and_read(spark, places.join(broadcast_if_small(keys), "key").groupBy(*places.columns).agg(F.count("*").alias("copies")), "repeat-shared")

    def by_text(pieces: DataFrame) -> DataFrame:
        wanted = pieces.groupBy("text_hash", "text_size").agg(F.collect_list(F.struct("key", "start", "windows", "lead", "copies")).alias("wanted"))
        return texts.join(broadcast_if_small(write_and_read(spark, wanted, "repeat-wanted")), ["text_hash", "text_size"])

    place = F.struct("text_hash", "text_size", "start", "windows", "lead")
    whole, indexed, step = [], [], spec.window - spec.gram + 1
    while True:
        pieces = write_and_read(spark, shared.groupBy("key", "piece").agg(F.sum("copies").alias("copies"), F.min(place).alias("at")), "repeat-distinct")
        equal = pieces.filter("copies > 1").select("key", "piece")
        whole.append(shared.join(broadcast_if_small(equal), ["key", "piece"]).select("text_hash", "text_size", F.col("start").alias("first"), (F.col("start") + F.col("windows") + spec.window - 1).alias("last")))
        length = F.sum(F.col("at.windows").cast("long") + spec.window - 1)
        crowd = ((F.count("*") > crowded) | (length > crowded_units)).alias("crowd")
        groups = write_and_read(spark, pieces.groupBy("key").agg(F.count("*").alias("different"), crowd).filter("different > 1").select("key", "crowd"), "repeat-groups")
        members = pieces.select("at.*", "key", "copies")
        indexed.append(members.join(broadcast_if_small(groups.filter("NOT crowd").select("key")), "key"))
        large = groups.filter("crowd").select("key")
        if large.isEmpty():
            break
        step = -(-step // max(parts, 2))
        split = by_text(members.join(broadcast_if_small(large), "key")).mapInArrow(_split_pieces(spec, step), _PARTS)
        shared = write_and_read(spark, split, "repeat-parts")

    read = by_text(reduce(DataFrame.union, indexed)).mapInArrow(_read_pieces(spec), "key long, text_hash long, text_size int, start int, copies long, units binary")
    read = read.repartition("key").sortWithinPartitions("key", "text_hash", "text_size", "start")
    partly = read.mapInArrow(_index_pieces(spec, index_bytes), "text_hash long, text_size int, first int, last int")

    spans = reduce(DataFrame.union, whole).union(partly).groupBy("text_hash", "text_size").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    spans = write_and_read(spark, spans.mapInArrow(_merge, "text_hash long, text_size int, spans array<int>"), "repeat-spans")
    return named.join(broadcast_if_small(spans), ["text_hash", "text_size"], "left").select("row.*", "spans")
