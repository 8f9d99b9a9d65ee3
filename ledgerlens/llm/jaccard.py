"""Documents that share most of their shingles, by a grouped prefix join.

Two sets of similar size that overlap by 90 % must share one of their rarest shingles,
so each set is listed under the rarest tenth of its own.  Sets of equal size with the
same rarest shingles form a group, which is listed once.  Lists keep the groups that
have a partner of fitting size; these expand to their members, of which a fingerprint
of parities rules out nearly all that differ too much.  Members that are left meet in
one of their lists, where their shingles are compared in full, each with those not yet
linked.  No pairs are written, and a crowded list is cut into cells in which any two of
its members still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import add_rows, codes_of, documents, in_small_batches, slices, utf8
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

SHINGLE_WORDS = 3
PERCENT = 90
PARITY_BITS = 512
WIDE_PARITY_BITS = 8192
# Shingles of all members that one task compares, and the most that a cell may hold of a list.
CELL_SHINGLES = 4_000_000
# A member counts as this many at least, so that a cell holds at most 20,000 of them.
LEAST_LOAD = 200
SKETCH_CHUNK = 1 << 14
LARGEST_SKETCH = 1 << 26


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit codes of a text's different shingles; of a shorter text, one for all its words."""
    codes = codes_of(text.lower().split())
    words = min(words, len(codes))
    if not words:
        return codes
    mixed = codes[: len(codes) - words + 1].copy()
    for at in range(1, words):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + codes[at : len(codes) - words + 1 + at]
    return np.unique(mixed)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """For each value that the last bits of a shingle's code can take, how frequent its shingles are, from 0 to 255.

    The table grows with the corpus up to a fixed size, and only decides which
    shingles count as rare: any order finds the same documents.
    """
    shingles = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    width = min(max(1 << (shingles // 256).bit_length(), SKETCH_CHUNK), LARGEST_SKETCH)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in slices(batches):
            sets = [shingle_set(t, words) for t in utf8(batch["text"]) if t]
            if sets:
                total += np.bincount((np.concatenate(sets) & np.uint64(width - 1)).view(np.int64), minlength=width)
        for at, row in enumerate(total.reshape(-1, SKETCH_CHUNK)):
            if row.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.minimum(row, 2**15 - 1)], pa.list_(pa.int16()))], ["at", "row"])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add_rows(batches):
            grades = [np.minimum(8 * np.log2(1 + np.array(row)), 255).astype(np.uint8).tobytes() for row in batch["row"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["at"], pa.array(grades, pa.binary())], ["at", "grades"])

    parts = docs.select("text").mapInArrow(count, "at long, row array<short>").repartition("at")
    table = np.zeros((width // SKETCH_CHUNK, SKETCH_CHUNK), np.uint8)
    for row in parts.mapInArrow(grade, "at long, grades binary").collect():  # LARGEST_SKETCH bytes at most
        table[row["at"]] = np.frombuffer(row["grades"], np.uint8)
    return table.ravel()


def _digest(codes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(codes.tobytes())


def _parity(codes: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` classes of shingles, whether their number is odd: sets differ by at least as many as these do."""
    odd = np.bincount((codes >> np.uint64(65 - bits.bit_length())).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``digest`` and ``n`` of its set, its rarest shingles ``prefix`` and its ``parity``."""
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = frequency.value
        for batch in slices(batches):
            digests, sizes, rarest, parities = [], [], [], []
            for text in utf8(batch["text"]):
                codes = shingle_set(text or b"", words)
                n = len(codes)
                order = np.argsort(grades[codes & np.uint64(len(grades) - 1)], kind="stable")
                rarest.append(codes[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
                digests.append(_digest(codes))
                sizes.append(n)
                parities.append(_parity(codes, PARITY_BITS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(digests), pa.array(sizes), pa.array(rarest, pa.list_(pa.int64())), pa.array(parities)],
                ["doc_id", "text_key", "digest", "n", "prefix", "parity"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), _key(F.col("doc_id"), F.xxhash64("text")).alias("text_key"), "text")
    return rows.mapInArrow(describe, "doc_id long, text_key long, digest binary, n long, prefix array<long>, parity binary")


def _key(doc_id: Column, text: Column) -> Column:
    """Finds a document again: by its id, or by its text where it has none."""
    return F.when(doc_id.isNull(), text).otherwise(F.xxhash64(doc_id.cast("long")))


def _grouped(batches: Iterator[pa.RecordBatch], at_least: int = 8 << 20) -> Iterator[pa.Table]:
    """Tables of about ``at_least`` bytes in which each ``cell`` is whole, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) >= at_least:
            table = pa.Table.from_batches(held)
            cells = table["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _with_partner(percent: int, bytes_at_once: int = 64 << 20):
    """Keep the listed members that may be linked with another of their cell, of a component they are not in yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches):
            cell, n, root, home = (table[c].to_numpy() for c in ("cell", "n", "root", "home"))
            parity = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(table), -1)
            pairs_at_once = bytes_at_once // (8 * parity.shape[1])
            segment = np.cumsum(np.concatenate([[0], cell[1:] != cell[:-1]]))
            span = int(n.max()) * 100 // percent + 2
            place = np.arange(len(table))
            upto = np.searchsorted(segment * span + n, segment * span + n * 100 // percent, "right")
            partners = upto - place - 1
            todo, live, at = np.cumsum(partners), np.zeros(len(table), bool), 0
            while at < len(table):
                end = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + pairs_at_once, "right")))
                a = np.repeat(place[at:end], partners[at:end])
                first = np.cumsum(partners[at:end]) - partners[at:end]
                b = a + 1 + np.arange(len(a)) - np.repeat(first, partners[at:end])
                new = (root[a] != root[b]) & ((home[a] != home[b]) | (home[a] == 0))
                a, b = a[new], b[new]
                differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * differ <= (100 - percent) * (n[a] + n[b])
                live[a[near]] = live[b[near]] = True
                at = end
            kept = np.flatnonzero(live)
            if len(kept):
                # Lists that come down to the same members go by one name, so these are compared once.
                ids, which = table["id"].to_numpy()[kept], segment[kept]
                mixed = (ids.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                start = np.flatnonzero(np.concatenate([[True], which[1:] != which[:-1]]))
                crowd = np.diff(start, append=len(kept))
                name = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), start).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, crowd)), pa.array(ids), pa.array(np.repeat(crowd, crowd))], ["cell", "id", "crowd"])

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of one that it reaches over links; sets come sorted by size.

    Goes from set to set, comparing each with those not reached yet, so a family of
    copies costs little more than one comparison for each member.
    """
    size = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.concatenate([[0], np.cumsum(size)])
    own = [flat[start[i] : start[i + 1]] for i in range(len(sets))]
    mark = np.zeros(len(flat), np.int64)
    root, open_, reached = np.arange(len(sets)), np.arange(len(sets)), []
    while len(open_) or reached:
        if reached:
            now = reached.pop()
        else:
            now, open_, flat, start = open_[0], open_[1:], flat[start[1] :], start[1:] - start[1]
        low, high = np.searchsorted(size[open_] * 100, [size[now] * percent, size[now] * 10_000 // percent + 1])
        if low == high:
            continue
        mark[own[now]] = 1
        both = np.add.reduceat(mark[flat[start[low] : start[high]]], start[low:high] - start[low])
        mark[own[now]] = 0
        some = open_[low:high]
        near = low + np.flatnonzero(100 * both >= percent * (size[now] + size[some] - both))
        if len(near):
            root[open_[near]] = root[now]
            reached += open_[near].tolist()
            stay = np.ones(len(open_), bool)
            stay[near] = False
            flat = flat[np.repeat(stay, size[open_])]
            open_ = open_[stay]
            start = np.concatenate([[0], np.cumsum(size[open_])])
    return root


def _compare(percent: int):
    """Links ``a``, ``b`` that join the members of each cell as their shingles do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches):
            cell, ids, codes = table["cell"].to_numpy(), table["id"].to_numpy(), table["codes"].to_pylist()
            a, b = [], []
            for part in np.split(np.arange(len(cell)), np.flatnonzero(cell[1:] != cell[:-1]) + 1):
                part = np.array(sorted(part, key=lambda i: len(codes[i])))
                root = linked_sets([np.frombuffer(codes[i], np.uint64) for i in part], percent)
                moved = np.flatnonzero(root != np.arange(len(part)))
                a += ids[part[moved]].tolist()
                b += ids[part[root[moved]]].tolist()
            if a:
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return run


def _cells() -> Column:
    """Cells of a list for each of its members: one, or for a crowded list as many as let any two members meet."""
    parts = F.ceil(F.col("load") / CELL_SHINGLES)
    own = F.pmod(F.xxhash64("id"), parts)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: F.xxhash64("shingle", F.least(own, i), F.greatest(own, i))))


def _open_cells(members: DataFrame, percent: int, label: str) -> DataFrame:
    """``cell``, ``id`` and ``crowd`` of the ``members`` that may have a link to find in their cell."""
    members = members.select("cell", "id", "n", "parity", "root", "home").repartition("cell").sortWithinPartitions("cell", "n")
    live = members.mapInArrow(_with_partner(percent), "cell long, id long, crowd long").distinct()
    return write_and_read(members.sparkSession, live, label)


def _fetch(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``id``, ``n``, ``codes`` and a wide ``parity`` of the sets in ``wanted`` (id, text_key, digest), from one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(i, shingle_set(t or b"", words), d) for i, t, d in zip(batch["id"].to_pylist(), utf8(batch["text"]), batch["digest"].to_pylist())]
            rows = [(i, len(c), c.tobytes(), _parity(c, WIDE_PARITY_BITS)) for i, c, d in rows if _digest(c) == d]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("id", "n", "codes", "parity"), zip(*rows))))

    texts = docs.select(_key(F.col("doc_id"), F.xxhash64("text")).alias("text_key"), "text")
    found = texts.join(broadcast_if_small(wanted), "text_key").select("id", "digest", "text")
    return found.mapInArrow(read, "id long, n long, codes binary, parity binary")


def _links(cells: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of ``members`` that share a cell."""
    sets = members.select("id", "codes").join(broadcast_if_small(cells.select("cell", "id")), "id")
    found = sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(percent), "a long, b long")
    return write_and_read(cells.sparkSession, found, "jaccard-links")


@partial(in_small_batches, rows=500)
def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (doc_id, text).

    Documents are linked if the shingles of ``words`` words that they share are at
    least ``percent`` of those that either has; ``component_id`` is the smallest
    doc_id reachable over links.  Words are compared without regard to the case of
    A to Z.  A text of fewer words is one shingle; texts without words, and NULL,
    have none and stand alone.  Repeated rows stay repeated, and rows without a
    doc_id take part: their component is NULL only if it holds no id at all.
    """
    spark = docs.sparkSession
    rows = write_and_read(spark, _describe(docs, words, percent), "jaccard-rows")
    sets = rows.filter("n > 0").groupBy("digest", "n", "prefix", "parity").agg(F.min("doc_id").alias("least"), F.min("text_key").alias("any"))
    sets = sets.select("*", _key(F.col("least"), F.col("any")).alias("text_key"), F.monotonically_increasing_id().alias("id"))
    sets = write_and_read(spark, sets.withColumn("group", F.xxhash64("n", "prefix")), "jaccard-sets")

    groups = sets.groupBy("group", "n", "prefix").agg(F.count("*").alias("members"))
    lists = groups.select("group", "n", "members", F.explode("prefix").alias("shingle"))
    by_size, whole = Window.partitionBy("shingle").orderBy("n"), Window.partitionBy("shingle")
    fits = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    lists = lists.withColumn("fits", F.coalesce(fits, F.lit(False)) | (F.col("members") > 1)).filter("fits")
    lists = lists.withColumn("load", F.sum(F.greatest("n", F.lit(LEAST_LOAD)) * F.col("members")).over(whole)).select("group", "shingle", "load")
    listed = write_and_read(spark, lists.join(sets.select("group", "id", "n", "parity"), "group").drop("group"), "jaccard-lists")

    # Whoever may have a partner by a short parity has its text read once; a long parity leaves few others.
    alone = {"root": F.col("id"), "home": F.lit(0).cast("long")}
    cells = _open_cells(listed.withColumn("cell", _cells()).withColumns(alone), percent, "jaccard-cells").select("cell", "id")
    wanted = write_and_read(spark, sets.join(cells.select("id").distinct(), "id").select("id", "text_key", "digest"), "jaccard-wanted")
    members = write_and_read(spark, _fetch(docs, wanted, words), "jaccard-members")
    placed = cells.join(members.select("id", "n", "parity"), "id")

    # First each set meets others in the fullest of its cells; then those not linked so far meet wherever they can.
    home = _open_cells(placed.withColumns(alone), percent, "jaccard-open").groupBy("id").agg(F.max(F.struct("crowd", "cell"))["cell"].alias("cell"))
    home = write_and_read(spark, home, "jaccard-home")
    links = _links(home, members, percent)
    known = connected_components(links).withColumnRenamed("node", "id")
    state = write_and_read(spark, home.withColumnRenamed("cell", "home").join(known, "id", "left"), "jaccard-state")
    again = placed.join(broadcast_if_small(state), "id").withColumn("root", F.coalesce("root", "id"))
    more = _links(_open_cells(again, percent, "jaccard-open"), members, percent)
    known = connected_components(links.union(more)).withColumnRenamed("node", "id")

    rooted = sets.select("digest", "id", "least").join(known, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rooted = write_and_read(spark, rooted, "jaccard-rooted")
    component = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("digest", "component_id")
    found = rows.select("doc_id", "n", "digest").join(component, "digest", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many shingles it has, and the group of documents that it is linked with."""
    return similar_documents(documents(spark, tables_dir))
