"""Toxicity of whole documents, by a small recurrent network over overlapping windows.

A word's input is its own vector plus the mean of its character trigrams' vectors.
Gated recurrent units read each window in both directions, attention pools their
states, and the pooled state gives the window's probability.  A document scores as
its worst window.  Trained in numpy on a bounded sample of labelled documents;
since labels hold for documents, each training round takes a toxic document's
currently worst window.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.llm.tables import documents

WINDOW, STRIDE = 40, 30  # words
HIDDEN, WIDTH = 8, 12
WORDS, TRIGRAMS = 1 << 16, 1 << 12  # rows of the hashed vector tables
TRAINING_DOCUMENTS = 2400
MEMORY = 150_000  # words whose vectors a task remembers
RARE = 4  # training documents that a word must be in to get a vector of its own


def _pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row, and the rows of all its character trigrams with their numbers; trigrams are taken of UTF-8 bytes."""
    words = [w.lower().strip(b".,;:!?\"'()[]") or b"." for w in words]
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    trigrams = (text[:-2] * 1009 + text[1:-1] * 31 + text[2:]) % TRIGRAMS
    n = np.fromiter(map(len, words), np.int64, len(words))
    inside = np.ones(len(text) - 1, bool)
    inside[np.cumsum(n + 1) - 1] = False  # those in the middle of which one word ends
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS, trigrams[inside[:-1]], n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start among all words, number of words, and document of each window; a text without words has an empty one."""
    n = np.maximum(1, 1 + -(-(lengths - WINDOW) // STRIDE))
    doc = np.repeat(np.arange(len(lengths)), n)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    first = np.repeat(np.cumsum(lengths) - lengths, n) + nth * STRIDE
    return first, np.minimum(WINDOW, lengths[doc] - nth * STRIDE), doc


class ToxicityNetwork:
    """Parameters of the network, how to apply them and how to fit them."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": draw(WORDS, WIDTH, scale=0.05), "tri": draw(TRIGRAMS, WIDTH, scale=0.05), "pool": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.p |= {f"x{side}": draw(WIDTH, 3 * HIDDEN), f"h{side}": draw(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}

    def _vectors(self, row: np.ndarray, tri: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.p["word"][row] + np.add.reduceat(self.p["tri"][tri], np.cumsum(n) - n) / n[:, None]

    def embed(self, words: list[bytes], known: dict[bytes, bytes] | None = None) -> np.ndarray:
        """Input vectors of ``words``; ``known`` remembers them between calls, up to MEMORY of them."""
        known = {} if known is None else known
        if len(known) > MEMORY:
            known.clear()
        new = [w for w in words if w not in known]
        if new:
            vectors = self._vectors(*_pieces(new)).astype(np.float32).tobytes()
            known.update(zip(new, (vectors[i : i + 4 * WIDTH] for i in range(0, len(vectors), 4 * WIDTH))))
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.float32).reshape(-1, WIDTH)

    def _read(self, x: np.ndarray, at: np.ndarray, mask: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each word; ``x`` holds projected inputs and ``at`` (window, place) rows of it."""
        h = np.zeros((len(at), HIDDEN), np.float32)
        states = np.zeros((*at.shape, HIDDEN), np.float32)
        for t in range(at.shape[1]) if side == "f" else reversed(range(at.shape[1])):
            i, back = x[at[:, t]], h @ self.p[f"h{side}"]
            gates = _sigmoid(i[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(i[:, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
            live = mask[:, t, None]
            if keep is not None:
                keep.append((t, h, z, r, new, back[:, 2 * HIDDEN :]))
            h = np.where(live, z * h + (1 - z) * new, h)
            states[:, t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(mask, np.exp(np.clip(states @ self.p["pool"], -30, 30)), 0)
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=1)
        return weight, pooled, _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def score_windows(self, embedded: np.ndarray, at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        sides = [self._read(embedded @ self.p[f"x{s}"] + self.p[f"c{s}"], at, mask, s) for s in "fb"]
        return self._pool(np.concatenate(sides, axis=2), mask)[2]

    def score(self, texts: list[bytes], known: dict | None = None) -> tuple[np.ndarray, tuple]:
        """Score of each text, and the windows behind it: word rows, mask, document, score, and the words."""
        split = [t.split() for t in texts]
        words = list(set(chain.from_iterable(split)))
        row = dict(zip(words, range(len(words))))
        flat = np.append(np.fromiter(map(row.__getitem__, chain.from_iterable(split)), np.int64), 0)
        first, n, doc = windows(np.array([len(s) for s in split], np.int64))
        mask = np.arange(WINDOW) < n[:, None]
        at = flat[np.where(mask, first[:, None] + np.arange(WINDOW), len(flat) - 1)]
        embedded = self.embed(words, known) if words else np.zeros((1, WIDTH), np.float32)
        scores = np.concatenate([self.score_windows(embedded, at[i : i + 8192], mask[i : i + 8192]) for i in range(0, len(at), 8192)])
        best = np.maximum.reduceat(scores, np.flatnonzero(np.diff(doc, prepend=-1)))
        return best, (at, mask, doc, scores, words)

    def gradients(self, words: list[bytes], at: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``at`` holds places in ``words``."""
        row, tri, n = _pieces(words)
        embedded = self._vectors(row, tri, n)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(embedded @ self.p[f"x{s}"] + self.p[f"c{s}"], at, mask, s, kept[s]) for s in "fb"], axis=2)
        weight, pooled, score = self._pool(states, mask)
        error = (score - label) / len(label)
        g = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = (states * d_pooled[:, None]).sum(axis=2)
        d_logit = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        g["pool"] = np.einsum("wt,wth->h", d_logit, states)
        d_states = weight[:, :, None] * d_pooled[:, None] + d_logit[:, :, None] * self.p["pool"]
        d_embedded = np.zeros_like(embedded)
        for side, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            carried = np.zeros((len(at), HIDDEN))
            g |= {f"{k}{side}": np.zeros_like(self.p[f"{k}{side}"]) for k in "xhc"}
            for t, h, z, r, new, back in reversed(kept[side]):
                d = carried + d_states[:, t, part]
                live = mask[:, t, None]
                d_new = np.where(live, d * (1 - z) * (1 - new**2), 0)
                d_z = np.where(live, d * (h - new) * z * (1 - z), 0)
                d_r = d_new * back * r * (1 - r)
                d_in = np.concatenate([d_z, d_r, d_new], axis=1)
                d_back = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[f"h{side}"] += h.T @ d_back
                g[f"x{side}"] += embedded[at[:, t]].T @ d_in
                g[f"c{side}"] += d_in.sum(axis=0)
                np.add.at(d_embedded, at[:, t], d_in @ self.p[f"x{side}"].T)
                carried = np.where(live, d * z, d) + d_back @ self.p[f"h{side}"].T
        g["word"], g["tri"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["tri"])
        np.add.at(g["word"], row, d_embedded)
        np.add.at(g["tri"], tri, np.repeat(d_embedded / n[:, None], n, axis=0))
        return g

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int = 5, batch: int = 256, rate: float = 0.02, seed: int = 3) -> ToxicityNetwork:
        """Fit by Adam.  Before the first round, the worst window is the one with the words most typical of toxic documents."""
        if len(set(labels.tolist())) < 2:
            self.p["out"][:] = 0
            self.p["bias"][:] = 3 if len(labels) and labels[0] else -3
            return self
        rng = np.random.default_rng(seed)
        _, (at, mask, doc, _, words) = self.score(texts)
        seen = np.zeros((2, len(words)))
        pair = np.unique(np.stack([np.repeat(doc, WINDOW)[mask.ravel()], at[mask]]), axis=1)
        np.add.at(seen, (labels[pair[0]].astype(int), pair[1]), 1)
        n = np.bincount(labels.astype(int), minlength=2)
        typical = np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1))
        scores = np.where(mask, typical[at], -9).max(axis=1)
        common = np.zeros(WORDS, bool)
        common[_pieces(words)[0][seen.sum(axis=0) >= RARE]] = True
        self.p["word"][~common] = 0
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for _ in range(rounds):
            worst = np.lexsort((-scores, doc))[np.flatnonzero(np.diff(doc, prepend=-1))]
            toxic = worst[labels[doc[worst]] == 1]
            clean = np.concatenate([worst[labels[doc[worst]] == 0], rng.choice(np.flatnonzero(labels[doc] == 0), len(worst))])
            toxic = np.repeat(toxic, max(1, len(clean) // (3 * len(toxic))))
            order = rng.permutation(np.concatenate([toxic, clean]))
            for some in np.split(order, range(batch, len(order), batch)):
                step += 1
                used, local = np.unique(at[some], return_inverse=True)
                g = self.gradients([words[i] for i in used], local.reshape(at[some].shape), mask[some], labels[doc[some]])
                for k, (m, v) in moment.items():
                    rows = slice(None)
                    if k in ("word", "tri"):  # only the rows in use move
                        rows = np.unique(np.flatnonzero(g[k].any(axis=1)))
                        rows = rows[common[rows]] if k == "word" else rows
                    m[rows] += 0.1 * (g[k][rows] - m[rows])
                    v[rows] += 0.01 * (g[k][rows] ** 2 - v[rows])
                    self.p[k][rows] -= (rate * (m[rows] / (1 - 0.9**step)) / (np.sqrt(v[rows] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
            embedded = self.embed(words)
            scores = np.concatenate([self.score_windows(embedded, at[i : i + 8192], mask[i : i + 8192]) for i in range(0, len(at), 8192)])
        return self


def held_out(doc_id: Column) -> Column:
    """Rows that labels are never learned from: a fifth, by the id's checksum."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityNetwork:
    """Fit on up to ``most`` labelled documents, half of them toxic if there are so many; held-out ones are left out.

    The sample depends on a hash of the ids only.  Labels that are NULL, and
    documents without text, are not used.
    """
    marked = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id", F.lit("sample"))
    halves = [marked.filter(F.col("toxic") == k).select("doc_id", "toxic").orderBy(order, "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most as many rows as the sample
    rows = docs.select("doc_id", F.col("text")).join(chosen, "doc_id").filter("text IS NOT NULL").select("text", "toxic").collect()
    rows.sort()
    return ToxicityNetwork().fit([r.text.encode() for r in rows], np.array([r.toxic for r in rows], float))


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the network's probability for the worst window of the whole text.

    Only the text matters.  NULL, empty and blank texts have one empty window.
    """

    known: dict[bytes, bytes] = {}

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, out, at = [(t or "").encode() for t in texts], [], 0
        while at < len(texts):
            upto, size = at, 0
            while upto < len(texts) and size < 2_000_000:
                size += len(texts[upto])
                upto += 1
            out.append(network.score(texts[at:upto], known)[0])
            at = upto
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out from training, its toxicity score and the label this predicts."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    network = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_toxicity(docs, network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
