"""Text quality by nearest-neighbour voting in a latent semantic space.

Each text is described by all its words, hashed to ``BUCKETS`` terms. Added to them are how often
runs of three character classes occur (letters by case, digits, spaces, marks) and how often a
word repeats the one before, so that texts of new words can be told as well. A singular value decomposition of a labelled sample turns these counts into short vectors. The
sample's vectors are broadcast: their number is bounded by ``SAMPLE_DOCS``. Every document is
then compared with all of them by exact cosine products, block by block, and its nearest
neighbours vote with their similarity as weight.

Null and empty texts get the sample's share of good texts. With no labelled rows every score
is 0.5. Repeated rows are scored alike; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingstats.llm.words import MARKS, SPACES, hash_words, keep_rows, slices, utf8

#: Labelled documents used at most; the Spark driver compares all with each other.
SAMPLE_DOCS = 2000
DIMENSIONS = 32
NEIGHBOURS = 15

#: Terms that words are hashed to.
BUCKETS = 2**14
_CLASSES = 5
_CLASS = np.full(256, 1, np.int64)
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[MARKS] = 4
_CLASS[SPACES] = 0
TERMS = BUCKETS + _CLASSES**3 + 1


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of TERMS counts per text: of its words, then of its runs of characters."""
    data, at = utf8(texts)
    n = len(at) - 1
    out = np.zeros((n, TERMS), np.float32)
    kind = _CLASS[data]
    runs = (kind[:-2] * _CLASSES + kind[1:-1]) * _CLASSES + kind[2:] if len(kind) > 2 else kind[:0]
    words = hash_words(texts, MARKS)
    term = (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    same = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])
    for i in range(n):
        lo, hi = words.first[i], words.first[i + 1]
        out[i, :BUCKETS] = np.bincount(term[lo:hi], minlength=BUCKETS)
        if at[i + 1] - at[i] > 2:
            out[i, BUCKETS:-1] = np.bincount(runs[at[i] : at[i + 1] - 2], minlength=_CLASSES**3)
        out[i, -1] = 3 * np.count_nonzero(same[lo + 1 : hi])
    return out


class Neighbours(NamedTuple):
    """weight: of each term; axes: terms x dimensions; points: unit vectors of the sample, with their labels."""

    weight: np.ndarray
    axes: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    prior: float


def _weighed(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Turn counts, in place, into weighted shares; words and characters count alike, however many there are of each."""
    np.sqrt(counts, out=counts)
    counts *= weight
    for part in (counts[:, :BUCKETS], counts[:, BUCKETS:]):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)[:, None]
    return counts


def leading(gram: np.ndarray, most: int, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a Gram matrix, above zero, and their vectors, by subspace iteration: no full
    decomposition, which would take several times the matrix's memory."""
    start = np.random.default_rng(3).normal(size=(len(gram), min(len(gram), 2 * most)))
    basis = np.linalg.qr(start)[0]
    for _ in range(steps):
        basis = np.linalg.qr(gram @ basis)[0]
    values, turn = np.linalg.eigh(basis.T @ gram @ basis)
    best = [i for i in range(len(values) - 1, -1, -1) if values[i] > 1e-6][:most]
    return values[best], basis @ turn[:, best]


def fit(sample: DataFrame) -> Neighbours:
    """Fit to rows (text, label) of a bounded sample; the term counts are made on the executors."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for i in range(0, part.num_rows, 256):
                    some = part.slice(i, 256)
                    counts = term_counts(some["text"])
                    terms = [np.flatnonzero(r).astype(np.int32) for r in counts]
                    columns = [pa.array([x.tobytes() for x in c], pa.binary()) for c in (terms, [r[t] for r, t in zip(counts, terms)])]
                    yield pa.record_batch([some["label"].cast(pa.int32()), *columns], ["label", "terms", "counts"])

    rows = sample.select("label", "text").mapInArrow(counted, "label int, terms binary, counts binary").toArrow()
    labels = rows["label"].to_numpy().astype(np.float32)
    if not len(labels):
        return Neighbours(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    prior = float(labels.mean())
    full = sorted((r["label"], r["terms"], r["counts"]) for r in rows.to_pylist() if r["terms"])
    labels = np.array([label for label, *_ in full], np.float32)
    x = _Sample.of([np.frombuffer(t, np.int32) for _, t, _ in full], [np.frombuffer(n, np.float32) for *_, n in full])
    # The right singular vectors of the weighted shares come from their smaller Gram matrix, that of the texts.
    gram = np.zeros((len(full), len(full)))
    for _, part in x.slices():
        gram += part @ part.T
    values, vectors = leading(gram, DIMENSIONS)
    turned = (vectors / np.sqrt(values)).astype(np.float32)
    axes, points = np.zeros((TERMS, len(values)), np.float32), np.zeros((len(full), len(values)), np.float32)
    for at, part in x.slices():
        axes[at] = part.T @ turned
        points += part @ axes[at]
    return Neighbours(x.weight, axes, _unit(points), labels, prior)


class _Sample(NamedTuple):
    """The sample's weighted shares, only those above zero, by term. The whole table is never held at once."""

    row: np.ndarray
    term: np.ndarray
    share: np.ndarray
    weight: np.ndarray
    rows: int

    @classmethod
    def of(cls, terms: list[np.ndarray], counts: list[np.ndarray]) -> _Sample:
        row = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms])
        term = np.concatenate([np.zeros(0, np.int32), *terms])
        count = np.concatenate([np.zeros(0, np.float32), *counts])
        weight = np.log1p(len(terms) / (1 + np.bincount(term, minlength=TERMS))).astype(np.float32)
        share = np.sqrt(count) * weight[term]
        for part in (term < BUCKETS, term >= BUCKETS):
            norm = np.sqrt(np.bincount(row[part], share[part] ** 2, len(terms)))
            share[part] /= np.maximum(norm, 1e-9)[row[part]]
        order = np.argsort(term, kind="stable")
        return cls(row[order], term[order], share[order], weight, len(terms))

    def slices(self, width: int = 1024) -> Iterator[tuple[slice, np.ndarray]]:
        """The table, some terms at a time."""
        for lo in range(0, TERMS, width):
            hi = min(lo + width, TERMS)
            a, b = np.searchsorted(self.term, [lo, hi])
            part = np.zeros((self.rows, hi - lo), np.float32)
            part[self.row[a:b], self.term[a:b] - lo] = self.share[a:b]
            yield slice(lo, hi), part


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def vote(counts: np.ndarray, model: Neighbours) -> np.ndarray:
    """Similarity-weighted share of good texts among each row's nearest neighbours."""
    out = np.full(len(counts), model.prior)
    full = np.flatnonzero(counts.sum(1) > 0)
    if not len(model.points) or not len(full):
        return out
    near = _unit(_weighed(counts[full], model.weight) @ model.axes) @ model.points.T
    k = min(NEIGHBOURS, near.shape[1])
    top = np.argpartition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k :]
    weight = np.maximum(np.take_along_axis(near, top, 1), 1e-6).astype(np.float64) ** 8
    out[full] = (weight * model.labels[top]).sum(1) / weight.sum(1)
    return np.clip(out, 0, 1)


def score(docs: DataFrame, model: Neighbours, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): how likely each whole text is a good one, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                parts = [part.slice(i, 256) for i in range(0, part.num_rows, 256)]
                got = np.concatenate([vote(term_counts(p["text"]), shared.value) for p in parts])
                yield pa.record_batch([part["key"], pa.array(got, pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("score", T.DoubleType())])
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scored, schema)
    return found.withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: Neighbours, threshold: float) -> DataFrame:
    """The documents whose score is at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(texts: pa.Array) -> np.ndarray:
        parts = [texts.slice(i, 256) for i in range(0, len(texts), 256)]
        return np.concatenate([vote(term_counts(p), shared.value) for p in parts]) >= threshold

    return keep_rows(docs, good)
