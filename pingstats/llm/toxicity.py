"""Toxicity by non-negative positive-unlabelled learning.

The training rows are confirmed toxic texts and unlabelled ones, which may hold toxic texts
too. A linear model over the presence of words and word stems is trained with numpy on the
non-negative risk estimate ``prior * E+[loss(+)] + max(0, Eu[loss(-)] - prior * E+[loss(-)])``,
where ``prior`` is the share of toxic texts.

Each text counts whole, whatever its length. Null and empty texts get the score of a text with
no telling word. Without a confirmed toxic text every score is 0. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingstats.llm.words import MARKS, hash_words, slices

#: Training documents at most, of each kind.
SAMPLE_TOXIC = 4000
SAMPLE_UNLABELLED = 12000
#: Words and stems fall into so many bins; the most telling ones are kept.
BINS = 1 << 20
FEATURES = 320
STEM_BYTES = (4, 5)


class Linear(NamedTuple):
    bins: np.ndarray
    weight: np.ndarray
    bias: float


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bin) of every distinct word or stem bin of every text."""
    rows, bins = [], []
    for size in STEM_BYTES:
        words = hash_words(texts, MARKS, size)
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        for part in (words.hash, words.stem) if size == STEM_BYTES[0] else (words.stem,):
            rows.append(row)
            bins.append((part % np.uint64(BINS)).astype(np.int64))
    pairs = np.unique(np.concatenate(rows) * BINS + np.concatenate(bins))
    return pairs // BINS, pairs % BINS


def _bin_counts(sample: DataFrame) -> DataFrame:
    """Per bin, how many toxic and unlabelled texts of the sample hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BINS), np.int32)
        for batch in batches:
            for part in slices(batch, "text"):
                row, at = presence(part["text"])
                toxic = part["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
                found += np.bincount(toxic[row] * BINS + at, minlength=2 * BINS).reshape(2, BINS).astype(np.int32)
        used = np.flatnonzero(found.any(0))
        yield pa.record_batch([pa.array(used), pa.array(found[0][used]), pa.array(found[1][used])], ["bin", "other", "toxic"])

    rows = sample.select("toxic", "text").mapInArrow(counted, "bin long, other int, toxic int")
    return rows.groupBy("bin").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def _train(x: np.ndarray, toxic: np.ndarray, prior: float, epochs: int = 40) -> tuple[np.ndarray, float]:
    """Adam on the non-negative risk with the logistic loss; one toxic and one unlabelled batch a step."""
    rng = np.random.default_rng(5)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v, step = np.zeros_like(w), np.zeros_like(w), 0
    plus, rest = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(epochs):
        rng.shuffle(rest)
        for lo in range(0, len(rest), 512):
            p = np.c_[x[rng.choice(plus, min(512, len(plus)), replace=False)], np.ones(min(512, len(plus)))]
            u = np.c_[x[rest[lo : lo + 512]], np.ones(len(rest[lo : lo + 512]))]
            fp, fu = p @ w, u @ w
            negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
            slope = (u * sigmoid(fu)[:, None]).mean(0) - prior * (p * sigmoid(fp)[:, None]).mean(0)
            if negative >= 0:
                slope = slope - prior * (p * sigmoid(-fp)[:, None]).mean(0)
            else:  # the estimate of the negative risk went below zero: step back
                slope = -slope
            slope[:-1] += 1e-3 * w[:-1]
            step += 1
            m = 0.9 * m + 0.1 * slope
            v = 0.999 * v + 0.001 * slope**2
            w = w - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(sample: DataFrame, prior: float) -> Linear:
    """Fit to rows (text, toxic boolean) of a bounded sample; false means unlabelled."""
    kinds = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not kinds.get(True) or not kinds.get(False):
        return Linear(np.zeros(0, np.int64), np.zeros(0), -30.0)
    # How far a bin's share in toxic texts lies above its share in all, in standard errors.
    a, b = F.col("toxic") / kinds[True], F.col("other") / kinds[False]
    lift = (a - b) / F.sqrt((b + 2 / kinds[False]) / kinds[True])
    best = _bin_counts(sample).orderBy(lift.desc(), "bin").limit(FEATURES).select("bin").collect()
    bins = np.sort(np.array([r["bin"] for r in best], np.int64))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bits = np.packbits(_design(part["text"], bins), axis=1)
                yield pa.record_batch([part["key"], part["toxic"], pa.array([r.tobytes() for r in bits], pa.binary())], ["key", "toxic", "bits"])

    rows = sample.select(F.col("doc_id").cast("string").alias("key"), "toxic", "text")
    found = rows.mapInArrow(kept, "key string, toxic boolean, bits binary").toArrow().sort_by([("key", "ascending"), ("toxic", "ascending")])
    packed = np.stack([np.frombuffer(x.as_py(), np.uint8) for x in found["bits"]])
    x = np.unpackbits(packed, axis=1, count=len(bins))
    prior = min(max(prior, 0.001), 0.999)
    weight, bias = _train(x, found["toxic"].to_numpy().astype(bool), prior)
    return Linear(bins, weight, bias)


def _design(texts: pa.Array, bins: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(bins)), np.uint8)
    if len(bins):
        row, at = presence(texts)
        place = np.minimum(np.searchsorted(bins, at), len(bins) - 1)
        hit = bins[place] == at
        out[row[hit], place[hit]] = 1
    return out


def score(docs: DataFrame, model: Linear, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): how likely each whole text is toxic, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, weight, bias = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                z = _design(part["text"], bins) @ weight + bias
                yield pa.record_batch([part["key"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["key", "score"])

    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("score", T.DoubleType())])
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scored, schema)
    return found.withColumnRenamed("key", key)
