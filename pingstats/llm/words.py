"""Words of whole Arrow text columns, hashed with numpy.

A word is a run of bytes outside a set of separators. Every word gets a 64-bit hash of its
bytes with A-Z read as a-z, so equal words have equal hashes wherever they stand. Texts are
worked through in segments of half a megabyte cut between words, so memory does not grow
with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SEGMENT_BYTES = 500_000

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything but ASCII letters, digits and the bytes of longer UTF-8 characters.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(20240601)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEPS = _rng.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SEGMENT_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[name] = known = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class Texts(NamedTuple):
    """UTF-8 bytes of some texts, and where each begins (one more entry: the end)."""

    data: np.ndarray
    at: np.ndarray


def utf8(column: pa.Array) -> Texts:
    """The bytes of a text column; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[at[0] : at[-1]], at - at[0])


class Words(NamedTuple):
    """hash: of each word; first: index of each text's first word (one more entry: the end);
    stem: hash of each word's first bytes, if asked for."""

    hash: np.ndarray
    first: np.ndarray
    stem: np.ndarray | None = None


def hash_words(column: pa.Array, separators: np.ndarray = SPACES, stem_bytes: int = 0) -> Words:
    """Hash every word of every text, in order."""
    data, at = utf8(column)
    n = len(data)
    hashes, starts, stems = [], [], []
    lo = 0
    while lo < n:
        hi = min(n, lo + SEGMENT_BYTES)
        while hi < n and not separators[data[hi]]:
            hi += 1
        part = data[lo:hi]
        solid = ~separators[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = at[np.searchsorted(at, lo) : np.searchsorted(at, hi)] - lo
        begins[edges] = solid[edges]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        edges = edges[edges > 0]
        ends[edges - 1] = solid[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power("up", _BASE, len(part)), out=sums[1:])
        back = _power("down", pow(_BASE, -1, 2**64), len(part))[first]
        hashes.append(mix((sums[last] - sums[first]) * back + (last - first).astype(np.uint64)))
        if stem_bytes:
            stop = np.minimum(last, first + stem_bytes)
            stems.append(mix((sums[stop] - sums[first]) * back + np.uint64(7)))
        starts.append(first + lo)
        lo = hi
    if not hashes:
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(len(at), np.int64), none if stem_bytes else None)
    return Words(
        np.concatenate(hashes),
        np.searchsorted(np.concatenate(starts), at),
        np.concatenate(stems) if stem_bytes else None,
    )


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; with fewer words, of the whole sequence as one."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + n] * _STEPS[k % 64])
    return total


def slices(batch: pa.RecordBatch, text: str, most: int = SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, and a row at least."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < batch.num_rows:
        before = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def keep_rows(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose text ``keep`` accepts, in place: no shuffle, all columns as they are."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(keep(part[text]), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
