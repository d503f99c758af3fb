"""Finding benchmark passages in documents by greedy string tiling.

A benchmark item and a document are compared as sequences of words (letters and digits, case
ignored). Rolling hashes of ``SEED`` words find where they agree. The agreements are joined to
maximal runs, and the longest run that overlaps none taken before becomes the next tile, until
no run of ``SEED`` words is left. An item counts as leaked when tiles cover enough of it, so a
passage is found whole, cut up or with its sentences in another order.

Null and empty texts hold nothing. Items of fewer than ``SEED`` words are never found: so short
a text proves nothing. Items with equal texts are reported each; repeated documents alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.llm.words import MARKS, hash_words, keep_rows, shingles, slices

SEED = 5
COVERAGE = 0.5
#: A larger benchmark is compared in several rounds, each with so many bytes of its text.
ROUND_BYTES = 32_000_000


class Seeds(NamedTuple):
    """Sorted seed hashes with the item and place of each; words: how many each item has."""

    hash: np.ndarray
    item: np.ndarray
    place: np.ndarray
    words: np.ndarray
    ids: list


def _seeds(ids: list, texts: pa.Array) -> Seeds:
    words = hash_words(texts, MARKS)
    size = np.diff(words.first)
    parts = [shingles(words.hash[a:b], SEED) if b - a >= SEED else words.hash[:0] for a, b in zip(words.first[:-1], words.first[1:])]
    found = np.concatenate([*parts, np.zeros(0, np.uint64)])
    count = [len(p) for p in parts]
    place = np.concatenate([*(np.arange(n) for n in count), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(found, kind="stable")
    return Seeds(found[order], np.repeat(np.arange(len(parts)), count)[order], place[order], size, ids)


def _rounds(benchmark: DataFrame, key: str) -> Iterator[Seeds]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = -(-size // ROUND_BYTES)
    for k in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).select(key, "text").orderBy(key).toArrow()
        yield _seeds(part[key].to_pylist(), part["text"].combine_chunks())


def tile(doc_place: np.ndarray, item_place: np.ndarray) -> tuple[int, int]:
    """(tiles, item words covered) for the places where seeds of a document and an item agree."""
    order = np.lexsort((item_place, doc_place - item_place))
    at, diagonal = item_place[order], (doc_place - item_place)[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(diagonal) != 0)]))
    length = np.diff(np.append(new, len(at))) + SEED - 1
    heap = [(-int(n), int(d), int(a)) for n, d, a in zip(length, diagonal[new], at[new])]
    heapq.heapify(heap)
    in_item: set[int] = set()
    in_doc: set[int] = set()
    tiles = 0
    while heap:
        n, shift, start = heapq.heappop(heap)
        free = [p not in in_item and p + shift not in in_doc for p in range(start, start - n)]
        if all(free):
            in_item.update(range(start, start - n))
            in_doc.update(range(start + shift, start + shift - n))
            tiles += 1
            continue
        run = 0
        for k, is_free in enumerate([*free, False]):
            if is_free:
                run += 1
            else:
                if run >= SEED:
                    heapq.heappush(heap, (-run, shift, start + k - run))
                run = 0
    return tiles, len(in_item)


def _matches(texts: pa.Array, seeds: Seeds, coverage: float) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, tiles, covered words) of every leaked item."""
    if not len(seeds.hash):
        return
    words = hash_words(texts, MARKS)
    for row, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
        if hi - lo < SEED:
            continue
        own = shingles(words.hash[lo:hi], SEED)
        first = np.searchsorted(seeds.hash, own)
        near = np.flatnonzero(seeds.hash[np.minimum(first, len(seeds.hash) - 1)] == own)
        if not len(near):
            continue
        count = np.searchsorted(seeds.hash, own[near], "right") - first[near]
        at = np.repeat(first[near], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, item = np.repeat(near, count), seeds.item[at]
        for one in np.unique(item):
            mine = item == one
            if (len(np.unique(seeds.place[at[mine]])) + SEED - 1) * SEED < coverage * seeds.words[one]:
                continue  # even apart from each other, these seeds cover too little
            tiles, covered = tile(place[mine], seeds.place[at[mine]])
            if covered >= coverage * seeds.words[one]:
                yield row, int(one), tiles, covered


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", coverage: float = COVERAGE
) -> DataFrame:
    """(key, item, tiles, covered_words, item_words): each benchmark item that a document holds."""
    names = f"{key} {docs.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{names}, tiles long, covered_words long, item_words long"
    out = docs.sparkSession.createDataFrame([], schema)
    for seeds in _rounds(benchmark, item):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def found(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    rows = list(_matches(part["text"], shared.value, coverage))
                    if rows:
                        row, at, tiles, covered = (list(x) for x in zip(*rows))
                        ids = pa.array([shared.value.ids[i] for i in at])
                        size = pa.array([int(shared.value.words[i]) for i in at])
                        yield pa.record_batch(
                            [part[key].take(pa.array(row)), ids, pa.array(tiles), pa.array(covered), size],
                            [key, item, "tiles", "covered_words", "item_words"],
                        )

        out = out.unionByName(docs.select(key, "text").mapInArrow(found, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for seeds in _rounds(benchmark, item):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[m[0] for m in _matches(texts, shared.value, coverage)]] = False
            return keep

        docs = keep_rows(docs, clean)
    return docs
