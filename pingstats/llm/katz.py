"""Scoring texts with a Katz back-off language model trained on the collection itself.

The probability of a word after another is its discounted bigram count or, if the pair was not
seen, the word's own probability times a back-off weight, which makes each context's
probabilities sum to one exactly. Words back off to one more event, "a word never seen". Discounts
follow Good and Turing up to a count of ``DISCOUNTED``.

Every word and every pair of words is counted. Counts grow with the collection and are never
broadcast: texts are stored as blocks of word numbers, each block sends the hashes of its distinct
words and pairs to the partitions that count them, and gets back their counts. One of the blocks
that hold a pair adds it to its context's sums, and these are totalled and sent back likewise.

Null and empty texts are one end token. Repeated rows are counted and scored each. Without
training texts every token is the one unseen event, of probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.llm.words import hash_words, shingles, slices
from pingstats.session import new_work_dir

DISCOUNTED = 5
BLOCK_BYTES = 8_000_000
#: Words and pairs that one partition counts, about.
PART_TOKENS = 3_000_000
END = np.uint64(0x5851F42D4C957F2D)
_COUNTS = "kind string, part int, block string, keys binary, counts binary"
_SUMS = "part int, block string, keys binary, own binary, below binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins (one more entry: the end)."""
    words = hash_words(texts)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def _packed(numbers: np.ndarray) -> bytes:
    """How many integers, then all their lowest bytes, all their second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _stored_blocks(docs: DataFrame) -> DataFrame:
    """(block, keys, training, tokens, trained, sizes, words, numbers): texts as places in the block's word hashes,
    frequent ones first."""

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        from pyspark import TaskContext

        block.made += 1
        rows = pa.Table.from_batches(parts).combine_chunks()
        found = [_tokens(p["text"]) for p in parts]
        words, numbers, count = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        numbers = np.argsort(order)[numbers]
        sizes = np.concatenate([np.diff(first) for _, first in found]).astype(np.int64)
        training = rows["training"].to_pylist()
        columns = {
            "block": pa.array([f"{TaskContext.get().partitionId()}-{block.made}"]),
            "keys": pa.array([rows["key"].to_pylist()], pa.list_(rows["key"].type)),
            "training": pa.array([training], pa.list_(pa.bool_())),
            "tokens": pa.array([len(numbers)], pa.int64()),
            "trained": pa.array([int(sizes[np.array(training, bool)].sum())], pa.int64()),
            "sizes": pa.array([sizes.tobytes()], pa.binary()),
            "words": pa.array([words[order].tobytes()], pa.binary()),
            "numbers": pa.array([_packed(numbers)], pa.binary()),
        }
        return pa.record_batch(list(columns.values()), list(columns))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block.made = 0
        parts, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                parts.append(part)
                size += part["text"].nbytes
                if size > BLOCK_BYTES:
                    yield block(parts)
                    parts, size = [], 0
        if parts:
            yield block(parts)

    key = docs.schema["key"].dataType.simpleString()
    schema = f"block string, keys array<{key}>, training array<boolean>, tokens long, trained long, sizes binary, words binary, numbers binary"
    return docs.mapInArrow(stored, schema)


class Block(NamedTuple):
    """words: sorted hashes; numbers, context: of each token and the one before it, as places in words;
    pairs: sorted hashes of the distinct pairs; first, pair: a token of each pair, and the pair of each token."""

    words: np.ndarray
    sizes: np.ndarray
    training: np.ndarray  # of each token
    numbers: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    pair: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        words, sizes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["sizes"], np.int64)
        training = np.repeat(np.array(row["training"], bool), sizes)
        order = np.argsort(words)
        words, numbers = words[order], np.argsort(order)[_unpacked(row["numbers"])]
        # A text's first word comes after an end token.
        context = np.concatenate([[np.searchsorted(words, END)], numbers[:-1]])
        pairs = shingles(words[np.append(context[:1], numbers)], 2)
        return cls(words, sizes, training, numbers, context, *np.unique(pairs, return_index=True, return_inverse=True))


def _starts(parts: int) -> np.ndarray:
    return np.array([(p << 64) // parts for p in range(parts)], np.uint64)


def _cuts(keys: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """The partitions that sorted hashes belong to, each with its stretch of them."""
    at = np.searchsorted(keys, _starts(parts))
    ends = np.append(at[1:], len(keys))
    return [(int(p), slice(at[p], ends[p])) for p in np.flatnonzero(ends > at)]


def _gaps(keys: np.ndarray, parts: int) -> list[bytes]:
    """The sorted hashes of each partition as steps from one to the next, the first from the partition's start."""
    starts = _starts(parts)
    return [_packed(np.diff(keys[c], prepend=starts[p]).view(np.int64)) for p, c in _cuts(keys, parts)]


def _requests(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's distinct words and pairs, with their counts in its training texts, by counting partition."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                one = Block.read(row)
                for kind, keys, at in (("word", one.words, one.numbers), ("pair", one.pairs, one.pair)):
                    count = np.bincount(at, one.training, len(keys)).astype(np.int64)
                    cuts = _cuts(keys, parts)
                    yield pa.record_batch(
                        [pa.array([kind] * len(cuts), pa.string()), pa.array([p for p, _ in cuts], pa.int32()), pa.array([row["block"]] * len(cuts), pa.string()),
                         pa.array(_gaps(keys, parts), pa.binary()), pa.array([_packed(count[c]) for _, c in cuts], pa.binary())],
                        ["kind", "part", "block", "keys", "counts"],
                    )

    return blocks.select("block", "training", "sizes", "words", "numbers").mapInArrow(asked, _COUNTS)


def _joined(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all requests, counted from the partition's start, the place of each
    request's keys there, and where each request ends."""
    keys = [np.cumsum(_unpacked(k.as_py()).view(np.uint64)) for k in rows["keys"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    return known, at, np.cumsum([len(k) for k in keys])


def _counted(rows: pa.Table) -> pa.Table:
    """How many of one partition's words or pairs were seen 0, 1, ... times (block null), and the count of each
    that a block asked for, in its order. Counts are doubled; 1 more tells the one block that adds up the pair."""
    known, at, ends = _joined(rows)
    count = np.concatenate([_unpacked(c.as_py()) for c in rows["counts"]])
    total = np.bincount(at, count, len(known)).astype(np.int64)
    seen = np.flatnonzero(count)
    adds = np.zeros(len(at), np.int64)
    adds[seen[np.unique(at[seen], return_index=True)[1]]] = 1
    answers = np.split(2 * total[at] + adds, ends[:-1])
    times = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    n = len(answers) + 1
    return pa.table({
        "kind": pa.array([rows["kind"][0].as_py()] * n, pa.string()), "part": pa.array([rows["part"][0].as_py()] * n, pa.int32()),
        "block": pa.array([None, *rows["block"].to_pylist()], pa.string()), "keys": pa.nulls(n, pa.binary()),
        "counts": pa.array([_packed(a) for a in (times, *answers)], pa.binary()),
    })


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, from how many events were seen 0, 1, ... DISCOUNTED + 1 times.

    Where these are too few or too uneven for Good-Turing, half a count is taken off."""
    n = np.asarray(counts_of_counts, float)
    r = np.arange(1, DISCOUNTED + 1)
    if (n[1:] > 0).all():
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factor = ((r + 1) * n[2:] / (r * n[1:-1]) - common) / (1 - common) if common < 1 else np.zeros(DISCOUNTED)
        if ((factor > 0) & (factor < 1)).all():
            return np.concatenate([[0.0], factor])
    return np.concatenate([[0.0], 1 - 0.5 / r])


def _discounted(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return count * np.where(count <= DISCOUNTED, factor[np.minimum(count, DISCOUNTED)], 1.0)


class Model(NamedTuple):
    """tokens, types: of the training texts; the factors discount the counts of words and pairs."""

    tokens: int
    types: int
    word_factor: np.ndarray
    unseen: float
    pair_factor: np.ndarray

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, _discounted(count, self.word_factor) / max(self.tokens, 1), self.unseen)


def _model(counts: DataFrame, tokens: int) -> Model:
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, times in zip(batch["kind"].to_pylist(), batch["counts"]):
                n = _unpacked(times.as_py())
                yield pa.record_batch([pa.array([kind] * len(n)), pa.array(np.arange(len(n))), pa.array(n)], ["kind", "times", "n"])

    n = {kind: np.zeros(DISCOUNTED + 3, np.int64) for kind in ("word", "pair")}
    totals = counts.where("block is null").select("kind", "counts").mapInArrow(repeats, "kind string, times long, n long")
    for r in totals.groupBy("kind", "times").agg(F.sum("n").alias("n")).collect():
        n[r["kind"]][r["times"]] = r["n"]
    factor = discounts(n["word"][:-1])
    times = np.arange(DISCOUNTED + 1)
    unseen = float((n["word"][: DISCOUNTED + 1] * times * (1 - factor)).sum() / tokens) if tokens else 1.0
    if tokens and not unseen:  # no word is rare: keep a little for new ones all the same
        factor, unseen = np.where(times, factor, 0), 0.5 / tokens
    return Model(tokens, int(n["word"][1:].sum()), factor, unseen, discounts(n["pair"][:-1]))


def _answers(row: dict, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of a block's words or pairs in the order of their hashes, and which of them it adds up."""
    mine = sorted((r["part"], r["counts"]) for r in row["found"] if r["kind"] == kind)
    count = np.concatenate([_unpacked(c) for _, c in mine])
    return count >> 1, count & 1 > 0


def _context_sums(answered: DataFrame, parts: int, m: Model) -> DataFrame:
    """For each word of each block: the discounted counts of the pairs that it begins, and the probabilities of
    their second words, summed over the pairs of all blocks."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).drop_columns(["keys"]).to_pylist()[0]
                one = Block.read(row)
                word, (times, adds) = m.word_probability(_answers(row, "word")[0]), _answers(row, "pair")
                first = one.first[adds]
                own = np.bincount(one.context[first], _discounted(times[adds], m.pair_factor), len(one.words))
                below = np.bincount(one.context[first], word[one.numbers[first]], len(one.words))
                cuts = _cuts(one.words, parts)
                yield pa.record_batch(
                    [pa.array([p for p, _ in cuts], pa.int32()), pa.array([row["block"]] * len(cuts), pa.string()),
                     pa.array(_gaps(one.words, parts), pa.binary()), *(pa.array([_packed(x.view(np.int64)[c]) for _, c in cuts], pa.binary()) for x in (own, below))],
                    ["part", "block", "keys", "own", "below"],
                )

    def summed(rows: pa.Table) -> pa.Table:
        known, at, ends = _joined(rows)
        for name in ("own", "below"):
            total = np.bincount(at, np.concatenate([_unpacked(x.as_py()).view(float) for x in rows[name]]), len(known))
            sums = pa.array([_packed(x.view(np.int64)) for x in np.split(total[at], ends[:-1])], pa.binary())
            rows = rows.set_column(rows.column_names.index(name), name, sums)
        return rows.set_column(rows.column_names.index("keys"), "keys", pa.nulls(len(rows), pa.binary()))

    return answered.mapInArrow(added, _SUMS).groupBy("part").applyInArrow(summed, _SUMS)


def _scored(row: dict, m: Model) -> tuple[np.ndarray, ...]:
    """(n_tokens, n_known, base_score, score) of each text of a block."""
    one = Block.read(row)
    seen, times = _answers(row, "word")[0], _answers(row, "pair")[0]
    sums = sorted((r["part"], r["own"], r["below"]) for r in row["sums"])
    own, below = (np.concatenate([_unpacked(r[k]).view(float) for r in sums]) for k in (1, 2))
    # What a context's pairs leave, over what their second words leave.
    context = np.maximum(seen, 1)
    own = own / context
    scale = np.minimum(1.0, context / (context + 1) / np.maximum(own, 1e-300))
    weight = (1 - own * scale) / np.maximum(1 - below, 1e-12)

    count, times = seen[one.numbers], times[one.pair]
    paired = _discounted(times, m.pair_factor) / context[one.context] * scale[one.context]
    chance = np.where(times > 0, paired, m.word_probability(count) * weight[one.context])
    base = np.log10((count + 0.5) / (m.tokens + 0.5 * (m.types + 1)))
    begin = np.cumsum(one.sizes) - one.sizes
    add = lambda x: np.add.reduceat(x, begin) if len(begin) else x[:0]
    return one.sizes, add((count > 0).astype(np.int64)), add(base), add(np.log10(np.maximum(chance, 1e-300)))


def score_texts(docs: DataFrame, training: str, key: str = "doc_id") -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``training`` is an SQL condition that picks the texts to learn from. ``base_score`` is the log10
    probability by add-half word counts, ``score`` that of the model."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.expr(training).alias("training"), "text")
    path = new_work_dir(spark, "language-model")
    _stored_blocks(rows).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens, trained = (n or 0 for n in blocks.agg(F.sum("tokens"), F.sum("trained")).first())
    parts = 1 + int(tokens // PART_TOKENS)
    _requests(blocks, parts).groupBy("kind", "part").applyInArrow(_counted, _COUNTS).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    model = _model(counts, int(trained))
    answers = counts.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("kind", "part", "counts")).alias("found"))
    answered = blocks.join(answers, "block")
    # Both uses of the answered blocks have the same columns, so that these are shuffled only once.
    sums = _context_sums(answered, parts, model).groupBy("block").agg(F.collect_list(F.struct("part", "own", "below")).alias("sums"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).drop_columns(["keys"]).to_pylist()[0]
                found = [pa.array(f) for f in _scored(row, model)]
                keys = batch["keys"][i].values
                flags = pa.array(row["training"], pa.bool_())
                yield pa.record_batch([keys, flags, *found], ["key", "training", "n_tokens", "n_known", "base_score", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, training boolean, n_tokens long, n_known long, base_score double, score double"
    found = answered.join(sums, "block").mapInArrow(scored, schema)
    return found.select(
        F.col("key").alias(key), "training", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
