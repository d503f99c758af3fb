"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents, one after another, form a stream that is cut into blocks. How many
blocks the mix takes from each source follows from its target. These draws are dealt to the
output shards by multinomial draws without replacement, so every shard is a random mix while
each source's total stays exact. The draws of a source are numbered, the numbers are mapped
through a pseudorandom permutation of its block indexes, and the blocks are joined by index. A
source drawn more often than it has blocks starts its permutation again, so no block is taken
more than once oftener than another.

A source's target is its weight's share of all words, but at most ``MOST_REPEATS`` times its
own; what exceeds that goes to the other sources by weight. Null is a source of its own. Null
and empty texts have no words and are never taken. Documents are told apart by their place in
their source's stream, so keys may repeat or be null. The list of sources, not of documents, passes
through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingstats.llm.matching import hand_out
from pingstats.llm.words import SPACES, utf8

BLOCK_WORDS = 128
SHARDS = 64
MOST_REPEATS = 3
#: Documents of one source whose places in its stream one task finds.
RUN_DOCS = 2_000
_ROUNDS = 20
WORD = r"[^\x20\x09-\x0D]+"


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source."""
    out = [0.0] * len(sizes)
    open_, left = {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i] if full else share * weights[i])
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def _permuted(index: Column, size: Column, salt: Column) -> Column:
    """A pseudorandom permutation of 0..size-1: swap-or-not rounds, each its own inverse."""

    def swap(at: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(salt, step), size) - at, size)
        return F.when(F.xxhash64(salt, step, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def draw_counts(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source each shard gets: shards x sources, columns summing to ``blocks``."""
    rng = np.random.default_rng(seed)
    left = np.array(blocks, np.int64)
    out = np.zeros((shards, len(blocks)), np.int64)
    for k in range(shards):
        want = int(left.sum()) // (shards - k)
        for i in range(len(left)):  # one source after another, each given the rest
            rest = int(left[i:].sum())
            if want and left[i]:
                # beyond numpy's range the binomial draw is the same to many digits
                take = rng.hypergeometric(left[i], rest - left[i], want) if rest < 10**9 else rng.binomial(want, left[i] / rest)
                out[k, i] = min(take, left[i])
            want -= int(out[k, i])
        left = left - out[k]
    out[-1] += left
    return out


class Mix:
    """The parts of a mix. ``sources``: (source, source_size, target, source_no, n_blocks).
    ``docs``: (key, source, size, source_no, start), the place of each document in its source's stream.
    ``taken``: (shard, slot, source_no, block, start, key, source, size, first_word, n_words), the pieces of documents in
    each slot. ``source_no`` and ``start`` tell documents that have words apart."""

    def __init__(self, docs: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (1, 2, 3), seed: int = 1):
        spark = docs.sparkSession
        # Reading the texts once is enough: what follows needs sizes only.
        sized = docs.select(key, "source", _size().alias("size")).checkpoint()
        found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = [r["size"] for r in found]
        target = targets(sizes, [weights[i % len(weights)] for i in range(len(found))])
        blocks = [-(-s // BLOCK_WORDS) for s in sizes]
        draws = [round(t * b / s) if s else 0 for t, b, s in zip(target, blocks, sizes)]
        rows = [(r["source"], r["size"], t, i, b) for i, (r, t, b) in enumerate(zip(found, target, blocks))]
        kind = docs.schema["source"].dataType.simpleString()
        self.sources = spark.createDataFrame(
            rows, f"source {kind}, source_size long, target double, source_no int, n_blocks long"
        )
        numbered = sized.join(F.broadcast(self.sources), sized["source"].eqNullSafe(self.sources["source"]))
        numbered = numbered.select(key, sized["source"], "size", "source_no")
        runs = 1 + sum(r["n"] for r in found) // RUN_DOCS
        self.docs = _placed(numbered.withColumn("run", F.pmod(F.xxhash64(key, "size"), F.lit(runs))), key)

        first = F.floor(F.col("start") / BLOCK_WORDS)
        last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
        pieces = self.docs.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
        begin = F.greatest(F.col("block") * BLOCK_WORDS, "start")
        end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
        pieces = pieces.select("source_no", "block", "start", key, "source", "size", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
        # Draws grow with the documents, though they come from a short table: never broadcast them.
        self.taken = _slots(spark, draws, blocks, seed).hint("merge").join(pieces.hint("merge"), ["source_no", "block"])


def _placed(docs: DataFrame, key: str) -> DataFrame:
    """Add ``start``, the words before each document in its source: first by run, then within the run."""
    totals = docs.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "run").orderBy(key, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(totals, ["source_no", "run"])
    return placed.withColumn("start", F.col("start") + F.col("offset")).drop("run", "offset")


def _slots(spark, draws: list[int], blocks: list[int], seed: int) -> DataFrame:
    """(source_no, block, shard, slot): every draw, with the block that it takes."""
    counts = draw_counts(draws, SHARDS, seed)
    ends = np.cumsum(counts, axis=0)
    rows = [
        (k, i, int(ends[k, i] - counts[k, i]), int(ends[k, i]), blocks[i], int(counts[k, :i].sum()))
        for k in range(SHARDS)
        for i in range(len(blocks))
        if counts[k, i]
    ]
    shards = spark.createDataFrame(rows, "shard int, source_no int, lo long, hi long, n_blocks long, before long")
    # A row makes at most a million draws at once, however large its shard.
    step = F.lit(1_000_000)
    parts = shards.withColumn("from", F.explode(F.sequence("lo", F.col("hi") - 1, step)))
    draw = F.explode(F.sequence("from", F.least(F.col("from") + step, "hi") - 1))
    drawn = parts.repartition(SHARDS, "shard", "source_no", "from").withColumn("draw", draw)
    block = _permuted(F.col("draw") % F.col("n_blocks"), F.col("n_blocks"), F.col("source_no") + F.lit(seed * 1_000_003))
    return drawn.select("source_no", block.alias("block"), "shard", (F.col("before") + F.col("draw") - F.col("lo")).alias("slot"))


def mix_shares(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, size, source_size, target, taken): how many words of each document the mix takes."""
    mix = Mix(docs, key)
    taken = mix.taken.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    rows = mix.docs.join(F.broadcast(mix.sources.drop("source", "n_blocks")), "source_no").join(taken, ["source_no", "start"], "left")
    # A document without words starts where the next one does.
    words = F.when(F.col("size") > 0, F.col("taken"))
    return rows.select(key, "size", "source_size", "target", F.coalesce(words, F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix as documents: each comes as often as any of its blocks was drawn, cut to the blocks drawn that often."""
    place = ["source_no", "start", F.col(key).alias("__key"), F.col("source").alias("__source"), F.col("size").alias("__size")]
    pieces = Mix(docs, key).taken.select(*place, "first_word", "n_words")
    pieces = pieces.groupBy(*pieces.columns).agg(F.count(F.lit(1)).alias("times"))
    runs = F.sort_array(F.collect_list(F.struct("first_word", "n_words", "times")))
    pieces = pieces.groupBy("source_no", "start", "__key", "__source", "__size").agg(runs.alias("__pieces"))
    same = [(F.col(key), "__key"), (F.col("source"), "__source"), (_size(), "__size")]
    rows = hand_out(docs, pieces, same, ["__pieces"]).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.array_max("__pieces.times"))).alias("__time"), "__pieces")
    runs = F.filter("__pieces", lambda p: p["times"] >= F.col("__time"))
    rows = rows.select(*docs.columns, F.transform(runs, lambda p: p["first_word"]).alias("__first"), F.transform(runs, lambda p: p["n_words"]).alias("__words"))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t, f, w) for t, f, w in zip(batch["text"], batch["__first"].to_pylist(), batch["__words"].to_pylist())]
            columns = {name: batch[name] for name in names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) for t in texts], batch["n_chars"].type)
            yield pa.record_batch(list(columns.values()), list(columns))

    return rows.mapInArrow(cut, docs.schema)


def _cut(text: pa.Scalar, first: list[int], count: list[int]) -> str:
    """The given runs of words with the white space within them; runs that meet stay joined."""
    data, _ = utf8(pa.array([text.as_py()]))
    solid = ~SPACES[data]
    begins = np.append(np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]])), len(data))
    begins[0] = 0
    runs: list[list[int]] = []
    for a, n in zip(first, count):
        if runs and runs[-1][1] == a:
            runs[-1][1] = a + n
        else:
            runs.append([a, a + n])
    parts = [data[begins[a] : begins[b]].tobytes().decode() for a, b in runs]
    return parts[0] if len(parts) == 1 else "\n".join(p.strip() for p in parts)
