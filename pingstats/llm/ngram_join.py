"""Near-duplicate texts: an exact Jaccard self-join on word n-grams, as connected components.

A text's tokens are its distinct n-grams of words. Two texts link when their sets' intersection
is at least ``percent`` of their union. The join is a prefix filter that adapts to frequency:

1. Count in how many texts each token occurs, and keep a table of frequency classes by token
   hash. Its size is fixed (``TABLE_BITS``), so it can be broadcast; tokens that share a place
   share the higher class, which costs time but never a link.
2. Sort each text's tokens from rare to frequent. A text of ``n`` tokens can lack at most
   ``e = n - ceil(percent * n / 100)`` of them in a linked text, so its first tokens are indexed
   until more than ``e`` losses are needed to lose every index entry. Tokens of one text only
   are counted but need no entry, rare ones are indexed alone, frequent ones in pairs and very
   frequent ones in threes within token groups, which takes a longer prefix and gives far
   smaller posting lists.
3. Verify candidates exactly. Each set has a sketch: which of ``SKETCH_BITS`` places hold an odd
   number of its tokens. Two sketches differ in at most as many places as the sets do in tokens,
   so most pairs that are not similar are told without their tokens, and none that is gets lost. First each text is compared with one text of each posting list,
   so a list of copies costs as many comparisons as it has texts. Texts that are then still in
   different components meet a few other texts of their lists, and only those that this leaves
   apart are compared pair by pair.

Equal sets are joined once. A text with fewer words than an n-gram is one token; null and empty
texts have none and link with nothing. Rows with a null key get no component id of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingstats.llm.components import components
from pingstats.llm.words import hash_words, mix, shingles, slices
from pingstats.session import new_work_dir

#: The class table has 2**TABLE_BITS places of four bits: 16 MB.
TABLE_BITS = 25
#: Tokens in at least so many texts are indexed in pairs, and in threes.
FREQUENT, VERY_FREQUENT = 8, 128
_CLASS_FROM = np.array([2, 3, 4, 5, 6, FREQUENT, 12, 16, 32, 64, VERY_FREQUENT, 512, 2048, 16384, 2**20])
_FREQUENT_CLASS, _VERY_FREQUENT_CLASS = 1 + np.searchsorted(_CLASS_FROM, [FREQUENT, VERY_FREQUENT])
SKETCH_BITS = 256
#: Texts without candidates are told by a table of 2**FILTER_BITS bits: 4 MB.
FILTER_BITS = 25
#: Texts with fewer tokens index single tokens only.
_SMALL_LEVEL = 4
#: Posting lists compare their texts with so many different ones, so many times, before all pairs that are left.
STARS = 64
STAR_ROUNDS = 2


def _token_sets(part: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words = hash_words(part["text"])
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        yield np.unique(shingles(words.hash[lo:hi], width))


def _gaps(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, byte by byte: the upper bytes are mostly zero and compress well."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_gaps(packed: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """The class table, two places a byte. Tokens travel as packed 32-bit parts of their hashes."""
    bits = min(12, max(4, int(np.ceil(np.log2(max(2, docs.rdd.getNumPartitions()))))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _in_groups(batches, width):
            tokens = np.sort(np.concatenate(sets))
            cut = np.searchsorted(tokens >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
            low = (tokens >> np.uint64(32 - bits)).astype(np.uint32)
            full = np.flatnonzero(np.diff(cut))
            parts = pa.array([_gaps(low[cut[i] : cut[i + 1]]) for i in full], pa.binary())
            yield pa.record_batch([pa.array(full.astype(np.int32)), parts], ["range", "tokens"])

    def classed(rows: pa.Table) -> pa.Table:
        low = np.sort(np.concatenate([_from_gaps(x.as_buffer()) for x in rows["tokens"]]))
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        count = np.diff(np.append(first, len(low)))
        kind = np.searchsorted(_CLASS_FROM, count, "right").astype(np.uint8)
        place = (low[first] >> np.uint32(32 - (TABLE_BITS - bits))).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        table = np.zeros(2 ** (TABLE_BITS - bits), np.uint8)
        table[place[start]] = np.maximum.reduceat(kind, start)
        return pa.table({"range": rows["range"][:1], "classes": pa.array([(table[::2] | table[1::2] << 4).tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(packed, "range int, tokens binary")
    found = rows.groupBy("range").applyInArrow(classed, "range int, classes binary").toArrow()
    out = np.zeros((2**bits, 2 ** (TABLE_BITS - bits - 1)), np.uint8)
    for at, part in zip(found["range"].to_pylist(), found["classes"]):
        out[at] = np.frombuffer(part.as_buffer(), np.uint8)
    return out.reshape(-1)


def _in_groups(batches: Iterator[pa.RecordBatch], width: int, most: int = 2_000_000) -> Iterator[list[np.ndarray]]:
    """Non-empty token sets, a few million tokens at a time."""
    sets, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            for tokens in _token_sets(part, width):
                if len(tokens):
                    sets.append(tokens)
                    size += len(tokens)
            if size > most:
                yield sets
                sets, size = [], 0
    if sets:
        yield sets


def _classes_of(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = tokens >> np.uint64(64 - TABLE_BITS)
    return table[place >> np.uint64(1)] >> ((place & np.uint64(1)) << np.uint64(2)).astype(np.uint8) & 15


def _combined(tokens: np.ndarray, size: int, level: int, need: int) -> tuple[np.ndarray, tuple[np.ndarray, int]]:
    """All combinations of ``size`` tokens of one group, from the first tokens on until ``need`` losses are needed to
    lose them all. Each comes with the losses that all before it take; the last number is what all take."""
    group = tokens % np.uint64(2**level // 4)
    by_group = np.argsort(group, kind="stable")
    begins = np.searchsorted(group[by_group], group[by_group])
    nth = np.empty(len(tokens), np.int64)
    nth[by_group] = np.arange(len(tokens)) - begins
    gone = np.cumsum(nth >= size - 1)
    stop = int(np.searchsorted(gone, need)) + 1
    by_group = by_group[by_group < stop]
    token, group = tokens[by_group], group[by_group]
    # Combinations grow by a later token of the same group at a time.
    last, entry = np.arange(len(token)), token
    for _ in range(size - 1):
        grown = [(last[:0], entry[:0])]
        for gap in range(1, len(token)):
            fits = np.flatnonzero(last + gap < len(token))
            fits = fits[group[last[fits] + gap] == group[last[fits]]]
            if not len(fits):
                break
            at = last[fits] + gap
            grown.append((at, mix(entry[fits] * np.uint64(3) + mix(token[at]) + np.uint64(level))))
        last, entry = (np.concatenate(x) for x in zip(*grown))
    return entry, (gone[by_group[last]] - 1, int(gone[-1]) if len(gone) else 0)


def index_entries(tokens: np.ndarray, kinds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What a text is indexed under; ``tokens`` are its distinct tokens, ``kinds`` their classes.

    Each entry comes with the number of tokens that must be lost to lose all entries before it. A pair
    of texts whose sizes allow fewer losses than that shares an earlier entry or is not similar."""
    n = len(tokens)
    losses = n + -percent * n // 100
    order = np.lexsort((tokens, kinds))
    tokens, kinds = tokens[order], kinds[order]
    rare = int(np.searchsorted(kinds, _FREQUENT_CLASS))
    single = tokens[: min(rare, losses + 1)]
    place = np.flatnonzero(kinds[: len(single)] > 0)
    entries, losses_before = [single[place]], [place]
    need = losses + 1 - rare
    if need > 0:
        frequent = tokens[rare:]
        # Linked texts differ in size; each is indexed at the level of the smallest one it can link with.
        for level in {n.bit_length() - 1, (n - losses).bit_length() - 1}:
            if level < _SMALL_LEVEL:
                entries.append(frequent[:need])
                losses_before.append(rare + np.arange(need))
                continue
            # Threes need more tokens; they are used where every text of this level has enough.
            threes = len(frequent)
            if 2**level * (percent - 75) >= 100:
                threes = int(np.searchsorted(kinds[rare:], _VERY_FREQUENT_CLASS))
            before = rare
            for size, part in ((2, frequent[:threes]), (3, frequent[threes:])):
                entry, gone = _combined(part, size, level, losses + 1 - before)
                entries.append(entry)
                losses_before.append(before + gone[0])
                before += gone[1]
                if before > losses:
                    break
    return np.concatenate(entries), np.concatenate(losses_before)


def _sketch(tokens: np.ndarray) -> np.ndarray:
    odd = np.bincount((tokens >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sketches let them be similar; ``a`` and ``b`` end the names of columns n and sketch."""
    differ = sum(F.bit_count(F.col(f"sketch{a}")[i].bitwiseXOR(F.col(f"sketch{b}")[i])) for i in range(SKETCH_BITS // 64))
    return differ * (100 + percent) <= (F.col(f"n{a}") + F.col(f"n{b}")) * (100 - percent)


def _indexed(docs: DataFrame, key: str, shared: Broadcast, width: int, percent: int, wanted: Broadcast | None = None) -> DataFrame:
    """(key, copy, n, set, entries, losses, shared, sketch): a text's hash, its token count, its set's hash, its index
    entries, those of its tokens that other texts may hold, and its sketch. A task gives the last four once for each
    set. ``wanted`` is a table of the text hashes that matter; others are passed over where it tells them."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            if wanted is not None:
                batch = _held(batch, "copy", wanted)
            for part in slices(batch, "text"):
                sizes, hashes, entries, losses, common, sketches = [], [], [], [], [], []
                for tokens in _token_sets(part, width):
                    known = int(np.sum(mix(tokens), dtype=np.uint64).astype(np.int64))
                    sizes.append(len(tokens))
                    hashes.append(known if len(tokens) else None)
                    if known in seen or not len(tokens):
                        entries.append(None)
                        losses.append(None)
                        common.append(None)
                        sketches.append(None)
                        continue
                    seen.add(known)
                    kinds = _classes_of(tokens, shared.value)
                    entry, before = index_entries(tokens, kinds, percent)
                    entries.append(entry.astype(np.int64))
                    losses.append(before.astype(np.int32))
                    common.append(tokens[kinds > 0].tobytes())
                    sketches.append(_sketch(tokens))
                yield pa.record_batch(
                    [part["key"], part["copy"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
                     pa.array(entries, pa.list_(pa.int64())), pa.array(losses, pa.list_(pa.int32())), pa.array(common, pa.binary()),
                     pa.array(sketches, pa.list_(pa.int64()))],
                    ["key", "copy", "n", "set", "entries", "losses", "shared", "sketch"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("copy"), "text")
    found = "copy long, n long, set long, entries array<long>, losses array<int>, shared binary, sketch array<long>"
    return rows.mapInArrow(indexed, f"key {kind}, {found}")


def _ends(pairs: DataFrame) -> DataFrame:
    """(set) of all sets in pairs (a, b); some several times."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set"))


def _bits(wanted: DataFrame) -> Broadcast:
    """A table of fixed size that tells which sets are surely not in ``wanted`` (set)."""
    place = F.shiftrightunsigned("set", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(2**FILTER_BITS // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return wanted.sparkSession.sparkContext.broadcast(table)


def _held(batch: pa.RecordBatch, column: str, bits: Broadcast) -> pa.RecordBatch:
    """The rows whose value may be in the table."""
    at = batch[column].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return batch.filter(pa.array(bits.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0))


def _likely(rows: DataFrame, bits: Broadcast) -> DataFrame:
    """The rows whose set is in the table, so that most others go before they are shuffled for an exact join."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _held(batch, "set", bits)

    return rows.mapInArrow(found, rows.schema)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar enough, checkpointed."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            both = [
                len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True))
                for x, y in zip(rows["xa"], rows["xb"])
            ]
            both = np.array(both, np.int64)
            total = rows["na"].to_numpy() + rows["nb"].to_numpy() - both
            yield rows.select(["a", "b"]).filter(pa.array(100 * both >= percent * total))

    # The tokens that occur elsewhere too bound what two sets can share. Numbers and sketches decide first; token
    # sets are then sent only for the pairs that are left.
    size = sets.select("set", "n", F.length("shared").alias("common"), "sketch")
    for side in ("a", "b"):
        pairs = pairs.join(size.toDF(side, f"n{side}", f"common{side}", f"sketch{side}"), side)
    pairs = pairs.where(_may_link("a", "b", percent))
    pairs = pairs.where(F.least("commona", "commonb") / 8 * (100 + percent) >= (F.col("na") + F.col("nb")) * percent)
    pairs = pairs.select("a", "b", "na", "nb").checkpoint()
    bits = _bits(_ends(pairs))
    tokens = _likely(sets.select("set", "shared"), bits)
    for side in ("a", "b"):
        pairs = pairs.join(tokens.toDF(side, f"x{side}"), side)
    found = pairs.mapInArrow(verified, "a long, b long").checkpoint()
    bits.destroy()
    return found


def _mixed(postings: DataFrame, part: DataFrame, seed: int, path: str) -> DataFrame:
    """(entry, set, n, losses, part, star), stored under ``path``: the posting lists whose texts are in different components.

    Components only grow, so later rounds need no other lists than these. A list's star is one of its texts; which one
    depends on the seed and, in ``STARS`` ways, on the entry."""
    placed = postings.select("set", "n", "entry", "losses").join(part.withColumnRenamed("node", "set"), "set", "left")
    placed = placed.withColumn("part", F.coalesce("component", "set")).drop("component")
    mask = F.xxhash64(F.pmod("entry", F.lit(STARS)), F.lit(seed))
    star = F.min(F.col("set").bitwiseXOR(mask))
    lists = placed.groupBy("entry").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), star.alias("star")).where("lo < hi")
    placed.join(lists.select("entry", F.col("star").bitwiseXOR(mask).alias("star")), "entry").write.parquet(f"{path}/lists-{seed}")
    return postings.sparkSession.read.parquet(f"{path}/lists-{seed}")


def _joined(part: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) after more links."""
    return components(part.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame, key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): each text's number of tokens and the smallest key it is linked with."""
    spark = docs.sparkSession
    docs = docs.select(key, "text")
    path = new_work_dir(spark, "near-duplicates")
    table = spark.sparkContext.broadcast(frequency_classes(docs, width))
    _indexed(docs, key, table, width, percent).select("key", "copy", "n", "set", "entries").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    postings = texts.select("set", F.explode("entries").alias("entry"))
    lists = postings.groupBy("entry").agg(F.min("set").alias("b"), F.max("set").alias("last")).where("b < last")
    stars = postings.join(lists, "entry").where("set <> b").select(F.col("set").alias("a"), "b").distinct().checkpoint()
    # From here on only sets that share an index entry matter. Their tokens are taken from one of their texts again,
    # as those of all texts would fill more disk than the texts do.
    met = _ends(stars).distinct()
    copies = texts.where("entries is not null").select("set", "copy").join(met, "set", "left_semi").groupBy("set").agg(F.min("copy").alias("copy"))
    bits = _bits(copies.select(F.col("copy").alias("set")))
    again = _indexed(docs, key, table, width, percent, bits).where("shared is not null").drop("key", "copy")
    again.join(met, "set", "left_semi").dropDuplicates(["set"]).write.parquet(f"{path}/sets")
    bits.destroy()
    table.destroy()
    sets = spark.read.parquet(f"{path}/sets")
    links = _linked(stars, sets, percent)
    part = components(links)

    # Texts of one list that are still apart meet other stars, for as long as that joins many of them.
    entry = F.explode(F.arrays_zip("entries", "losses")).alias("e")
    postings = sets.select("set", "n", entry).select("set", "n", F.col("e.entries").alias("entry"), F.col("e.losses").alias("losses"))
    for seed in range(STAR_ROUNDS):
        postings = _mixed(postings, part, seed, path)
        met = postings.where("set <> star").select(F.col("set").alias("a"), F.col("star").alias("b"), "part").distinct()
        met = met.join(part.select(F.col("node").alias("b"), "component"), "b", "left")
        more = _linked(met.where(F.col("part") != F.coalesce("component", "b")).select("a", "b"), sets, percent)
        if more.isEmpty():
            break
        part = _joined(part, more)

    # What is left is compared pair by pair.
    # Two texts share an entry that comes early enough in both for their sizes, or are not similar.
    left = _mixed(postings, part, STAR_ROUNDS, path).drop("star").join(sets.select("set", "sketch"), "set")
    other = left.select("entry", *(F.col(c).alias(f"{c}_b") for c in ("set", "n", "losses", "part", "sketch")))
    most = (F.col("n") + F.col("n_b")) * percent / (100 + percent) - 1e-6  # tokens that similar sets share at least
    rest = left.join(other, "entry").where(
        (F.col("set") < F.col("set_b")) & (F.col("part") != F.col("part_b"))
        & (F.col("losses") <= F.col("n") - most) & (F.col("losses_b") <= F.col("n_b") - most)
        & _may_link("", "_b", percent)
    )
    more = _linked(rest.select(F.col("set").alias("a"), F.col("set_b").alias("b")).distinct(), sets, percent)
    if not more.isEmpty():
        part = _joined(part, more)

    firsts = texts.where("set is not null").groupBy("set").agg(F.min("key").alias("first"))
    firsts = firsts.join(part.withColumnRenamed("node", "set"), "set", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "set"))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    found = texts.select("key", "n", "set").join(firsts.join(least, "component").select("set", "component_id"), "set", "left")
    return found.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
