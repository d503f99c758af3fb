"""How the tokens of two tokenizers line up in every text.

One tokenizer is a byte-level BPE (tokenizers), the other a BPE with byte fallback (sentencepiece). Where a
token of each ends at the same byte, both texts are cut; what lies between two cuts is a group of tokens that
stand for the same bytes. The two tokens that end a group are linked, and links are counted over all texts.

Character offsets and sentencepiece's spans give the coarse cuts. Several tokens can share one character, and
then those of its bytes are told apart by the tokens' own bytes.

Neither tokenizer joins a space to what stands before it, so a text can be cut before each space that follows
another character. A task encodes each word that it meets once a block and not once a place.

Linked tokens end at the same byte, so one's bytes end with the other's. A token therefore has no more partners than
bytes (twice as many where a vocabulary has two tokens for a byte). This bounds the table of all linked pairs by the
vocabularies, at under a million rows for the usual ones, whatever the number of texts; it is broadcast.

Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and an empty alignment.
Repeated rows count each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pingstats.llm.words import slices, utf8
from pingstats.session import new_work_dir

BLOCK_BYTES = 5_000_000
#: Words encoded together, and words of a result that are joined at a time.
_TOGETHER = 1000
_JOINED_WORDS = 300_000
#: Last bytes of white space in UTF-8. Some other characters end with them too and merely are not cut after.
_SPACE_ENDS = np.zeros(256, bool)
_SPACE_ENDS[[*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words, sizes): each text after one more space, cut before each space that follows another character, and
    how many words it has. A single space at the end stays with the last word; empty texts and nulls have no words."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    data, at = utf8(pc.binary_join_element_wise("", pc.fill_null(texts, "").filter(pa.array(size > 0)), " "))
    begins = data == 0x20
    begins[1:] &= ~_SPACE_ENDS[data[:-1]]
    begins[at[1:] - 1] = False
    begins[at[:-1]] = True
    begins = np.flatnonzero(begins)
    sizes = np.zeros(len(size), np.int64)
    sizes[size > 0] = np.diff(np.searchsorted(begins, at))
    ends = np.append(begins, len(data))
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))), sizes


class TokenBytes(NamedTuple):
    """What each token of a vocabulary stands for: all tokens' bytes, where each begins, and its length."""

    data: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        size = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        before = np.cumsum(size) - size
        return self.data[np.repeat(self.first[ids] - before, size) + np.arange(size.sum())]


def _byte_letters() -> dict[str, int]:
    """The letter for each byte in byte-level vocabularies: the byte's own if it can be seen, else one from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, from the contents of their files.

    Tokens are written as codes: four times the id, plus 2 for tokens of the second tokenizer, plus 1 for the
    last token of its side of a group."""

    def __init__(self, first_file: bytes, second_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.a = Tokenizer.from_buffer(first_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=second_file)
        letters = _byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = TokenBytes.of([bytes(letters[c] for c in name) for name in names])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = TokenBytes.of(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        )

    def align(self, data: bytes, word_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, sizes): the words' tokens group by group, and how many each word has; 0 if its bytes change.

        All words begin with a space, and only the last one may end with white space."""
        text, raw = data.decode(), np.frombuffer(data, np.uint8)
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        ids_a, ids_b = np.array(a.ids, np.int64), np.array(b["ids"], np.int64)
        if not (np.array_equal(self.bytes_a.joined(ids_a), raw) and np.array_equal(self.bytes_b.joined(ids_b), raw)):
            if len(word_ends) == 1:
                return np.zeros(0, np.int32), np.zeros(1, np.int64)
            half = len(word_ends) // 2
            cut = int(word_ends[half - 1])
            found = self.align(data[:cut], word_ends[:half]), self.align(data[cut:], word_ends[half:] - cut)
            return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # of each character
        ends_a = _byte_ends(ids_a, _spans(a.offsets), place, self.bytes_a)
        ends_b = _byte_ends(ids_b, _spans(b["offsets"]) + 1, place, self.bytes_b)
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        codes = np.concatenate([4 * ids_a, 4 * ids_b + 2])[order]
        group = group[order]
        codes[np.append(group[1:] != group[:-1], True)] += 1
        tokens = np.searchsorted(group, 2 * np.searchsorted(cuts, word_ends) + 1, "right")
        return codes.astype(np.int32), np.diff(tokens, prepend=0)


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def _byte_ends(ids: np.ndarray, spans: np.ndarray, place: np.ndarray, known: TokenBytes) -> np.ndarray:
    """The byte at which each token ends.

    Tokens that share a character have the same span, or empty ones before the last. So a span's end is a sure
    cut only where the span holds a character and the next one ends later. Tokens before a sure cut end as many
    bytes earlier as the tokens after them have."""
    read = np.cumsum(known.size[ids])
    begin, end = spans.T
    sure = np.flatnonzero((end > begin) & np.append(end[1:] > end[:-1], True))
    last = sure[np.searchsorted(sure, np.arange(len(ids)))]
    return place[end[last]] - (read[last] - read)


class Block(NamedTuple):
    """sizes: words of each text; numbers: the word at each place; codes: the tokens of all words; first, count:
    where each word's tokens are."""

    sizes: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, aligner: Aligner) -> Block:
        words, sizes = cut_words(texts)
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy()
        # Words with white space at their end, which only ends of texts have, are encoded alone.
        known = coded.dictionary
        data, at = utf8(known)
        alone = _SPACE_ENDS[data[at[1:] - 1]]
        order = np.argsort(alone, kind="stable")
        data, at = utf8(known.take(pa.array(order)))
        inner = len(order) - int(alone.sum())
        edges = [*range(0, inner, _TOGETHER), *range(inner, len(order) + 1)]
        codes, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for lo, hi in zip(edges[:-1], edges[1:]):
            found = aligner.align(data[at[lo] : at[hi]].tobytes(), at[lo + 1 : hi + 1] - at[lo])
            codes.append(found[0])
            counts.append(found[1])
        count = np.empty(len(order), np.int32)
        count[order] = np.concatenate(counts)
        first = np.empty(len(order), np.int32)
        first[order] = np.cumsum(count[order]) - count[order]
        # A text with a word that has no tokens has none at all.
        text = np.repeat(np.arange(len(sizes)), sizes)
        changed = np.zeros(len(sizes), bool)
        changed[text[count[numbers] == 0]] = True
        return cls(np.where(changed, 0, sizes).astype(np.int32), numbers[~changed[text]].astype(np.int32), np.concatenate(codes), first, count)

    def packed(self) -> bytes:
        """The block as a compressed Arrow stream of one row."""
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in self]
        row = pa.record_batch(lists, self._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, data: pa.BinaryScalar) -> Block:
        with pa.ipc.open_stream(data.as_buffer()) as stream:
            return cls(*(column.values.to_numpy() for column in stream.read_next_batch()))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, pair): each link of each distinct word, as the first tokenizer's id * 2**32 + the second's."""
        order = np.argsort(self.first, kind="stable")
        word = np.repeat(order, self.count[order])
        last = self.codes[self.codes % 2 == 1] // 4
        return word[self.codes % 4 == 3], (last[::2].astype(np.int64) << 32) + last[1::2]

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, ascending, and how many links of the block's texts each has."""
        word, pair = self.links()
        pairs, at = np.unique(pair, return_inverse=True)
        times = np.bincount(self.numbers, minlength=len(self.first))
        return pairs, np.bincount(at, times[word], len(pairs)).astype(np.int64)


def _stored_blocks(docs: DataFrame, first_file: bytes, second_file: bytes) -> DataFrame:
    """One row per block of texts: the texts' keys, the Block, and its pairs with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast((first_file, second_file))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)

        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            keys, texts = (pa.concat_arrays([p[name] for p in parts]) for name in ("key", "text"))
            found = Block.of(texts, aligner)
            pairs, times = found.pair_counts()
            packed = [pa.array([x], pa.binary()) for x in (found.packed(), pairs.tobytes(), times.tobytes())]
            return pa.record_batch([pa.array([keys.to_pylist()], pa.list_(keys.type)), *packed], ["keys", "texts", "pairs", "times"])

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

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(stored, f"keys array<{kind}>, texts binary, pairs binary, times binary")


class Links(NamedTuple):
    """All linked pairs, ascending; how many links each has; whether no pair with the same second id has more."""

    pairs: np.ndarray
    total: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame) -> Links:
        def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(batch["pairs"], batch["times"]):
                    yield pa.record_batch([pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in row], ["pair", "n"])

        counts = blocks.select("pairs", "times").mapInArrow(exploded, "pair long, n long")
        found = counts.groupBy("pair").agg(F.sum("n").alias("total")).toArrow().sort_by("pair")
        pairs, total = (found[name].to_numpy() for name in ("pair", "total"))
        second = pairs & (2**32 - 1)
        most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, second, total)
        return cls(pairs, total, total == most[second])


def _results(keys: pa.Array, one: Block, links: Links, marks: list[str]) -> Iterator[pa.RecordBatch]:
    """The finished rows of one block; ``marks`` is the text of each code."""
    word, pair = one.links()
    at = np.searchsorted(links.pairs, pair)
    n = len(one.first)
    tokens = one.codes[np.repeat(one.first - np.cumsum(one.count) + one.count, one.count) + np.arange(one.count.sum())]
    owner = np.repeat(np.arange(n), one.count)
    of_word = {
        "n_a": np.bincount(owner[tokens % 4 < 2], minlength=n),
        "n_b": np.bincount(owner[tokens % 4 >= 2], minlength=n),
        "n_groups": np.bincount(owner[tokens % 4 == 3], minlength=n),
        "n_links": np.bincount(word, minlength=n),
        "n_best": np.bincount(word[links.best[at]], minlength=n),
        "count_sum": np.zeros(n, np.int64),
    }
    np.add.at(of_word["count_sum"], word, links.total[at])
    ends = np.cumsum(one.sizes)
    columns = {}
    for name, value in of_word.items():
        sums = np.concatenate([[0], np.cumsum(value[one.numbers])])
        columns[name] = pa.array(sums[ends] - sums[ends - one.sizes], pa.int64())
    items = list(map(marks.__getitem__, one.codes.tolist()))
    texts = ["".join(items[lo : lo + count]) for lo, count in zip(one.first.tolist(), one.count.tolist())]
    numbers = one.numbers.tolist()
    lo = 0
    while lo < len(ends):
        before = ends[lo] - one.sizes[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, before + _JOINED_WORDS, "right")))
        joined = ["".join(map(texts.__getitem__, numbers[end - size : end]))[:-1] for end, size in zip(ends[lo:hi].tolist(), one.sizes[lo:hi].tolist())]
        some = [c.slice(lo, hi - lo) for c in (keys, *columns.values())]
        yield pa.record_batch([*some, pa.array(joined, pa.string())], ["key", *columns, "alignment"])
        lo = hi


def align_tokens(docs: DataFrame, first_file: str, second_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, alignment) of every text.

    ``first_file`` is a byte-level tokenizer's JSON file, ``second_file`` a sentencepiece model; the first reads
    a space before the text, which the second adds itself. ``n_best`` counts the text's links whose pair of ids
    is linked as often in all texts as any pair with the same second id, ``count_sum`` adds up how often its
    links' pairs are linked in all texts. ``alignment`` has the ids of all groups, as in ``1,2|3;4|5,6``."""
    files = []
    for path in (first_file, second_file):
        with open(path, "rb") as file:
            files.append(file.read())
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'token-alignment')}/blocks"
    _stored_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), *files).write.parquet(path)
    blocks = spark.read.parquet(path)
    links = spark.sparkContext.broadcast(Links.of(blocks))
    aligner = Aligner(*files)
    most_tokens = max(len(aligner.bytes_a.size), len(aligner.bytes_b.size))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [f"{i}{end}" for i in range(most_tokens) for end in (",", "|", ",", ";")]
        for batch in batches:
            for keys, texts in zip(batch["keys"], batch["texts"]):
                yield from _results(keys.values, Block.unpacked(texts), links.value, marks)

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return blocks.select("keys", "texts").mapInArrow(finished, f"key {kind}, {counts}, alignment string").withColumnRenamed("key", key)
