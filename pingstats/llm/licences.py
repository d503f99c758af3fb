"""Licence notices in texts, found by their rarest words.

A notice is a licence's wording, or a part of it, with key phrases that must stand in it. Its words are indexed
with their positions. How many texts hold each of them is counted over all texts; the fewer, the rarer. In each
text the rarest words of a notice's key phrases are looked up. Each occurrence tells where the notice would begin;
places that the rare words agree on, give or take a few words, are then checked for all key phrases word by word.

Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. Notices don't cross texts. Null
and empty texts have no words and no notices. Repeated rows are scanned each. Texts are scanned whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.llm.words import MARKS, Words, hash_words, slices

#: Rarest words of a notice that must agree on its place.
RARE_WORDS = 3
#: A notice's words may stand so much of its length away from their places.
_SHIFT = 0.2


class Notice(NamedTuple):
    """phrases: parts of the text that must stand whole; none means the whole text."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Wordings of common licences and of short references to them.
NOTICES = [
    Notice("mit", "released under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("Permission is hereby granted, free of charge", "to deal in the Software without restriction"),
    ),
    Notice("apache", "licensed under the Apache License, Version 2.0", ("Apache License",)),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("Redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Notice("bsd", "licensed under the BSD License", ("BSD License",)),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("Permission to use, copy, modify", "for any purpose with or without fee"),
    ),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("you can redistribute it and/or modify it under the terms of the GNU", "Free Software Foundation"),
    ),
    Notice("mpl", "Mozilla Public License"),
    Notice("epl", "Eclipse Public License"),
    Notice("cc-by-nc", "licensed under CC BY-NC", ("CC BY-NC",)),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa", "licensed under CC BY-SA", ("CC BY-SA",)),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nd", "licensed under CC BY-ND", ("CC BY-ND",)),
    Notice("cc0", "CC0 1.0 Universal"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
]


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), MARKS).hash


class _Template:
    """A notice's word hashes, and those of its phrases with their positions."""

    def __init__(self, notice: Notice):
        self.words = _hashes(notice.text)
        self.phrases = []
        for phrase in map(_hashes, notice.phrases or (notice.text,)):
            runs = [i for i in range(len(self.words) - len(phrase) + 1) if np.array_equal(self.words[i : i + len(phrase)], phrase)]
            if not len(phrase) or not runs:
                raise ValueError(f"a phrase of the notice isn't in its text: {notice}")
            self.phrases.append((runs[0], phrase))
        whole = len(self.phrases[0][1]) == len(self.words)
        self.slack = 0 if whole else 1 + int(_SHIFT * len(self.words))

    def postings(self, word: np.uint64) -> list[int]:
        """Positions of a word within the key phrases."""
        return sorted({at + i for at, phrase in self.phrases for i in np.flatnonzero(phrase == word).tolist()})


def _near(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether one of the ascending places lies between low and high, both included."""
    return np.searchsorted(places, low) < np.searchsorted(places, high, "right")


def _located(words: Words, at: dict[int, np.ndarray], template: _Template, rare: list[int]) -> Iterator[tuple[int, int, float]]:
    """(text, first word, share of the notice's words found) of each place of a notice.

    ``at`` has the places of every rare word; ``rare`` names those of this notice, the rarest first."""
    hits = at[rare[0]]
    starts = np.concatenate([hits - q for q in template.postings(np.uint64(rare[0]))])
    text = np.tile(np.searchsorted(words.first, hits, "right") - 1, len(starts) // max(1, len(hits)))
    low, high, slack = words.first[text], words.first[text + 1] - 1, template.slack
    for word in rare[1:]:
        agreed = np.zeros(len(starts), bool)
        for q in template.postings(np.uint64(word)):
            agreed |= _near(at[word], np.maximum(starts + q - slack, low), np.minimum(starts + q + slack, high))
        starts, text, low, high = (x[agreed] for x in (starts, text, low, high))
    first = np.full(len(starts), -1)
    for number, (q, phrase) in enumerate(template.phrases):
        found = np.full(len(starts), -1)
        for shift in sorted(range(-slack, slack + 1), key=abs, reverse=True):  # the nearest place is found last and stays
            begin = starts + q + shift
            whole = np.flatnonzero((begin >= low) & (begin + len(phrase) - 1 <= high))
            for i, word in enumerate(phrase):
                whole = whole[words.hash[begin[whole] + i] == word]
            found[whole] = begin[whole]
        kept = found >= 0
        starts, text, low, high, first, found = (x[kept] for x in (starts, text, low, high, first, found))
        first = found if not number else first
    # Words that a phrase repeats lead to the same place several times.
    first, once = np.unique(first, return_index=True)
    distinct = np.unique(template.words)
    for begin, one in zip(first - template.phrases[0][0], once):
        share = 1.0
        if slack:
            window = words.hash[max(begin - slack, low[one]) : min(begin + len(template.words) + slack, high[one] + 1)]
            share = float(np.isin(distinct, window).mean())
        yield int(text[one]), int(max(begin, low[one]) - low[one]), share


def _word_texts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many texts each word of the ascending vocabulary occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"], MARKS)
                place, known = _known(words.hash, vocabulary)
                text = np.searchsorted(words.first, place, "right") - 1
                total += np.bincount(np.unique(text * len(vocabulary) + known) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "texts"])

    rows = docs.select("text").mapInArrow(counted, "word long, texts long")
    found = {int(w): 0 for w in vocabulary}
    return found | {int(vocabulary[r["word"]]): r["texts"] for r in rows.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}


def _known(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, number) of each word that is in the ascending vocabulary."""
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary & np.uint64(0xFFFF)] = True
    place = np.flatnonzero(maybe[words & np.uint64(0xFFFF)])
    number = np.minimum(np.searchsorted(vocabulary, words[place]), len(vocabulary) - 1)
    real = vocabulary[number] == words[place]
    return place[real], number[real]


def find_notices(docs: DataFrame, notices: list[Notice], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, notices) of every text.

    ``notices`` lists each place of a notice: its number in the given list, its label, its first word counted
    from 0, and the share of its distinct words that stand there."""
    templates = [_Template(n) for n in notices]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keywords = [list(dict.fromkeys(w for _, phrase in t.phrases for w in phrase.tolist())) for t in templates]
    vocabulary = np.array(sorted({w for words in keywords for w in words}), np.uint64)
    texts = _word_texts(rows, vocabulary) if len(vocabulary) else {}
    rare = [sorted(words, key=lambda w: (texts[w], w))[:RARE_WORDS] for words in keywords]
    wanted = np.array(sorted({w for words in rare for w in words}), np.uint64)
    labels = [n.label for n in notices]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"], MARKS)
                place, number = _known(words.hash, wanted) if len(wanted) else (np.zeros(0, np.int64),) * 2
                at = {int(w): place[number == i] for i, w in enumerate(wanted)}
                found = [[] for _ in range(part.num_rows)]
                for i, template in enumerate(templates):
                    if all(len(at[w]) for w in rare[i]):
                        for row, first, share in _located(words, at, template, rare[i]):
                            found[row].append({"notice": i, "label": labels[i], "first": first, "share": share})
                kind = pa.list_(pa.struct([("notice", pa.int32()), ("label", pa.string()), ("first", pa.int64()), ("share", pa.float64())]))
                yield pa.record_batch([part["key"], pa.array(np.diff(words.first)), pa.array(found, kind)], ["key", "n_words", "notices"])

    place = "struct<notice: int, label: string, first: long, share: double>"
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(scanned, f"key {kind}, n_words long, notices array<{place}>").withColumnRenamed("key", key)
