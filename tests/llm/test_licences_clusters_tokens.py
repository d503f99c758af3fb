"""Licence notices, vector clusters and token alignments against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pingstats.llm import jobs, licences, token_alignment, zone_clustering

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def documents(spark, tmp_path, texts):
    """The texts as a table in a data folder, with columns of other uses."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, label string, n_words long").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def phrase_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(4)
    some = ["cc", "by", "CC-BY", "general", "public", "License", "all", "rights", "reserved", "é", "other", "\n", "1.0", "cc\x7fby", "K"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "...", "all rights", "reserved", "cc by " * 50_000, "rights reserved all rights reserved all rights reserved"] + texts[:5]
    found = jobs.licence_labels(spark, documents(spark, tmp_path, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == {i: phrase_places(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)


def test_notices_need_their_key_phrases_in_place(spark):
    grant = next(n.text for n in licences.NOTICES if n.label == "mit" and len(n.text) > 100)
    words = grant.split()
    texts = {
        "whole": f"Copyright (c) 2020 A. Person\n\n{grant.upper()}. And more.",
        "edited": " ".join(["Some words before."] + words[:8] + ["each", "and"] + words[8:40]),
        "no phrase": grant.replace("without restriction", "with restrictions"),
        "far apart": " ".join(words[:8] + ["word"] * 200 + words[8:]),
        "short": "Released under the MIT License.",
        "other": "He met his licence examiner in public.",
    }
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r["name"]: r["notices"] for r in licences.find_notices(table, licences.NOTICES, "name").collect()}
    assert {name: {n["label"] for n in notices} for name, notices in found.items()} == {
        "whole": {"mit"}, "edited": {"mit"}, "no phrase": set(), "far apart": set(), "short": {"mit"}, "other": set(),
    }
    assert [(n["first"], n["share"]) for n in found["whole"]] == [(5, 1.0)]
    assert 0.5 < found["edited"][0]["share"] < 1
    assert licences.find_notices(table.limit(0), licences.NOTICES, "name").count() == 0
    assert all(not r["notices"] for r in licences.find_notices(table, [], "name").collect())


def plain_clusters(vectors, k=8, rounds=10):
    """(cluster, distance) of each vector, and the centroids, by comparing all with all in whole numbers."""
    x = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    for turn in range(rounds + 1):
        own = {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, v in x.items()}
        if turn < rounds:
            for n in range(len(centroids)):
                of = [x[i] for i in x if own[i][1] == n]
                centroids[n] = np.sum(of, 0) // len(of) if of else centroids[n]
    return {i: (n, d) for i, (d, n) in own.items()}, centroids


@pytest.mark.parametrize("spread, size", [(0.01, 700), (1.0, 300), (0.0, 40), (1.0, 5)])
def test_clusters_equal_plain_k_means(spark, tmp_path, spread, size):
    rng = np.random.default_rng(8)
    middles = rng.normal(0, 0.5, (6, 64))
    vectors = {i: [float(np.float32(v)) for v in middles[i % 6] + rng.normal(0, 1, 64) * spread] for i in range(size)}
    odd = [(10_001, None), (10_002, [1.0] * 63), (10_003, [None] + [1.0] * 63), (10_004, [float("nan")] * 64), (10_005, [float("inf")] * 64), (None, [1.0] * 64)]
    rows = [(*r, 1) for r in [*vectors.items(), *odd]]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.vector_clusters(spark, str(tmp_path)).collect()
    own, centroids = plain_clusters(vectors)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == own and len(found) == size
    for r in found:
        assert r["cluster_inertia"] == sum(d for n, d in own.values() if n == r["cluster"])
        assert r["inertia"] == sum(d for _, d in own.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_no_vectors_no_clusters(spark):
    found, centroids = zone_clustering.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert found.count() == 0 and len(centroids) == 0


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    keys = zone_clustering.hilbert_keys(cells, 2)
    along = cells[np.lexsort(keys.T[::-1])]
    assert len(np.unique(keys, axis=0)) == 64 and (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(2)
    fewer = 0
    for _ in range(300):
        x, centroids = rng.integers(-9, 9, (20, 3)) + rng.integers(-40, 40, 3), rng.integers(-50, 50, (6, 3))
        left = zone_clustering.candidates(x.min(0), x.max(0), centroids)
        assert set(zone_clustering.nearest(x, centroids)[0]) <= set(left)
        fewer += len(left) < 6
    assert fewer > 100


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for c, b in token_alignment._byte_letters().items()}
    of_first = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    of_second = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    return (lambda t: first.encode(" " + t, add_special_tokens=False).ids, of_first), (second.encode, of_second)


def aligned(text, tokenizers):
    """Groups ([ids], [ids]) of a text by encoding it whole and adding up the lengths of its tokens."""
    if not text:
        return []
    sides = []
    for encode, token in tokenizers:
        ids, ends, data = encode(text), [], b""
        for i in ids:
            data += token(i)
            ends.append(len(data))
        if data != (" " + text).encode():
            return []
        sides.append((ids, ends))
    both = sorted(set(sides[0][1]) & set(sides[1][1]))
    return [tuple([i for i, e in zip(*side) if lo < e <= hi] for side in sides) for lo, hi in zip([0, *both], both)]


def test_alignments_equal_encoding_whole_texts(spark, tmp_path, tokenizers):
    rng = random.Random(1)
    some = list("ab  \n\té漢🦄'x1.  -́Ω　") + ["<s>", "<0x0A>", "<|endoftext|>", "the ", " don't"]
    texts = ["".join(rng.choices(some, k=rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", " ", "  ", "\n", "a ", "a  \n ", "▁", "all but ▁ is fine", "word " * 2000, "x" * 3000] + texts[:20]
    found = {r["doc_id"]: r for r in jobs.token_alignments(spark, documents(spark, tmp_path, texts)).collect()}
    groups = [aligned(t, tokenizers) for t in texts]
    pairs = {}
    for g in groups:
        for a, b in g:
            pairs[a[-1], b[-1]] = pairs.get((a[-1], b[-1]), 0) + 1
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    assert len(found) == len(texts)
    for i, g in enumerate(groups):
        counts = [(pairs[a[-1], b[-1]], best[b[-1]]) for a, b in g]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want = (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(n == m for n, m in counts), sum(n for n, _ in counts),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        )
        assert tuple(found[i]) == want, texts[i]
