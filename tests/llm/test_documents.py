"""Operators on documents against brute force, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingstats.llm import decontaminate, katz, mixing, ngram_join, quality, sharding, toxicity
from pingstats.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, most: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(most)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(120, 1)
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "x\ty  z", " ".join(words(9000, 2))]
    texts += [" ".join(words(60, s)) for s in range(3, 23)]
    texts += [" ".join(base)] * 5  # exact copies
    for s in range(30):  # near copies, some too far from the others
        copy = list(base)
        for _ in range(s // 4):
            copy[random.Random(s).randrange(len(copy))] = f"n{s}"
        texts.append("\n".join(copy[: 120 - s % 3]))
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def token_lists(docs) -> dict[int, list[str]]:
    return {r["doc_id"]: WORD.findall((r["text"] or "").lower()) for r in docs.collect()}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(docs, width, percent):
    sets = {}
    for key, w in token_lists(docs).items():
        size = min(width, len(w))
        sets[key] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
    part = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                lo, hi = sorted((part[a], part[b]))
                part = {k: lo if p == hi else p for k, p in part.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == {k: (len(s), part[k]) for k, s in sets.items()}


def test_language_model_counts_and_normalisation(docs, spark):
    got = {r["doc_id"]: r for r in katz.score_texts(docs, "doc_id % 3 <> 0").collect()}
    tokens = {k: [*w, "</s>"] for k, w in token_lists(docs).items()}
    count = Counter(t for k, w in tokens.items() if k % 3 for t in w)
    total, types = sum(count.values()), len(count)
    for key, own in tokens.items():
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        row = got[key]
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(t in count for t in own))


def test_chances_after_each_context_sum_to_one(spark):
    """A text's probability is a product of steps from the start through its words to the end. Up to a
    change of units, all texts of at most two words give the matrix of steps. Its rows sum to 1 only if
    its largest eigenvalue is 1, which no change of units alters."""
    texts = ["a b", "a b", "a c", "a b c", "c", "a d", "c a", ""]
    known = ["a", "b", "c", "d", "unseen"]
    rows = texts + ["", *known] + [f"{v} {w}" for v in known for w in known]
    table = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(rows)], SCHEMA)
    chance = {rows[r["doc_id"]]: 10 ** r["score"] for r in katz.score_texts(table, f"doc_id < {len(texts)}").collect()}
    steps = np.ones((6, 6))
    steps[0, 0] = chance[""]
    for i, v in enumerate(known, 1):
        steps[i, 0] = chance[v]
        steps[i, 1:] = [chance[f"{v} {w}"] / chance[w] for w in known]
    assert max(abs(np.linalg.eigvals(steps))) == pytest.approx(1, abs=1e-9)


def katz_score(tokens: list[str], word: Counter, pair: Counter) -> float:
    """Log10 probability of a text by the model's definition, one word at a time."""
    factor = [katz.discounts(np.array([sum(n == r for n in c.values()) for r in range(katz.DISCOUNTED + 2)])) for c in (word, pair)]
    cut = lambda n, f: n * (f[n] if n <= katz.DISCOUNTED else 1)
    total = sum(word.values())
    single = {w: cut(n, factor[0]) / total for w, n in word.items()}
    unseen, score = 1 - sum(single.values()), 0.0
    for v, w in zip(["</s>", *tokens], tokens):
        after = {b: cut(n, factor[1]) / word[v] for (a, b), n in pair.items() if a == v}
        own = sum(after.values())
        scale = min(1, word[v] / (word[v] + 1) / own) if own else 1
        rest = (1 - own * scale) / (1 - sum(single[b] for b in after))
        score += math.log10(after[w] * scale if w in after else single.get(w, unseen) * rest)
    return score


def test_pairs_of_all_words_count_in_a_large_vocabulary(spark):
    many = [f"v{i}" for i in range(70_000)]
    rows = [(0, " ".join(many)), (1, " ".join(many)), *((i, f"{many[i]} {many[i + 1]}") for i in range(2, 70_000, 7_000))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(table, "doc_id < 2").collect()}
    word, pair = Counter([*many, "</s>"] * 2), Counter([*zip(["</s>", *many], [*many, "</s>"])] * 2)
    for key, text in rows[2:]:
        assert got[key] == pytest.approx(katz_score([*text.split(), "</s>"], word, pair))


def test_pairs_seen_once_are_scored_as_pairs(docs):
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, "doc_id % 3 <> 0").collect()}
    tokens = {k: [*w, "</s>"] for k, w in token_lists(docs).items()}
    word = Counter(t for k, w in tokens.items() if k % 3 for t in w)
    pair = Counter(p for k, w in tokens.items() if k % 3 for p in zip(["</s>", *w], w))
    assert 1 in pair.values()
    for key in (0, 3, 4, 5, 9, 10, 12, 40):
        assert got[key] == pytest.approx(katz_score(tokens[key], word, pair))


def test_language_model_without_training_texts(docs):
    assert {r["score"] for r in katz.score_texts(docs.limit(3), "false").collect()} == {0.0}


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_shares(docs).collect()
    again = mixing.mix_shares(docs.repartition(3)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again)) and len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(WORD.findall(r["text"])) for r in mixed) == sum(r["taken"] for r in rows)


def test_mix_tells_rows_with_equal_or_null_keys_apart(spark):
    sizes = [(1, 300), (1, 300), (1, 40), (None, 200), (None, 200), (None, 0), (2, 0), (2, 500)]
    rows = [(k, " ".join(words(n, i)), "en", "ab"[i % 2], 0) for i, (k, n) in enumerate(sizes)]
    table = spark.createDataFrame(rows, SCHEMA)
    shares = mixing.mix_shares(table).collect()
    assert Counter((r["doc_id"], r["size"]) for r in shares) == Counter(sizes)
    assert all(r["taken"] <= 3 * r["size"] for r in shares)
    assert abs(sum(r["taken"] for r in shares) - sum(n for _, n in sizes)) <= 2 * mixing.BLOCK_WORDS
    taken, mixed = Counter(), Counter()
    for r in shares:
        taken[r["doc_id"]] += r["taken"]
    for r in mixing.mixed_documents(table).collect():
        mixed[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert taken[None] and +taken == +mixed


def test_targets_reshare_what_exceeds_the_cap():
    assert mixing.targets([10, 1000, 0], [3, 1, 2]) == [30.0, 980.0, 0.0]
    assert mixing.targets([], []) == []


def test_shards_are_level_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    shard = {}
    for r in rows:
        assert shard.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
    for k in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))


def test_shards_hold_the_whole_documents(spark):
    rows = [(1, "a b", "en", "s", 3), (1, "a b", "de", "t", 3), (1, "c", "en", None, 1), (None, None, None, None, None), (None, "", "en", "s", 0)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=2)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    found = got.collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(rows) and len({(r["shard"], r["slot"]) for r in found}) == 5


def test_schedule_equals_a_plain_heap():
    import heapq

    groups = {7: 1000, 5: 3, 1: 500}
    heap = [(0, k) for k in range(5)]
    for size in sorted(groups, reverse=True):
        for _ in range(groups[size]):
            load, k = heapq.heappop(heap)
            heapq.heappush(heap, (load + size, k))
    got = [0] * 5
    for size, parts in sharding.schedule(groups, 5).items():
        assert sum(n for _, n in parts) == groups[size]
        for k, n in parts:
            got[k] += size * n
    assert sorted(got) == sorted(load for load, _ in heap)


def test_leaks_are_found_whole_and_reordered(spark):
    item = words(40, 99, 10_000)
    moved = item[20:] + words(5, 98) + item[:20]
    texts = [" ".join(words(50, 97) + item), "\n".join(moved).upper(), " ".join(words(200, 96)), None, "", " ".join(item[:12])]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = decontaminate.leaked_items(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"], r["tiles"], r["covered_words"]) for r in got) == [(0, 7, 1, 40), (1, 7, 2, 40)]
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, tests).collect()} == {2, 3, 4, 5}
    assert decontaminate.leaked_items(docs, tests.limit(0)).count() == 0


def test_classifiers_tell_held_out_texts(spark):
    insults = ["meanword", "badword", "vileword"]
    rows = []
    for i in range(400):
        text = words(60, i, 50)
        if i % 4 == 0:
            text[5:40:9] = random.Random(i).choices(insults, k=4)
        if i % 5 == 0:
            text = [f"{w.upper()}!!" for w in text]
        rows.append((i, " ".join(text), int(i % 5 != 0), i % 4 == 0))
    rows += [(400, None, 1, False), (401, "", 1, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, toxic boolean")
    known = table.where("doc_id < 300")
    marked = known.where("toxic").union(known.withColumn("toxic", F.lit(False)))  # confirmed, and unlabelled
    good = {r["doc_id"]: r["score"] for r in quality.score(table, quality.fit(table.where("doc_id < 300"))).collect()}
    bad = {r["doc_id"]: r["score"] for r in toxicity.score(table, toxicity.fit(marked, 0.25)).collect()}
    unseen = rows[300:400]
    assert all((good[i] >= 0.5) == bool(label) for i, _, label, _ in unseen)
    assert sum((bad[i] >= 0.5) == toxic for i, _, _, toxic in unseen) >= 90
    assert 0 <= good[400] <= 1 and bad[401] < 0.5
    nothing = table.limit(0)
    assert {r["score"] for r in quality.score(table, quality.fit(nothing)).collect()} == {0.5}
    assert max(r["score"] for r in toxicity.score(table, toxicity.fit(nothing, 0.0)).collect()) < 1e-6


def test_leading_eigenvectors_equal_the_full_decomposition():
    x = np.random.default_rng(1).normal(size=(200, 60)) * 0.9 ** np.arange(60)
    values, vectors = quality.leading(x @ x.T, 10)
    want, full = np.linalg.eigh(x @ x.T)
    assert np.allclose(values, want[::-1][:10]) and np.allclose(abs(vectors.T @ full[:, ::-1][:, :10]), np.eye(10), atol=1e-6)
    assert len(quality.leading(np.ones((3, 3)), 10)[0]) == 1 and len(quality.leading(np.zeros((0, 0)), 10)[0]) == 0


def test_quality_is_told_by_wording_alone(spark):
    rows = []
    for i in range(300):
        rng, poor = random.Random(i), i % 3 == 0
        own = [f"{'xy'[poor]}{'abcdefghij'[rng.randrange(10)]}{'klmnopqrst'[rng.randrange(10)]}" for _ in range(60)]
        rows.append((i, " ".join(own) + ".", int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = {r["doc_id"]: r["score"] for r in quality.score(table, quality.fit(table.where("doc_id < 200"))).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows[200:])


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (ngram_join.near_duplicates(none), katz.score_texts(none, "true"), mixing.mix_shares(none), mixing.mixed_documents(none), sharding.shard_documents(none)):
        assert made.count() == 0


def test_near_copies_with_words_of_many_texts_equal_brute_force(spark):
    """Hundreds of changed copies of one text: most tokens are very frequent, and few copies are alike enough."""
    base, rng = words(90, 7, 10_000), random.Random(8)
    texts = []
    for i in range(300):
        copy = list(base[: rng.choice([90, 84, 70])])
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"n{i}"
        texts.append(copy)
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                lo, hi = sorted((part[a], part[b]))
                part = [lo if p == hi else p for p in part]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(table, width=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == part and 1 < len(set(part)) < 300


def test_tokens_of_texts_that_meet_no_other_are_not_stored(spark):
    # Made-up texts of 200 words of their own and a passage from each of their two neighbours.
    passage = lambda i: " ".join(f"p{i}x{k}" for k in range(200))
    rows = [(i, " ".join([passage(i), *(f"t{i}x{k}" for k in range(200)), passage(i + 1)])) for i in range(300)]
    folder = Path(shared_dir(spark).removeprefix("file:")) / "pingstats"
    before = set(folder.glob("near-duplicates-*"))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i for i in range(300)}
    (made,) = set(folder.glob("near-duplicates-*")) - before
    assert sum(f.stat().st_size for f in made.rglob("*.parquet")) < 0.1 * sum(len(text) for _, text in rows)
