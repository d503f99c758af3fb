"""Stages of the corpus pipeline on rows with repeated and missing ids. All texts are made up."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_each_keeps_one_row_of_repeated_and_unnamed_ones(spark):
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "abcd"]
    rows = [
        (1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]),
        (3, texts[2]), (3, texts[3]), (4, None), (5, ""), (5, ""),
    ]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, shard int")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert got == sorted([(1, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (4, None), (5, "")], key=str)


def test_documents_with_a_shard_are_sharded_anew(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 99, -1) for i in range(40)], "doc_id long, text string, shard int, slot long")
    got = corpus_pipeline.sharded(spark, corpus_pipeline.sharded(spark, docs, ""), "").collect()
    assert len(got) == 40 and {r["shard"] for r in got} == set(range(16)) and min(r["slot"] for r in got) == 0
