"""Preparing a document collection for training, in stages.

Each stage reads all that the one before it kept. Its result is stored as Parquet in the
cluster's shared folder and read again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingstats.llm import decontaminate, mixing, ngram_join, quality, sharding
from pingstats.llm.samples import labelled_sample
from pingstats.session import new_work_dir
from pingstats.sources.tables import read_table

#: Documents scored lower are dropped.
LEAST_QUALITY = 0.3


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows that are alike in text fare alike, whatever their ids; null and empty texts are scored like any other."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit(labelled_sample(docs, labels, "quality", quality.SAMPLE_DOCS))
    return quality.keep_good(docs, model, LEAST_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Rows without an id stay only if none of their group has one. Rows with equal id and text count as one row. Texts
    without words are nobody's duplicates."""
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.withColumn("__own", own)
    found = ngram_join.near_duplicates(rows, "__own").select("__own", (F.col("component_id") == F.col("__own")).alias("stays"))
    repeats = found.groupBy("__own").agg(F.min("stays").alias("stays"), F.count(F.lit(1)).alias("n"))
    repeats = repeats.where("n > 1 or not stays").checkpoint()
    once = rows.join(repeats.where("stays"), "__own", "left_semi").dropDuplicates(["__own"])
    return rows.join(repeats, "__own", "left_anti").unionByName(once).select(*docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items. Each row is judged by its own text; null and empty ones stay."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out blocks of words until the sources come near their weights.

    Documents without a source are a source of their own; repeated rows are drawn from one by one; texts without words
    are never drawn."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its output shard and its place there. All rows stay; equal texts share a shard."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", good_text),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(work, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
