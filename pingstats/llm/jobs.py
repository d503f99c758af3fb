"""Ready-made jobs over a data folder: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingstats.llm import (
    decontaminate,
    katz,
    licences,
    mixing,
    ngram_join,
    page_text,
    quality,
    sharding,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
    zone_clustering,
)
from pingstats.llm.samples import fold, labelled_sample, sample_ids
from pingstats.sources.tables import read_table


def _judged(docs: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of one fold in five are held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id") != 0)
    model = quality.fit(labelled_sample(docs, labels, "quality", quality.SAMPLE_DOCS))
    return _judged(docs, quality.score(docs, model), 0.3)


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in five takes no part in training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id") != 0)
    return _judged(docs, toxicity.score(docs, toxicity_model(docs, labels)), 0.5)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Linear:
    """Train on confirmed toxic documents and unlabelled ones of the same folds."""
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = sample_ids(labels.where("toxic = 1"), "doc_id", toxicity.SAMPLE_TOXIC).withColumn("toxic", F.lit(True))
    others = sample_ids(docs.where(fold("doc_id") != 0), "doc_id", toxicity.SAMPLE_UNLABELLED)
    chosen = toxic.unionByName(others.withColumn("toxic", F.lit(False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.fit(rows, share or 0.0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, directly or through others."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole, cut up or reordered."""
    return decontaminate.leaked_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_shares(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    found = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return found.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


#: Hand-written verdicts that go before a host's reputation.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url. A page shows the document whose number ends its path, so that
    document's labels tell how the page turned out: bad if of low quality or toxic."""
    pages = read_table(spark, data_dir, "pages")
    number = F.regexp_extract(url_filter.path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    shown = pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id")).where("doc_id is not null")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = read_table(spark, data_dir, "labels").select("doc_id", bad.alias("bad")).where("bad is not null")
    return url_filter.judge_urls(pages, shown.join(labels, "doc_id").select("url", "bad"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of the highest inner product with each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = page_text.main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold in five is not learnt from."""
    found = katz.score_texts(read_table(spark, data_dir, "documents"), "crc32(coalesce(string(doc_id), '')) % 5 <> 1")
    return found.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


#: Phrases whose every place is reported, with their labels.
LICENCE_PHRASES = [
    licences.Notice("cc-by", "cc by"),
    licences.Notice("gpl", "general public license"),
    licences.Notice("reserved", "all rights reserved"),
]


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names: by three phrases, and by the wording of common notices.

    The score is the share of the best notice's words that the document has in their places; 0 without any."""
    found = licences.find_notices(read_table(spark, data_dir, "documents"), LICENCE_PHRASES + licences.NOTICES)

    def labels(notices: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))))

    phrases = F.filter("notices", lambda n: n["notice"] < len(LICENCE_PHRASES))
    places = F.transform(phrases, lambda n: n["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, after ten rounds of k-means on whole numbers."""
    found, centroids = zone_clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    within = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("cluster_inertia"))
    sums = {r["cluster"]: r["cluster_inertia"] for r in within.collect()}
    digests = zone_clustering.centroid_digests(centroids)
    clusters = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    facts = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(*found.columns, "cluster_inertia", "inertia", "centroid_sha256")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens line up with a sentencepiece model's in every document.

    Both files are read from the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    return found.withColumn("groups_sha256", digest).drop("alignment")
