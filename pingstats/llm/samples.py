"""Bounded labelled samples for fitting a classifier, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int = 5) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def sample_ids(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` keys, chosen by hash, so independent of row order and layout."""
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(F.lit(17), key), key).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """(key, text, label) of at most ``most`` labelled documents. The sample's size bounds the broadcast."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("__label"))
    chosen = known.join(F.broadcast(sample_ids(known, key, most)), key)
    found = docs.select(key, "text").join(F.broadcast(chosen), key)
    return found.select(key, "text", F.col("__label").alias("label"))
