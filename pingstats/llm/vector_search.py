"""Exact search for the vectors of the highest inner product.

Components are scaled and floored to integers, so scores are exact. Vectors and queries are
packed into blocks, and every query block meets every vector block once: queries, the fewer
rows, travel to the vector blocks, so the work spreads over as many keys as there are vector
blocks. Within a pair of blocks, cheap bounds rule out most products: over a segment of ``L`` components, the inner
product is at most ``L * (mean * mean' + deviation * deviation')``. This is tried with few long
segments first, then with more short ones, against the best scores found so far; the exact
product is worked out for what survives.

Vectors that are null or hold a null or non-finite component take no part. Shorter vectors count
as filled up with zeros. Ties go to the smaller id; rows with a query's own id are not its
candidates. A query finds fewer than ``k`` vectors only if there are fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
SEGMENTS = (4, 16)


def _blocks(vectors: DataFrame, rows: int, per_block: int) -> DataFrame:
    """(block, ids, width, data): vectors dealt to blocks by hash, each packed into one row."""

    def packed(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("id")
        values = block["vector"].to_pylist()
        width = max(map(len, values))
        data = np.zeros((len(values), width), np.int64)
        for row, value in zip(data, values):
            row[: len(value)] = value
        ids = block["id"].to_numpy().astype(np.int64).tobytes()
        return pa.table({"block": block["block"][:1], "ids": [ids], "width": pa.array([width], pa.int32()), "data": [data.tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(-(-rows // per_block))).cast("int"))
    return dealt.groupBy("block").applyInArrow(packed, "block int, ids binary, width int, data binary")


def _summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that products of summaries bound inner products."""
    cut = np.array_split(np.arange(x.shape[1]), min(segments, max(1, x.shape[1])))
    parts = [x[:, c] for c in cut if len(c)]
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root])


def best_products(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best vectors of one block; ids are ascending."""
    width = max(q.shape[1], x.shape[1], 1)
    q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
    most = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * width
    kind = np.float64 if most < 2**53 else np.int64  # both exact
    q, x = q.astype(kind), x.astype(kind)
    bounds = []
    for segments in SEGMENTS if width > 1 and len(x) > 4 * k else ():
        a, b = _summary(q.astype(np.float64), segments), _summary(x.astype(np.float64), segments)
        bounds.append((a, b, 1e-9 * most + 1e-3))
    coarse = bounds[0][0] @ bounds[0][1].T if bounds else None
    out = []
    for i in range(len(q)):
        if bounds:
            # The most promising few give the score to beat.
            lead = np.argpartition(-coarse[i], 2 * k)[: 2 * k + 1]
            lead = lead[ids[lead] != q_ids[i]]
            least = np.sort(x[lead] @ q[i])[-k]
            left = np.flatnonzero(coarse[i] >= least - bounds[0][2])
            for a, b, slack in bounds[1:]:
                left = left[b[left] @ a[i] >= least - slack]
        else:
            left = np.arange(len(x))
        left = left[ids[left] != q_ids[i]]
        score = (x[left] @ q[i]).astype(np.int64)
        best = np.lexsort((ids[left], -score))[:k]
        out.append((np.full(len(best), q_ids[i]), ids[left][best], score[best]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *(o[c] for o in out)]) for c in range(3))


def block_pairs(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """(block, ids, width, data, q_ids, q_width, q_data): every block of ``rows`` with every block of ``asked``."""
    n_rows, n_asked = max(1, rows.count()), max(1, asked.count())
    every = F.explode(F.sequence(F.lit(0), F.lit(-(-n_rows // BLOCK_VECTORS) - 1))).alias("block")
    queries = _blocks(asked, n_asked, BLOCK_QUERIES)
    queries = queries.select(every, F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("data").alias("q_data"))
    # Each query block is there once for every vector block: too much to broadcast, which Spark's estimate does not see.
    return _blocks(rows, n_rows, BLOCK_VECTORS).join(queries.hint("merge"), "block")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` best of ``vectors``."""

    def whole(rows: DataFrame) -> DataFrame:
        scaled = F.transform(vector, lambda v: F.floor(F.lit(SCALE) * v.cast("double")).cast("long"))
        fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(F.col(key).isNotNull() & fine).select(F.col(key).cast("long").alias("id"), scaled.alias("vector"))

    rows, asked = whole(vectors), whole(queries)
    pairs = block_pairs(rows, asked)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, q_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                x = np.frombuffer(r["data"], np.int64).reshape(len(ids), r["width"])
                q = np.frombuffer(r["q_data"], np.int64).reshape(len(q_ids), r["q_width"])
                found = best_products(q_ids, q, ids, x, k)
                yield pa.record_batch([pa.array(f) for f in found], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
