"""Clusters of vectors by exact k-means over blocks of nearby vectors.

Components are scaled and floored to integers, so that means and distances are exact and reruns agree. Vectors
are sorted along a Hilbert curve through all their dimensions and stored in blocks with the smallest and largest
value of each component. In a round, bounds on the distances between a block's box and the centroids leave a few
candidates for the whole block; its vectors are compared with these only, and not at all if one is left. On
vectors that fill their space evenly the boxes are wide and all centroids stay candidates.

A vector takes part if it has an id and exactly ``width`` components, none null, NaN or infinite. Components
count as no further than ``MOST / SCALE`` from zero, which keeps distances within 64 bits. Ties go to the smaller
cluster number. Repeated rows count each, and those with the smallest hash may start several centroids. With
fewer than ``k`` vectors there are as many clusters as vectors; without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.session import new_work_dir

SCALE = 1024
MOST = 2**26
BLOCK_VECTORS = 256
#: Cells along each dimension of the curve: 2**CURVE_BITS.
CURVE_BITS = 2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points whose coordinates are below 2**bits, as rows of bytes.

    Works from the largest cubes to the smallest: each turns or mirrors the axes of those inside it."""
    x = cells.astype(np.int64)
    levels = [1 << b for b in range(bits - 1, -1, -1)]
    for level in levels[:-1]:
        below = level - 1
        for axis in range(x.shape[1]):
            upper = (x[:, axis] & level) > 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, axis]) & below)
            x[:, 0] ^= np.where(upper, below, swap)
            x[:, axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    turn = np.zeros(len(x), np.int64)
    for level in levels[:-1]:
        turn ^= np.where(x[:, -1] & level, level - 1, 0)
    x ^= turn[:, None]
    return np.packbits(np.stack([x & level > 0 for level in levels], 1).reshape(len(x), -1), axis=1)


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    return np.clip(np.floor(SCALE * values), -MOST, MOST).astype(np.int64)


def _spread(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each component."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch["vector"], width).astype(float)
            yield pa.record_batch(
                [pa.array(np.arange(width)), pa.array([len(x)] * width, pa.int64()), pa.array(x.sum(0)), pa.array((x * x).sum(0))], ["axis", "n", "x", "xx"]
            )

    sums = rows.select("vector").mapInArrow(summed, "axis long, n long, x double, xx double")
    found = sorted(sums.groupBy("axis").agg(F.sum("n"), F.sum("x"), F.sum("xx")).collect())
    _, n, x, xx = np.array(found, float).reshape(-1, 4).T
    mean = x / n
    return mean, np.sqrt(np.maximum(xx / n - mean**2, 1e-9))


def _stored_blocks(rows: DataFrame, width: int, path: str) -> DataFrame:
    """Blocks of vectors near each other: (ids, low, high, total, data), the last four as packed integers."""
    mean, deviation = _spread(rows, width)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch["vector"], width)
            cells = np.floor((x - mean) / deviation + 2 ** (CURVE_BITS - 1))
            curve = hilbert_keys(np.clip(cells, 0, 2**CURVE_BITS - 1), CURVE_BITS)
            packed = ([r.tobytes() for r in m] for m in (curve, x.astype(np.int32)))
            yield pa.record_batch([batch["id"], batch["place"], *(pa.array(p, pa.binary()) for p in packed)], ["id", "place", "curve", "data"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_VECTORS):
                some = batch.slice(lo, BLOCK_VECTORS)
                data = b"".join(some["data"].to_pylist())
                x = np.frombuffer(data, np.int32).reshape(-1, width)
                box = [x.min(0), x.max(0), x.sum(0, dtype=np.int64)]
                yield pa.record_batch(
                    [pa.array([some["id"].to_pylist()], pa.list_(some["id"].type)), *(pa.array([v.tobytes()], pa.binary()) for v in box), pa.array([data], pa.binary())],
                    ["ids", "low", "high", "total", "data"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    # Equal vectors have one place on the curve; their rows are told apart, so that a range can end among them.
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    curve = rows.mapInArrow(placed, f"id {kind}, place long, curve binary, data binary").repartitionByRange("curve", "place")
    blocks = curve.sortWithinPartitions("curve").mapInArrow(blocked, f"ids array<{kind}>, low binary, high binary, total binary, data binary")
    blocks.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to a point of the box, ascending.

    The one whose farthest possible distance is smallest rules out each other that is farther than it from every
    point of the box. The difference of two squared distances is linear, so its largest value is at a corner."""
    farthest = np.square(np.maximum(np.abs(low - centroids), np.abs(high - centroids)).astype(float)).sum(1)
    best = centroids[int(farthest.argmin())]
    slope = 2 * (centroids - best)
    corner = np.where(slope > 0, high, low)
    closer = (slope * corner).sum(1) + (best * best).sum() - (centroids * centroids).sum(1)
    return np.flatnonzero(closer >= 0)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; ties go to the smaller number."""
    most = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * float(most) ** 2 < 2**53 else np.int64  # both exact
    x, c = x.astype(kind), centroids.astype(kind)
    far = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    number = far.argmin(1)
    return number, far[np.arange(len(x)), number].astype(np.int64)


def _box(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(row[name], np.int32).astype(np.int64) for name in ("low", "high"))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of the vectors nearest to them; those without any stay."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
            for row in batch.to_pylist():
                left = candidates(*_box(row), centroids)
                if len(left) == 1:
                    total[left[0]] += np.frombuffer(row["total"], np.int64)
                    count[left[0]] += row["n"]
                    continue
                x = np.frombuffer(row["data"], np.int32).reshape(-1, width)
                number = left[nearest(x, centroids[left])[0]]
                count += np.bincount(number, minlength=k)
                for one in np.unique(number):
                    total[one] += x[number == one].sum(0, dtype=np.int64)
            columns = [np.repeat(np.arange(k), width), np.tile(np.arange(width), k), np.repeat(count, width), total.ravel()]
            yield pa.record_batch([pa.array(c) for c in columns], ["cluster", "axis", "n", "total"])

    rows = blocks.select("low", "high", "total", "data", F.size("ids").alias("n"))
    sums = rows.mapInArrow(summed, "cluster long, axis long, n long, total long")
    moved = centroids.copy()
    whole = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "total")]
    for r in sums.groupBy("cluster", "axis").agg(*whole).where("n > 0").collect():
        moved[r["cluster"], r["axis"]] = int(r["total"]) // int(r["n"])
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) of every vector that takes part, and the centroids.

    The first centroids are the vectors with the smallest hashes of ``seed`` and their ids."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(vector) == width) & fine)
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest, "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    centroids = _integers(first, width)
    if not len(centroids):
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long"), centroids
    blocks = _stored_blocks(rows, width, f"{new_work_dir(spark, 'vector-blocks')}/blocks")
    for _ in range(rounds):
        before, centroids = centroids, _moved(blocks, centroids)
        if np.array_equal(before, centroids):
            break

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch["ids"], batch.drop_columns(["ids"]).to_pylist()):
                left = candidates(*_box(row), centroids)
                number, distance = nearest(np.frombuffer(row["data"], np.int32).reshape(-1, width), centroids[left])
                yield pa.record_batch([ids.values, pa.array(left[number].astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = blocks.select("ids", "low", "high", "data").mapInArrow(assigned, f"id {kind}, cluster int, distance long")
    return found.withColumnRenamed("id", key), centroids


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's components, written as decimal integers with commas between them."""
    return [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
