"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.session import shared_dir

#: A task joins so many edges at a time by itself.
TASK_EDGES = 1_000_000


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and the node itself, on its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").withColumn("least", F.least("a", "least"))
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, smallest): every node of the edges (a, b) and the smallest one it is linked with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root = up
    return nodes, nodes[root]


def _joined_in_tasks(edges: DataFrame) -> DataFrame:
    """Fewer edges (a, b) with the same components: those that a task has at a time become stars."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stars() -> pa.RecordBatch:
            node, least = smallest_linked(*(np.concatenate([x[i].to_numpy() for x in held]) for i in (0, 1)))
            return pa.record_batch([node[node != least], least[node != least]], ["a", "b"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= TASK_EDGES:
                yield stars()
                held, size = [], 0
        if size:
            yield stars()

    return edges.select("a", "b").mapInArrow(joined, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b), whole numbers: the component's smallest node.

    Tasks join the edges that they hold. If what is left fits one of them, that is all; else large-star and
    small-star steps alternate until the edges stop changing. Minima are taken map-side, so a hub costs one row
    a task. Each round is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = _joined_in_tasks(edges.where("a <> b"))
    before = None
    while True:
        edges = edges.checkpoint()
        seen = edges.agg(F.count("a").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if seen == before or not seen["n"]:
            break
        if seen["n"] < TASK_EDGES:
            edges = _joined_in_tasks(edges.coalesce(1)).checkpoint()
            break
        before = seen
        edges = _stars(_stars(edges, larger=True), larger=False)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
