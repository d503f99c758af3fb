"""Putting documents into output shards of near-equal bytes, equal texts together.

Groups of equal texts go, largest first, to the shard with the least load so far (longest
processing time first, through a heap). The schedule is worked out on how many groups there are
of each size, so the Spark driver handles one entry per distinct size, never one per group;
within a size, groups are told apart by their order of text hash. A group that holds more than
a shard's fair share makes its shard larger than the others.

A text's size is its UTF-8 bytes plus 1. Null and empty texts have size 1 and form one group
each. Rows that repeat a key get slots of their own. Places are worked out on keys, sizes and
hashes; the documents themselves are shuffled once, to be given their places.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingstats.llm.matching import hand_out

SHARDS = 16
#: Rows of one shard, or groups of one size, that one task numbers.
RUN_ROWS = 20_000


def schedule(groups: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """For each group size, from how many groups there are of it: (shard, number of groups) in turn."""
    heap = [(0, k) for k in range(shards)]
    out: dict[int, list[tuple[int, int]]] = {}
    for size in sorted(groups, reverse=True):
        left, given = groups[size], dict.fromkeys(range(shards), 0)
        if left > 4 * shards:
            # Groups of one size raise the lowest shards level by level: skip to the last levels.
            level = _level(heap, size, left - 2 * shards)
            for n, (load, k) in enumerate(heap):
                given[k] = max(0, (level - load) // size)
                heap[n] = (load + given[k] * size, k)
            left -= sum(given.values())
            heapq.heapify(heap)
        for _ in range(left):
            load, k = heap[0]
            heapq.heapreplace(heap, (load + size, k))
            given[k] += 1
        out[size] = [(k, n) for k, n in given.items() if n]
    return out


def _level(heap: list[tuple[int, int]], size: int, groups: int) -> int:
    """The highest load to which ``groups`` groups of ``size`` can fill every lower shard."""
    lo, hi = 0, max(load for load, _ in heap) + size * groups
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if sum(max(0, (mid - load) // size) for load, _ in heap) <= groups:
            lo = mid
        else:
            hi = mid - 1
    return lo


def numbered(rows: DataFrame, groups: list[str], order: list[str], runs: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... within each group, without gaps. Rows are first dealt to ``runs`` runs by the
    hash of ``order``, whose counts give each run its first number, so no task numbers a whole group."""
    dealt = rows.withColumn("__run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    counts = dealt.groupBy(*groups, "__run").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*groups, "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(*groups, "__run").orderBy(*order))
    joined = dealt.withColumn("__at", within).join(counts, [*groups, "__run"])
    return joined.withColumn(name, F.col("__before") + F.col("__at") - 1).drop("__run", "__at", "__before")


def shard_documents(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns, and ``shard`` and ``slot``: each one's shard, and its place there from 0.

    Columns of these two names that the documents already have are replaced."""
    docs = docs.drop("shard", "slot")
    text = F.col("text")
    group = F.coalesce(F.md5(text), F.lit(""))
    rows = docs.select(
        key,
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        group.alias("group"),
    ).checkpoint()  # what follows needs no texts
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    sizes = {r["bytes"]: r["n"] for r in groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan, at = [], 0
    for size, parts in schedule(sizes, shards).items():
        at = 0
        for shard, n in parts:
            plan.append((size, at, at + n, shard))
            at += n
    runs = 1 + sum(sizes.values()) // (RUN_ROWS * max(1, len(sizes)))
    ranked = numbered(groups, ["bytes"], ["group"], runs, "rank")
    ranges = docs.sparkSession.createDataFrame(plan, "bytes long, lo long, hi long, shard int")
    placed = ranked.join(ranges, "bytes").where("rank >= lo and rank < hi").select("group", "shard")
    dealt = numbered(rows.join(placed, "group"), ["shard"], [key, "group"], 1 + sum(sizes.values()) // RUN_ROWS, "slot")
    found = dealt.select(F.col(key).alias("__key"), F.col("group").alias("__group"), "shard", "slot")
    return hand_out(docs, found, [(F.col(key), "__key"), (group, "__group")], ["shard", "slot"])
