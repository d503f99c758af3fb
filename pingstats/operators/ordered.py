"""Running totals over a sorted column, computed in parallel within each group.

A plain running-sum window partitioned by a group puts each group in one task. Here
each group is first cut into buckets of a coarse, order-preserving key of the sort
column; bucket totals (one row per bucket) give each bucket its starting offset, and
the running sum inside each (group, bucket) partition adds that offset. Buckets, not
groups, are then the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def double_bucket(value: Column) -> Column:
    """Coarse order-preserving key of a double: its floor, with NaN after every number."""
    return F.when(F.isnan(value), F.lit(2**63 - 1)).otherwise(F.floor(value))


def running_total(
    df: DataFrame, groups: list[str], order: str, amount: str, bucket: Column, name: str = "running"
) -> DataFrame:
    """Add ``name``: per group, the sum of ``amount`` over rows with ``order`` up to this row's.

    ``bucket`` must not decrease as ``order`` increases. Rows are assumed distinct in
    (groups, order), as after an aggregation by value, and group values non-null.
    """
    # A non-null key (nulls first, as the window orders them) keeps Spark from inferring
    # a null filter on one branch only, so both uses of ``df`` share one exchange.
    keyed = df.withColumn("__bucket", F.coalesce(bucket, F.lit(-(2**63))))
    totals = keyed.groupBy(*groups, "__bucket").agg(F.sum(amount).alias("__bucket_total"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bucket_total").over(before), F.lit(0))).drop(
        "__bucket_total"
    )
    within = Window.partitionBy(*groups, "__bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = keyed.join(offsets, [*groups, "__bucket"])
    return joined.withColumn(name, F.col("__offset") + F.sum(amount).over(within)).drop("__bucket", "__offset")
