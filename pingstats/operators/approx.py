"""Bounded-error estimates for very large feeds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) at 1% relative
standard deviation. Its sketch per group is a fixed-size register array that merges
map-side, so a day or supplier with a third of all rows costs the same memory as
any other, and no (group, device) pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.functions.time import up_day, up_seconds
from pingstats.operators.accuracy import approx_accuracy_quantiles

# Relative standard deviation of the distinct-count sketches.
RSD = 0.01


def approx_daily_active_devices(df: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per up day (null day included), estimated distinct non-null device ids."""
    return df.groupBy(up_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices")
    )


def approx_daily_distinct_pings(df: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per up day, estimated distinct (device, exact position, second) tuples without nulls."""
    secs = up_seconds("timestamp")
    parts = [F.col("device_id"), F.col("latitude"), F.col("longitude"), secs]
    complete = parts[0].isNotNull()
    for p in parts[1:]:
        complete = complete & p.isNotNull()
    tuple_value = F.when(complete, F.struct(*parts))
    return df.groupBy(up_day("timestamp").alias("day")).agg(
        F.approx_count_distinct(tuple_value, rsd).alias("approx_pings")
    )


def approx_source_active_devices(df: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per supplier (null one group), estimated distinct non-null device ids over the whole feed."""
    return df.groupBy("source_id").agg(F.approx_count_distinct("device_id", rsd).alias("approx_devices"))


def approx_top_devices(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices sending at least ``min_share`` of all rows, with their row counts.

    Counts come from a distributed hash aggregate (combined map-side), so they are
    exact, which satisfies any error bound; the threshold is compared against the
    total row count through a scalar subquery.
    """
    counts = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("approx_pings"))
    )
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_pings") >= total * F.lit(min_share))


__all__ = [
    "approx_accuracy_quantiles",
    "approx_daily_active_devices",
    "approx_daily_distinct_pings",
    "approx_source_active_devices",
    "approx_top_devices",
]
