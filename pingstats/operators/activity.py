"""Activity reports: devices and pings per day, per device and per device-day.

Days are UTC dates by default; the core reports (daily counts and per-device
events) also take a ``tz`` naming the zone whose calendar days to use.

Two day rules exist and both are kept on purpose. The *up day* (storage day) rounds
the timestamp up to a whole second; the *cut day* (reporting day of the per-device
event counts) truncates it. A ping at 23:59:59.500 therefore has the next up day but
this cut day.

Every grouped count runs as a hash aggregate with partial (map-side) aggregation.
Distinct counts are planned by Spark as two aggregations, first on (group, value)
and then on the group, so a device or day holding a large share of the rows is
combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingstats.functions.time import (
    UTC,
    cut_day,
    millis_to_timestamp,
    seconds_to_date,
    up_day,
    up_seconds,
    valid_millis,
)
from pingstats.functions.values import country_code
from pingstats.operators.normalize import with_identity_key
from pingstats.operators.ordered import running_total
from pingstats.schema import IDENTITY_KEY, PING_COLUMNS


def device_lookup(df: DataFrame, device_id: str | None) -> DataFrame:
    """Every ping of one device, compared exactly; a null id matches nothing.

    The equality filter is pushed into the Parquet scan.
    """
    pings = df.select(*PING_COLUMNS)
    if device_id is None:
        return pings.where(F.lit(False))
    return pings.where(F.col("device_id") == F.lit(device_id))


def daily_distinct_pings(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Per up day (null day included), distinct (device, exact latitude, exact longitude, second).

    Tuples holding a null are not counted, so the null day gives 0. The second is
    compared as an epoch number, which maps one-to-one to its datetime text.
    """
    secs = up_seconds("timestamp", tz)
    return df.groupBy(up_day("timestamp", tz).alias("day")).agg(
        F.count_distinct(F.col("device_id"), F.col("latitude"), F.col("longitude"), secs).alias(
            "num_deviceid_perday"
        )
    )


def daily_active_devices(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Per up day (null day included), distinct non-null device ids, compared exactly."""
    return df.groupBy(up_day("timestamp", tz).alias("day")).agg(
        F.count_distinct("device_id").alias("num_deviceid_perday")
    )


def hourly_active_devices(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Per up day and hour of the day (0-23), distinct non-null device ids.

    Rows without a valid time form one group with a null day and hour.
    """
    secs = up_seconds("timestamp", tz)
    hour = F.floor(F.pmod(secs, F.lit(86_400)) / 3600).cast("int")
    return df.groupBy(seconds_to_date(secs).alias("day"), hour.alias("hour")).agg(
        F.count_distinct("device_id").alias("active_devices")
    )


def daily_active_devices_by_country(df: DataFrame) -> DataFrame:
    """Per up day and cleaned country code, distinct non-null device ids."""
    return df.groupBy(
        up_day("timestamp").alias("day"), country_code(F.col("country")).alias("country")
    ).agg(F.count_distinct("device_id").alias("active_devices"))


def _first_times(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Per identity, the kept (earliest non-null) timestamp; null when all are null."""
    return with_identity_key(df, tz).groupBy(*IDENTITY_KEY).agg(F.min("timestamp").alias("timestamp"))


def _newest_day_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("day").desc_nulls_last(), F.col("device_id").asc_nulls_last())


def device_daily_events(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Deduplicated pings per (device, cut day), newest day first.

    Deduplication keeps each identity's earliest row; only that row's timestamp
    matters here, so it is a ``min`` per identity (hash aggregate) rather than a
    whole-row choice. Null device ids and null days each form groups.
    """
    kept = _first_times(df, tz)
    counts = kept.groupBy("device_id", cut_day("timestamp", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("count_event")
    )
    return _newest_day_first(counts.select("device_id", "count_event", "day"))


def device_daily_events_raw(df: DataFrame, tz: str = UTC) -> DataFrame:
    """All pings per (device, cut day), repeats included, newest day first."""
    counts = df.groupBy("device_id", cut_day("timestamp", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("count_event")
    )
    return _newest_day_first(counts.select("device_id", "count_event", "day"))


def _known_device_days(df: DataFrame) -> DataFrame:
    """Deduplicated device-day counts with both device and day known (unsorted)."""
    kept = _first_times(df)
    return (
        kept.withColumn("day", cut_day("timestamp"))
        .where(F.col("device_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("count_event"))
    )


def busiest_device_days(df: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` busiest device-days by deduplicated ping count.

    Ranked by count descending, then day descending, then device ascending. The
    top-k runs as a per-partition take-ordered followed by a merge of ``limit`` rows
    per partition; the rank is numbered over those few rows only.
    """
    ordering = [F.col("count_event").desc(), F.col("day").desc(), F.col("device_id").asc()]
    top = _known_device_days(df).orderBy(*ordering).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("rank"),
        "device_id",
        "day",
        "count_event",
    )


def device_events_per_day_stats(df: DataFrame) -> DataFrame:
    """Per cut day: devices, their deduplicated events, the largest and the median per-device count."""
    return _known_device_days(df).groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("count_event").cast("bigint").alias("events"),
        F.max("count_event").cast("bigint").alias("max_events"),
        F.median("count_event").cast("double").alias("median_events"),
    )


def top_devices(df: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` devices with the most rows; ties by device id ascending."""
    counts = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("pings"))
    )
    ordering = [F.col("pings").desc(), F.col("device_id").asc()]
    top = counts.orderBy(*ordering).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), "device_id", "pings")


def device_activity_summary(df: DataFrame) -> DataFrame:
    """Per device: rows, distinct up days, and first and last valid instants (to the millisecond)."""
    millis = valid_millis("timestamp")
    return (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_distinct(up_day("timestamp")).alias("active_days"),
            F.min(millis).alias("first_ms"),
            F.max(millis).alias("last_ms"),
        )
        .select(
            "device_id",
            "pings",
            "active_days",
            millis_to_timestamp(F.col("first_ms")).alias("first_seen"),
            millis_to_timestamp(F.col("last_ms")).alias("last_seen"),
        )
    )


def _active_device_days(df: DataFrame) -> DataFrame:
    """Distinct (device, up day) pairs with both known."""
    return (
        df.select("device_id", up_day("timestamp").alias("day"))
        .where(F.col("device_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )


def next_day_return(df: DataFrame) -> DataFrame:
    """Per up day, active devices and the share of them active again the following day.

    Works on distinct (device, day) pairs, so each device's window partition holds
    at most one row per calendar day however many pings it sends.
    """
    pairs = _active_device_days(df)
    by_device = Window.partitionBy("device_id").orderBy("day")
    flagged = pairs.withColumn(
        "returns", (F.lead("day").over(by_device) == F.date_add(F.col("day"), 1)).cast("int")
    )
    return (
        flagged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active_devices"),
            F.coalesce(F.sum("returns"), F.lit(0)).cast("bigint").alias("returning_devices"),
        )
        .withColumn("return_share", F.col("returning_devices") / F.col("active_devices"))
    )


def rolling_7day_active_devices(df: DataFrame, days: int = 7) -> DataFrame:
    """Per up day present in the input, distinct devices active in the ``days`` days ending that day.

    Each active day d of a device covers the window ends d .. d + days - 1. Per device,
    consecutive coverages are merged into islands (a gap of more than ``days`` days
    starts a new one) with a window over the device's distinct active days, which is
    bounded by the calendar, not by its pings. Every island adds one device from its
    first covered day and removes it after its last, so a running sum of those
    changes over days counts each device once per window end without expanding rows.
    Days that have rows but no known device nearby report 0.
    """
    day_devices = (
        df.select("device_id", up_day("timestamp").alias("day")).where(F.col("day").isNotNull()).distinct()
    )
    pairs = day_devices.where(F.col("device_id").isNotNull())
    present = day_devices.select("day").distinct()
    by_device = Window.partitionBy("device_id").orderBy("day")
    starts = pairs.withColumn(
        "__new", F.coalesce((F.datediff("day", F.lag("day").over(by_device)) > days).cast("int"), F.lit(1))
    ).withColumn("__island", F.sum("__new").over(by_device.rowsBetween(Window.unboundedPreceding, 0)))
    islands = starts.groupBy("device_id", "__island").agg(F.min("day").alias("__first"), F.max("day").alias("__last"))
    changes = islands.select(
        F.explode(
            F.array(
                F.struct(F.col("__first").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add(F.col("__last"), days).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("c")
    ).select("c.day", "c.delta")
    points = (
        changes.unionByName(present.withColumn("delta", F.lit(0)))
        .groupBy("day")
        .agg(F.sum("delta").cast("bigint").alias("delta"))
        .withColumn("__all", F.lit(0))
    )
    counted = running_total(
        points, ["__all"], "day", "delta", F.floor(F.unix_date(F.col("day")) / 32), "active_devices_7d"
    )
    return counted.join(present, "day", "left_semi").select(
        "day", F.col("active_devices_7d").cast("bigint").alias("active_devices_7d")
    )


def day_rule_conflicts(df: DataFrame) -> DataFrame:
    """Per cut day, rows whose up day and cut day are both known and differ."""
    up = up_day("timestamp")
    cut = cut_day("timestamp")
    return (
        df.select(up.alias("up"), cut.alias("day"))
        .where(F.col("up").isNotNull() & F.col("day").isNotNull() & (F.col("up") != F.col("day")))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


__all__ = [
    "busiest_device_days",
    "daily_active_devices",
    "daily_active_devices_by_country",
    "daily_distinct_pings",
    "day_rule_conflicts",
    "device_activity_summary",
    "device_daily_events",
    "device_daily_events_raw",
    "device_events_per_day_stats",
    "device_lookup",
    "next_day_return",
    "rolling_7day_active_devices",
    "top_devices",
]
