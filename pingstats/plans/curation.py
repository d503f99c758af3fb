"""Turning raw pings into tables for others: a clean store for analysis, and an export without identities."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingstats.functions.time import SECONDS_PER_DAY, seconds_to_date, up_seconds
from pingstats.functions.values import trim_space
from pingstats.operators.duplicates import dedupe_pings
from pingstats.schema import PING_COLUMNS
from pingstats.sources.daily_store import write_daily

#: Rules that a usable row keeps, in the order in which they are tested.
CURATION_RULES = ("no_device", "bad_time", "bad_position")


def _upper(text: Column) -> Column:
    """The text without white space around it and with a-z as A-Z; null if nothing is left."""
    found = F.translate(trim_space(text), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(found != "", found)


def _millis(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp()) * 1000


def mended_values(start: date, end: date) -> dict[str, Column]:
    """The columns that are mended: times in milliseconds, and device ids and countries in one spelling.

    A timestamp outside the period from ``start`` up to but not including ``end`` is read as microseconds if it then
    lies inside, or else as seconds; others stay."""
    ts, lo, hi = F.col("timestamp"), _millis(start), _millis(end)
    millis = (
        F.when((ts >= lo) & (ts < hi), ts)
        .when((ts >= lo * 1000) & (ts < hi * 1000), F.expr("timestamp div 1000"))
        .when((ts >= lo // 1000) & (ts < hi // 1000), ts * 1000)
        .otherwise(ts)
    )
    return {"timestamp": millis, "device_id": _upper(F.col("device_id")), "country": _upper(F.col("country"))}


def _fault(start: date, end: date) -> Column:
    """The first rule that a mended row breaks, or null."""
    ts, lat, lon = F.col("timestamp"), F.col("latitude"), F.col("longitude")
    timely = F.coalesce((ts >= _millis(start)) & (ts < _millis(end)), F.lit(False))
    located = F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0) & (lon == 0)), F.lit(False))
    no_device, bad_time, bad_position = CURATION_RULES
    return F.when(F.col("device_id").isNull(), no_device).when(~timely, bad_time).when(~located, bad_position)


def curate_pings(df: DataFrame, store: str, quarantine: str, start: date = date(2020, 1, 1), end: date = date(2030, 1, 1)) -> None:
    """Replace the store by the mended, usable pings, one per identity, by day.

    Unusable rows go to ``quarantine`` as they came, with the rule they break. Run on its own result, the job
    changes nothing."""
    rows = df.select(*PING_COLUMNS)
    # The columns as they came are carried along, so that quarantined rows can have them back.
    values = mended_values(start, end)
    raw = {name: f"raw_{name}" for name in values}
    mended = rows.withColumns({kept: F.col(name) for name, kept in raw.items()}).withColumns(values).withColumn("reason", _fault(start, end))
    write_daily(dedupe_pings(mended.where("reason is null")), store)
    held = mended.where("reason is not null").select(*(F.col(raw.get(c, c)).alias(c) for c in PING_COLUMNS), "reason")
    held.write.mode("overwrite").parquet(quarantine)


def hmac_sha256(key: bytes, text: Column) -> Column:
    """The keyed hash of a text's UTF-8 bytes, as lower-case hex.

    Only the key's two paddings, not the key itself, become part of the plan."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in block)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymized_pings(df: DataFrame, key: bytes, opted_out: tuple[str, ...] = ("00000000-0000-0000-0000-000000000000",)) -> DataFrame:
    """Pings for others: day, hour, a token for the device, and its position within about a kilometre.

    A device has one token a day, however its id is spelled, and another one the next day. Rows without a device or
    a valid time, and those of opted-out devices, are left out. Repeated rows stay."""
    seconds = up_seconds("timestamp")
    rows = df.select(_upper(F.col("device_id")).alias("id"), seconds.alias("seconds"), "latitude", "longitude", "country", "device_os")
    rows = rows.where(F.col("seconds").isNotNull() & F.col("id").isNotNull() & ~F.col("id").isin(*opted_out))
    day = seconds_to_date(F.col("seconds"))
    return rows.select(
        day.alias("day"),
        F.floor(F.pmod("seconds", F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour"),
        hmac_sha256(key, F.concat(day.cast("string"), F.lit("|"), "id")).alias("device_token"),
        F.round("latitude", 2).alias("area_latitude"),
        F.round("longitude", 2).alias("area_longitude"),
        "country",
        "device_os",
    )
