"""Normalization: the time rounded up to the second as text and coordinates on a 0.0001-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingstats.functions.time import UTC, seconds_to_text, up_seconds
from pingstats.functions.values import round4
from pingstats.schema import IDENTITY_KEY, PING_COLUMNS


def with_identity_key(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Add the grouping form of the identity: rounded coordinates and the rounded-up second.

    The second is counted on the wall clock of ``tz`` (UTC by default), so it maps
    one-to-one to the identity's datetime text.

    NaN coordinates are written as the one canonical NaN so that byte-keyed state
    (streaming deduplication) treats every NaN as the same value.
    """
    def canonical(c):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(round4(c))

    return df.withColumns(
        {
            "round_latitude": canonical(F.col("latitude")),
            "round_longitude": canonical(F.col("longitude")),
            "up_seconds": up_seconds("timestamp", tz),
        }
    )


def finish_identity(df: DataFrame) -> DataFrame:
    """Replace the grouping second with the identity's datetime text."""
    return df.withColumn("datetime", seconds_to_text(F.col("up_seconds"))).drop("up_seconds")


def normalize_pings(df: DataFrame, tz: str = UTC) -> DataFrame:
    """The 16 ping columns plus datetime, round_latitude and round_longitude.

    datetime is the instant rounded up to a whole second as 'yyyy-MM-dd HH:mm:ss' on the
    wall clock of ``tz``, UTC by default (null for a null timestamp or one outside years
    1-9999); coordinates are rounded to 4 decimals, half away from zero. One row per
    input row.
    """
    keyed = with_identity_key(df.select(*PING_COLUMNS), tz)
    return finish_identity(keyed).select(*PING_COLUMNS, "datetime", "round_latitude", "round_longitude")


def identity_columns() -> list[str]:
    """Grouping columns of a ping's identity (see :func:`with_identity_key`)."""
    return list(IDENTITY_KEY)
