"""Epoch-millisecond time expressions, independent of the session time zone.

Days and texts are UTC unless a ``tz`` is given, in which case they follow that
zone's wall clock. Instants outside years 1 to 9999 (for example a
microsecond value delivered by mistake) give null, while the row is kept.
Everything here is plain column arithmetic, so it stays inside whole-stage code
generation and never consults ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last millisecond of years 1 to 9999, UTC.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999
# First and last whole second of the same span.
MIN_SECONDS = -62_135_596_800
MAX_SECONDS = 253_402_300_799

SECONDS_PER_DAY = 86_400

UTC = "UTC"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(seconds: Column) -> Column:
    return F.when(seconds.between(MIN_SECONDS, MAX_SECONDS), seconds)


def wall_seconds(utc_seconds: Column, tz: str = UTC) -> Column:
    """Seconds since 1970-01-01 00:00:00 on the wall clock of ``tz`` at an epoch second.

    For UTC this is the epoch second itself. Otherwise the instant is shifted with
    ``convert_timezone`` on a zone-less timestamp and read back from its calendar
    fields, which never consult the session time zone. Around a backward clock change
    two instants an hour apart share one wall-clock second. Null outside years 1-9999
    of that wall clock.
    """
    if tz == UTC:
        return utc_seconds
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local = F.convert_timezone(F.lit(UTC), F.lit(tz), epoch + F.make_dt_interval(secs=utc_seconds))
    seconds = (
        F.unix_date(F.to_date(local)).cast("long") * SECONDS_PER_DAY
        + F.hour(local) * 3600
        + F.minute(local) * 60
        + F.second(local)
    )
    return _in_range(seconds)


def up_seconds(ts: Column | str = "timestamp", tz: str = UTC) -> Column:
    """Wall-clock second (in ``tz``) of the instant rounded up to a whole second; null outside years 1-9999."""
    return wall_seconds(_in_range(F.ceil(_col(ts) / F.lit(1000))), tz)


def cut_seconds(ts: Column | str = "timestamp", tz: str = UTC) -> Column:
    """Wall-clock second (in ``tz``) of the instant truncated toward zero; null outside years 1-9999."""
    millis = _col(ts)
    truncated = F.when(millis >= 0, F.floor(millis / F.lit(1000))).otherwise(F.ceil(millis / F.lit(1000)))
    # The last second before year 1 would truncate into it, so the instant itself is tested too.
    return wall_seconds(_in_range(F.when(millis >= MIN_MILLIS, truncated)), tz)


def valid_millis(ts: Column | str = "timestamp") -> Column:
    """The raw millisecond value when it lies within years 1-9999, else null."""
    millis = _col(ts)
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), millis)


def is_invalid_time(ts: Column | str = "timestamp") -> Column:
    """True for a non-null timestamp that cannot be an instant in years 1-9999."""
    millis = _col(ts)
    return millis.isNotNull() & ~millis.between(MIN_MILLIS, MAX_MILLIS)


def seconds_to_date(seconds: Column) -> Column:
    """Calendar date of a wall-clock second (an epoch second for UTC)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def seconds_to_text(seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock second (an epoch second for UTC).

    Built from the date and the hour, minute and second fields with ``concat`` and
    ``lpad``, which is cheaper per row than a format string.
    """
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.when(
        seconds.isNotNull(),
        F.concat(
            seconds_to_date(seconds).cast("string"),
            F.lit(" "),
            _two_digits(F.floor(second_of_day / 3600)),
            F.lit(":"),
            _two_digits(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
            F.lit(":"),
            _two_digits(F.pmod(second_of_day, F.lit(60))),
        ),
    )


def millis_to_timestamp(millis: Column) -> Column:
    """Instant of an epoch millisecond as a TIMESTAMP."""
    return F.timestamp_millis(millis)


def up_day(ts: Column | str = "timestamp", tz: str = UTC) -> Column:
    """Date in ``tz`` of the timestamp rounded up to a whole second (the storage day)."""
    return seconds_to_date(up_seconds(ts, tz))


def cut_day(ts: Column | str = "timestamp", tz: str = UTC) -> Column:
    """Date in ``tz`` of the timestamp truncated toward zero to a whole second (the reporting day)."""
    return seconds_to_date(cut_seconds(ts, tz))
