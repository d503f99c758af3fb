"""DuckDB text of the time and rounding rules, used to state reports as independent SQL.

The reference queries built from these fragments restate what each report returns
in plain SQL over tables registered under their own names; tests run them in DuckDB
and compare with the Spark results.
"""

from __future__ import annotations

# Epoch second of the timestamp rounded up / truncated toward zero, null outside years 1-9999.
UP_SECONDS = (
    'CASE WHEN ceil("timestamp" / 1000) BETWEEN -62135596800 AND 253402300799 '
    'THEN CAST(ceil("timestamp" / 1000) AS BIGINT) END'
)
CUT_SECONDS = (
    'CASE WHEN "timestamp" >= -62135596800000 AND trunc("timestamp" / 1000) BETWEEN -62135596800 AND 253402300799 '
    'THEN CAST(trunc("timestamp" / 1000) AS BIGINT) END'
)
# The raw millisecond value when it lies within years 1-9999.
VALID_MILLIS = 'CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999 THEN "timestamp" END'


def day_of(seconds: str) -> str:
    """UTC date of an epoch-second expression."""
    return f"(DATE '1970-01-01' + CAST(floor({seconds} / 86400) AS INTEGER))"


def text_of(seconds: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' UTC text of an epoch-second expression."""
    return f"strftime(make_timestamp(CAST({seconds} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def round4(column: str) -> str:
    """Round to 4 decimals, half away from zero, on the decimal value of the double."""
    return f"CASE WHEN isnan({column}) THEN {column} ELSE CAST(round(CAST({column} AS DECIMAL(18,8)), 4) AS DOUBLE) END"


def keyed(table: str) -> str:
    """SELECT over ``table`` adding up_s, cut_s, round_latitude and round_longitude."""
    return (
        f"SELECT *, {UP_SECONDS} AS up_s, {CUT_SECONDS} AS cut_s, "
        f"{round4('latitude')} AS round_latitude, {round4('longitude')} AS round_longitude FROM {table}"
    )


PING_COLUMN_LIST = (
    "device_id, id_type, latitude, longitude, horizontal_accuracy, \"timestamp\", ip_address, device_os, "
    "os_version, user_agent, country, source_id, publisher_id, app_id, location_context, geohash"
)

# Band membership of horizontal_accuracy against a band row b(ha_range, low_bound, high_bound).
IN_BAND = (
    "CASE WHEN b.high_bound IS NULL THEN v.horizontal_accuracy > b.low_bound "
    "ELSE v.horizontal_accuracy >= b.low_bound AND v.horizontal_accuracy <= b.high_bound END"
)

# The row a deduplication keeps first: earliest timestamp, then the other columns, nulls last.
EARLIEST_ORDER = (
    '"timestamp" ASC NULLS LAST, device_id ASC NULLS LAST, id_type ASC NULLS LAST, latitude ASC NULLS LAST, '
    "longitude ASC NULLS LAST, horizontal_accuracy ASC NULLS LAST, ip_address ASC NULLS LAST, "
    "device_os ASC NULLS LAST, os_version ASC NULLS LAST, user_agent ASC NULLS LAST, country ASC NULLS LAST, "
    "source_id ASC NULLS LAST, publisher_id ASC NULLS LAST, app_id ASC NULLS LAST, "
    "location_context ASC NULLS LAST, geohash ASC NULLS LAST"
)
