"""Reference SQL (DuckDB) for the day-partitioned store read back, over ``pings`` and ``ping_redelivery``."""

from pingstats.functions.sql_text import EARLIEST_ORDER, PING_COLUMN_LIST, day_of, keyed


def _earliest(table: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY device_id, round_latitude, round_longitude, up_s ORDER BY {EARLIEST_ORDER}
  ) AS rn FROM ({keyed(table)})
) WHERE rn = 1"""


PARQUET_DAILY_SINK_SQL = (
    f"SELECT {PING_COLUMN_LIST}, {day_of('up_s')} AS date_partition FROM ({keyed('pings')})"
)

STORED_DAY_RANGE_READ_SQL = (
    PARQUET_DAILY_SINK_SQL + f" WHERE {day_of('up_s')} BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'"
)

DEDUPE_DAILY_PARQUET_SQL = f"""
SELECT {PING_COLUMN_LIST}, {day_of('up_s')} AS date_partition FROM ({_earliest("pings")})
"""

REDELIVERY_APPEND_SQL = f"""
SELECT {PING_COLUMN_LIST}, {day_of('up_s')} AS date_partition FROM ({keyed('pings')})
UNION ALL
SELECT {PING_COLUMN_LIST}, {day_of('up_s')} AS date_partition FROM ({keyed('ping_redelivery')})
"""

DAILY_PARTITION_REPLACE_SQL = f"""
WITH s AS (SELECT *, {day_of('up_s')} AS date_partition FROM ({keyed('pings')})),
r AS (SELECT *, {day_of('up_s')} AS date_partition FROM ({keyed('ping_redelivery')}))
SELECT {PING_COLUMN_LIST}, date_partition FROM s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.date_partition IS NOT DISTINCT FROM s.date_partition)
UNION ALL
SELECT {PING_COLUMN_LIST}, date_partition FROM r
"""
