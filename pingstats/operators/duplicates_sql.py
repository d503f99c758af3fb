"""Reference SQL (DuckDB) for normalization and the duplicate reports, over ``pings``."""

from pingstats.functions.sql_text import EARLIEST_ORDER, PING_COLUMN_LIST, keyed, text_of

_K = keyed("pings")

NORMALIZE_PINGS_SQL = f"""
WITH k AS ({_K})
SELECT {PING_COLUMN_LIST}, {text_of('up_s')} AS datetime, round_latitude, round_longitude FROM k
"""

DUPLICATE_GROUPS_SQL = f"""
WITH k AS ({_K})
SELECT device_id, round_latitude, round_longitude, {text_of('up_s')} AS datetime, count(*) AS count
FROM k GROUP BY device_id, round_latitude, round_longitude, up_s HAVING count(*) > 1
"""

DUPLICATE_TOTAL_SQL = f"""
WITH k AS ({_K}),
g AS (SELECT count(*) AS c FROM k GROUP BY device_id, round_latitude, round_longitude, up_s HAVING count(*) > 1)
SELECT CAST(sum(c) AS BIGINT) AS total_duplicate_records FROM g
"""

DEDUPE_PINGS_SQL = f"""
WITH k AS ({_K}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY device_id, round_latitude, round_longitude, up_s ORDER BY {EARLIEST_ORDER}
  ) AS rn FROM k
)
SELECT {PING_COLUMN_LIST}, {text_of('up_s')} AS datetime, round_latitude, round_longitude FROM r WHERE rn = 1
"""

MIDNIGHT_DUPLICATE_GROUPS_SQL = f"""
WITH k AS ({_K})
SELECT device_id, round_latitude, round_longitude, {text_of('up_s')} AS datetime,
       count(DISTINCT floor(cut_s / 86400)) AS days, count(*) AS rows
FROM k GROUP BY device_id, round_latitude, round_longitude, up_s
HAVING count(DISTINCT floor(cut_s / 86400)) >= 2
"""
