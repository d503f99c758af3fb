"""Reference SQL (DuckDB) for redelivery merges and stores, over ``pings`` and ``ping_redelivery``."""

from pingstats.functions.sql_text import EARLIEST_ORDER, PING_COLUMN_LIST, day_of, keyed, text_of

_SAME_ID = (
    "{a}.device_id IS NOT DISTINCT FROM {b}.device_id AND {a}.round_latitude IS NOT DISTINCT FROM {b}.round_latitude "
    "AND {a}.round_longitude IS NOT DISTINCT FROM {b}.round_longitude AND {a}.up_s IS NOT DISTINCT FROM {b}.up_s"
)


def _earliest(table: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY device_id, round_latitude, round_longitude, up_s ORDER BY {EARLIEST_ORDER}
  ) AS rn FROM ({keyed(table)})
) WHERE rn = 1"""


IDENTITY_UPSERT_SQL = f"""
WITH s AS ({_earliest("pings")}), r AS ({_earliest("ping_redelivery")}),
m AS (
  SELECT * FROM r
  UNION ALL
  SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE {_SAME_ID.format(a="r", b="s")})
)
SELECT {PING_COLUMN_LIST}, {text_of('up_s')} AS datetime, round_latitude, round_longitude FROM m
"""

IDENTITY_INSERT_NEW_SQL = f"""
WITH s AS ({keyed("pings")}), r AS ({_earliest("ping_redelivery")})
SELECT {PING_COLUMN_LIST}, {text_of('up_s')} AS datetime, round_latitude, round_longitude FROM r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_SAME_ID.format(a="r", b="s")})
"""

_ALL_EQUAL = " AND ".join(
    f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in PING_COLUMN_LIST.replace('"', "").split(", ")
).replace("r.timestamp", 'r."timestamp"').replace("p.timestamp", 'p."timestamp"')

REDELIVERY_OVERLAP_SQL = f"""
WITH p AS ({keyed("pings")}), r AS ({keyed("ping_redelivery")}),
c AS (
  SELECT {day_of('r.up_s')} AS day,
    CASE WHEN EXISTS (SELECT 1 FROM p WHERE {_ALL_EQUAL}) THEN 'exact'
         WHEN EXISTS (SELECT 1 FROM p WHERE {_SAME_ID.format(a="r", b="p")}) THEN 'identity'
         ELSE 'new' END AS status
  FROM r
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE status = 'exact') AS exact_seen,
       count(*) FILTER (WHERE status = 'identity') AS identity_seen,
       count(*) FILTER (WHERE status = 'new') AS new_identity
FROM c GROUP BY day
"""
