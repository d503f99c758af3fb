"""Reference SQL (DuckDB) for the activity reports, over a table named ``pings``."""

from pingstats.functions.sql_text import VALID_MILLIS, day_of, keyed

_K = keyed("pings")

DAILY_DISTINCT_PINGS_SQL = f"""
WITH k AS ({_K})
SELECT {day_of('up_s')} AS day,
       count(DISTINCT (device_id, latitude, longitude, up_s)) FILTER (
         WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND up_s IS NOT NULL
       ) AS num_deviceid_perday
FROM k GROUP BY 1
"""

DAILY_ACTIVE_DEVICES_SQL = f"""
WITH k AS ({_K})
SELECT {day_of('up_s')} AS day, count(DISTINCT device_id) AS num_deviceid_perday FROM k GROUP BY 1
"""

DAILY_ACTIVE_DEVICES_BY_COUNTRY_SQL = f"""
WITH k AS ({_K}), c AS (
  SELECT {day_of('up_s')} AS day, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS cc, device_id FROM k
)
SELECT day, CASE WHEN cc <> '' THEN cc END AS country, count(DISTINCT device_id) AS active_devices
FROM c GROUP BY 1, 2
"""

_FIRST_TIMES = f"""
WITH k AS ({_K}),
kept AS (
  SELECT device_id, min("timestamp") AS ts
  FROM k GROUP BY device_id, round_latitude, round_longitude, up_s
),
cut AS (
  SELECT device_id,
         {day_of("CASE WHEN trunc(ts / 1000) BETWEEN -62135596800 AND 253402300799 THEN trunc(ts / 1000) END")} AS day
  FROM kept
)
"""

DEVICE_DAILY_EVENTS_SQL = (
    _FIRST_TIMES
    + """
SELECT device_id, count(*) AS count_event, day FROM cut GROUP BY device_id, day
ORDER BY day DESC NULLS LAST, device_id ASC NULLS LAST
"""
)

DEVICE_DAILY_EVENTS_RAW_SQL = f"""
WITH k AS ({_K})
SELECT device_id, count(*) AS count_event, {day_of('cut_s')} AS day FROM k GROUP BY 1, 3
ORDER BY day DESC NULLS LAST, device_id ASC NULLS LAST
"""

_KNOWN_DEVICE_DAYS = (
    _FIRST_TIMES
    + """,
dd AS (
  SELECT device_id, day, count(*) AS count_event FROM cut
  WHERE device_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
"""
)

BUSIEST_DEVICE_DAYS_SQL = (
    _KNOWN_DEVICE_DAYS
    + """
SELECT CAST(row_number() OVER (ORDER BY count_event DESC, day DESC, device_id ASC) AS INTEGER) AS rank,
       device_id, day, count_event
FROM dd ORDER BY rank LIMIT 100
"""
)

DEVICE_EVENTS_PER_DAY_STATS_SQL = (
    _KNOWN_DEVICE_DAYS
    + """
SELECT day, count(*) AS devices, CAST(sum(count_event) AS BIGINT) AS events,
       max(count_event) AS max_events, CAST(median(count_event) AS DOUBLE) AS median_events
FROM dd GROUP BY day
"""
)

TOP_DEVICES_SQL = """
WITH c AS (SELECT device_id, count(*) AS pings FROM pings WHERE device_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, device_id ASC) AS INTEGER) AS rank, device_id, pings
FROM c ORDER BY rank LIMIT 20
"""

DEVICE_ACTIVITY_SUMMARY_SQL = f"""
WITH k AS ({_K})
SELECT device_id, count(*) AS pings, count(DISTINCT {day_of('up_s')}) AS active_days,
       make_timestamp(min({VALID_MILLIS}) * 1000) AS first_seen,
       make_timestamp(max({VALID_MILLIS}) * 1000) AS last_seen
FROM k WHERE device_id IS NOT NULL GROUP BY device_id
"""

_ACTIVE_PAIRS = f"""
WITH k AS ({_K}),
pairs AS (
  SELECT DISTINCT device_id, {day_of('up_s')} AS day FROM k
  WHERE device_id IS NOT NULL AND up_s IS NOT NULL
)
"""

NEXT_DAY_RETURN_SQL = (
    _ACTIVE_PAIRS
    + """
SELECT a.day, count(*) AS active_devices, count(b.device_id) AS returning_devices,
       count(b.device_id) / count(*) AS return_share
FROM pairs a LEFT JOIN pairs b ON a.device_id = b.device_id AND b.day = a.day + 1
GROUP BY a.day
"""
)

ROLLING_7DAY_ACTIVE_DEVICES_SQL = (
    _ACTIVE_PAIRS
    + f"""
, days AS (SELECT DISTINCT {day_of('up_s')} AS day FROM k WHERE up_s IS NOT NULL)
SELECT d.day, count(DISTINCT p.device_id) AS active_devices_7d
FROM days d LEFT JOIN pairs p ON p.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
"""
)

DAY_RULE_CONFLICTS_SQL = f"""
WITH k AS ({_K}), d AS (SELECT {day_of('up_s')} AS up, {day_of('cut_s')} AS day FROM k)
SELECT day, count(*) AS rows FROM d
WHERE up IS NOT NULL AND day IS NOT NULL AND up <> day GROUP BY day
"""

DEVICE_LOOKUP_SQL = """
SELECT * FROM pings WHERE device_id = '00000000-0000-0000-0000-000000000000'
"""

HOURLY_ACTIVE_DEVICES_SQL = f"""
WITH k AS ({_K})
SELECT {day_of('up_s')} AS day, CAST(floor((up_s % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(DISTINCT device_id) AS active_devices
FROM k GROUP BY 1, 2
"""
