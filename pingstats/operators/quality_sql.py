"""Reference SQL (DuckDB) for the quality reports, over ``pings``."""

from pingstats.functions.sql_text import PING_COLUMN_LIST, day_of, keyed

_K = keyed("pings")
_INVALID = '"timestamp" IS NOT NULL AND "timestamp" NOT BETWEEN -62135596800000 AND 253402300799999'

INVALID_TIME_BY_SOURCE_SQL = f"""
SELECT source_id, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE {_INVALID}) AS invalid_timestamp
FROM pings GROUP BY source_id
"""

DUPLICATE_RATE_BY_SOURCE_SQL = f"""
WITH k AS ({_K}),
i AS (SELECT source_id, count(*) AS n FROM k GROUP BY source_id, device_id, round_latitude, round_longitude, up_s)
SELECT source_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_identities,
       CAST(sum(n) AS BIGINT) - count(*) AS duplicate_rows,
       (CAST(sum(n) AS BIGINT) - count(*)) / CAST(sum(n) AS DOUBLE) AS duplicate_share
FROM i GROUP BY source_id
"""

CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH k AS ({_K}),
h AS (
  SELECT DISTINCT device_id, round_latitude, round_longitude, up_s, source_id FROM k WHERE source_id IS NOT NULL
)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared_identities
FROM h a JOIN h b
  ON a.device_id IS NOT DISTINCT FROM b.device_id AND a.round_latitude IS NOT DISTINCT FROM b.round_latitude
 AND a.round_longitude IS NOT DISTINCT FROM b.round_longitude AND a.up_s IS NOT DISTINCT FROM b.up_s
 AND a.source_id < b.source_id
GROUP BY 1, 2
"""

PING_QUARANTINE_SQL = f"""
SELECT {PING_COLUMN_LIST},
  CASE
    WHEN device_id IS NULL OR trim(device_id) = '' THEN 'no_device'
    WHEN "timestamp" IS NULL OR {_INVALID} THEN 'bad_time'
    WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
      OR NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180 THEN 'bad_position'
  END AS reason
FROM pings
"""

POSITION_QUALITY_BY_SOURCE_SQL = """
WITH c AS (
  SELECT source_id,
    CASE
      WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
      WHEN latitude = 0 AND longitude = 0 THEN 'island'
      WHEN NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180 THEN 'outside'
      ELSE 'valid'
    END AS k
  FROM pings
)
SELECT source_id, count(*) AS rows,
       count(*) FILTER (WHERE k = 'missing') AS missing_position,
       count(*) FILTER (WHERE k = 'island') AS null_island,
       count(*) FILTER (WHERE k = 'outside') AS out_of_range,
       count(*) FILTER (WHERE k = 'valid') AS valid_position
FROM c GROUP BY source_id
"""

SOURCE_DAILY_VOLUME_SQL = f"""
WITH k AS ({_K}),
i AS (
  SELECT source_id, device_id, {day_of('up_s')} AS day, count(*) AS n
  FROM k GROUP BY source_id, device_id, round_latitude, round_longitude, up_s
)
SELECT source_id, day, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT device_id) AS devices,
       count(*) AS distinct_identities, CAST(sum(n) AS BIGINT) - count(*) AS duplicate_rows
FROM i GROUP BY source_id, day
"""

SOURCE_DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH k AS ({_K}),
d AS (
  SELECT source_id, {day_of('up_s')} AS day, count(*) AS rows FROM k
  WHERE source_id IS NOT NULL AND up_s IS NOT NULL GROUP BY 1, 2
),
e AS (
  SELECT source_id, day, CAST(sum(rows) AS BIGINT) AS rows FROM (
    SELECT source_id, day, rows FROM d UNION ALL
    SELECT source_id, day + CAST(i AS INTEGER), 0 FROM d, range(1, 8) AS later(i)
  ) WHERE day IN (SELECT day FROM d) GROUP BY 1, 2
),
m AS (
  SELECT *, CAST(median(nullif(rows, 0)) OVER (
    PARTITION BY source_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  ) AS DOUBLE) AS trailing_median FROM e
)
SELECT source_id, day, rows, trailing_median,
       rows > trailing_median * 3.0 OR rows * 3.0 < trailing_median AS anomaly
FROM m
"""
