"""Reference SQL (DuckDB) for the accuracy reports, over ``pings`` and ``accuracy_bands``."""

from pingstats.functions.sql_text import IN_BAND, day_of, keyed

_VALUES = "v AS (SELECT horizontal_accuracy, count(*) AS n FROM pings GROUP BY 1)"
_N = "(SELECT count(*) FROM pings)"
_BANDED = f"""
WITH {_VALUES},
h AS (
  SELECT b.ha_range AS ha_range_name, v.horizontal_accuracy, v.n AS total_events_ha
  FROM v JOIN accuracy_bands b ON {IN_BAND}
)
"""

ACCURACY_BETWEEN_COUNTS_SQL = """
SELECT '26 to 50' AS ha_range, horizontal_accuracy, count(*) AS total_events_ha FROM pings
WHERE horizontal_accuracy BETWEEN 26 AND 50 AND NOT isnan(horizontal_accuracy) GROUP BY horizontal_accuracy
"""

ACCURACY_ABOVE_COUNTS_SQL = """
SELECT 'over 501' AS ha_range, horizontal_accuracy, count(*) AS total_events_ha FROM pings
WHERE horizontal_accuracy > 501 GROUP BY horizontal_accuracy
"""

ACCURACY_HISTOGRAM_SQL = _BANDED + "SELECT * FROM h"

ACCURACY_SHARE_SQL = _BANDED + f"SELECT *, CAST(total_events_ha AS DOUBLE) * 100.0 / {_N} AS percentage FROM h"

ACCURACY_DISTRIBUTION_SQL = (
    _BANDED
    + f"""
SELECT *, CAST(total_events_ha AS DOUBLE) * 100.0 / {_N} AS percentage,
       CAST(sum(total_events_ha) OVER (
         PARTITION BY ha_range_name ORDER BY horizontal_accuracy ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS DOUBLE) * 100.0 / {_N} AS cumulative
FROM h
"""
)

ACCURACY_BAND_TOTALS_SQL = f"""
WITH {_VALUES},
lab AS (
  SELECT v.n, (SELECT b.ha_range FROM accuracy_bands b WHERE {IN_BAND}) AS ha_range_name FROM v
),
names AS (SELECT ha_range AS ha_range_name FROM accuracy_bands UNION ALL SELECT NULL)
SELECT names.ha_range_name, CAST(coalesce(sum(lab.n), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(lab.n), 0) AS DOUBLE) * 100.0 / {_N} AS percentage
FROM names LEFT JOIN lab ON names.ha_range_name IS NOT DISTINCT FROM lab.ha_range_name
GROUP BY names.ha_range_name
"""

UNBANDED_ACCURACY_VALUES_SQL = f"""
WITH {_VALUES}
SELECT horizontal_accuracy, n AS rows FROM v
WHERE NOT EXISTS (SELECT 1 FROM accuracy_bands b WHERE {IN_BAND})
"""

ACCURACY_BANDS_BY_SOURCE_SQL = f"""
WITH v AS (SELECT source_id, horizontal_accuracy, count(*) AS n FROM pings GROUP BY 1, 2)
SELECT v.source_id, b.ha_range AS ha_range_name, CAST(sum(v.n) AS BIGINT) AS events
FROM v JOIN accuracy_bands b ON {IN_BAND}
GROUP BY 1, 2
"""

ACCURACY_PERCENTILES_BY_DAY_SQL = f"""
WITH k AS ({keyed("pings")}),
d AS (
  SELECT {day_of('up_s')} AS day, horizontal_accuracy AS x FROM k
  WHERE up_s IS NOT NULL AND horizontal_accuracy IS NOT NULL AND NOT isnan(horizontal_accuracy)
),
r AS (SELECT day, x, row_number() OVER (PARTITION BY day ORDER BY x) AS i, count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, max(n) AS n,
       min(x) FILTER (WHERE i * 100 >= n * 50) AS p50,
       min(x) FILTER (WHERE i * 100 >= n * 90) AS p90,
       min(x) FILTER (WHERE i * 100 >= n * 99) AS p99
FROM r GROUP BY day
"""
