"""Reference SQL (DuckDB) for the completeness reports, over ``pings``."""

from pingstats.functions.sql_text import day_of, keyed
from pingstats.schema import PING_COLUMNS, PING_FIELDS

_K = keyed("pings")

# Unicode white space (the White_Space property), for blank-string tests.
_BLANK = "'^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$'"


def _q(name: str) -> str:
    return '"' + name + '"'


PRESENCE_FLAGS_SQL = "SELECT " + ", ".join(
    f"CAST({_q(c)} IS NOT NULL AS INTEGER) AS {_q(c)}" for c in PING_COLUMNS
) + " FROM pings"

COLUMN_COMPLETENESS_SQL = "SELECT " + ", ".join(
    f"CAST(count({_q(c)}) / count(*) * 100 AS VARCHAR) || ' %' AS percentage_{c}" for c in PING_COLUMNS
) + " FROM pings"


def _by_group(group_expr: str, group_name: str, columns: list[str]) -> str:
    cells = " UNION ALL ".join(
        f"SELECT g, '{c}' AS column_name, n AS rows, nn_{i} AS non_null FROM w" for i, c in enumerate(columns)
    )
    counts = ", ".join(f"count({_q(c)}) AS nn_{i}" for i, c in enumerate(columns))
    return f"""
WITH k AS ({_K}),
w AS (SELECT {group_expr} AS g, count(*) AS n, {counts} FROM k GROUP BY 1),
cells AS ({cells})
SELECT g AS {group_name}, column_name, rows, non_null, CAST(non_null AS DOUBLE) * 100.0 / rows AS percentage
FROM cells
"""


COMPLETENESS_BY_SOURCE_SQL = _by_group("source_id", "source_id", [c for c in PING_COLUMNS if c != "source_id"])
COMPLETENESS_BY_DAY_SQL = _by_group(day_of("up_s"), "day", PING_COLUMNS)


def _blank_rates() -> str:
    parts = []
    for name, dtype in PING_FIELDS:
        kind = dtype.simpleString()
        blank = f"count(*) FILTER (WHERE regexp_full_match({_q(name)}, {_BLANK}))" if kind == "string" else "0"
        nan = f"count(*) FILTER (WHERE isnan({_q(name)}))" if kind == "double" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_q(name)} IS NULL) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, CAST({nan} AS BIGINT) AS nan_count FROM pings"
        )
    return " UNION ALL ".join(parts)


COLUMN_BLANK_RATES_SQL = _blank_rates()
