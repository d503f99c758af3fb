"""Column completeness: how many cells of each column hold a value.

Every report is a single aggregation pass (one partial aggregate per task, merged
after the shuffle) whose one-row-per-group result is then unpivoted into one row
per column. Only null counts as missing unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingstats.functions.time import up_day
from pingstats.functions.values import is_blank, percent_text
from pingstats.schema import PING_COLUMNS


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def presence_flags(df: DataFrame) -> DataFrame:
    """Every cell replaced by 1 if it holds a value, 0 if null; names and order kept."""
    return df.select(*[F.col(_quoted(c)).isNotNull().cast("int").alias(c) for c in df.columns])


def column_completeness(df: DataFrame) -> DataFrame:
    """One row; per input column, percentage_<name> = (non-null / rows) * 100 as text with ' %'.

    The ratio is divided first and then multiplied, printed as the shortest text that
    reads back as the same double. An empty input gives one row of nulls.
    """
    rows = F.count(F.lit(1))
    return df.agg(
        *[
            percent_text(F.try_divide(F.count(F.col(_quoted(c))), rows) * F.lit(100.0)).alias(
                f"percentage_{c}"
            )
            for c in df.columns
        ]
    )


def completeness_counts(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per group value and column: rows, non-null cells and their percentage."""
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(_quoted(c))).alias(f"__nn_{i}") for i, c in enumerate(columns)],
    )
    stacked = wide.select(
        group,
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__nn_{i}").alias("non_null"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("cell"),
    )
    return stacked.select(
        group,
        F.col("cell.column_name").alias("column_name"),
        F.col("__rows").alias("rows"),
        F.col("cell.non_null").alias("non_null"),
        (F.col("cell.non_null") * F.lit(100.0) / F.col("__rows")).alias("percentage"),
    )


def completeness_by_source(df: DataFrame) -> DataFrame:
    """Per supplier (null one group) and each of the other 15 columns: rows, non_null, percentage."""
    columns = [c for c in PING_COLUMNS if c != "source_id"]
    return completeness_counts(df, "source_id", columns)


def completeness_by_day(df: DataFrame) -> DataFrame:
    """Per up day (null one group) and each of the 16 columns: rows, non_null, percentage."""
    with_day = df.select(*PING_COLUMNS, up_day("timestamp").alias("day"))
    return completeness_counts(with_day, "day", PING_COLUMNS)


def column_blank_rates(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blank strings (empty or white space only) and NaN cells."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(_quoted(field.name))
        aggs.append(F.count_if(c.isNull()).alias(f"__null_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"__blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__blank_{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"__nan_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__nan_{i}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"__null_{i}").alias("null_count"),
            F.col(f"__blank_{i}").alias("blank_count"),
            F.col(f"__nan_{i}").alias("nan_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*cells)).alias("cell")).select(
        "cell.column_name", "rows", "cell.null_count", "cell.blank_count", "cell.nan_count"
    )
