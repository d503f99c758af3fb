"""Giving rows what was worked out for them from a few of their columns, though no column need be unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hand_out(rows: DataFrame, found: DataFrame, same: list[tuple[Column, str]], names: list[str]) -> DataFrame:
    """Add the columns ``names`` of ``found`` to ``rows``, each row of ``found`` going to one row.

    ``same`` pairs an expression over ``rows`` with the column of ``found`` that it must equal; nulls are
    equal. Rows that agree in all of these share out what was found for them; those left without are dropped."""
    own = F.struct(*(value.alias(name) for value, name in same))
    lists = found.select(F.struct(*(name for _, name in same)).alias("__same"), F.struct(*names).alias("__found"))
    lists = lists.groupBy("__same").agg(F.collect_list("__found").alias("__found"))
    turn = F.row_number().over(Window.partitionBy("__same").orderBy("__same")) - 1
    # A join by merging uses the order that the numbering has made: the rows are shuffled once.
    numbered = rows.withColumn("__same", own).withColumn("__turn", turn).hint("merge")
    given = numbered.join(lists, "__same").withColumn("__found", F.get("__found", F.col("__turn"))).where("__found is not null")
    return given.select(*rows.columns, *(F.col("__found")[name].alias(name) for name in names))
