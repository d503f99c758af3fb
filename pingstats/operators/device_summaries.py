"""Daily device summaries per supplier, and the distinct devices of any days and suppliers estimated from them.

A summary is a HyperLogLog sketch: a few kilobytes, without device ids, that can be merged with others. A table of
summaries has one row per up day and supplier, the null supplier and the null day included, and is partitioned by
day. Estimates are within 0.6% for two ranges in three, and nearly exact for small numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingstats.functions.time import up_day

#: Registers of a sketch, as a power of two.
_SKETCH_BITS = 15
_COLUMNS = "source_id string, devices binary, day date"


def daily_summaries(df: DataFrame) -> DataFrame:
    """(source_id, devices, day): one sketch of the non-null device ids per supplier and up day."""
    keyed = df.select("source_id", "device_id", up_day("timestamp").alias("day"))
    return keyed.groupBy("source_id", "day").agg(F.hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices")).select("source_id", "devices", "day")


def store_summaries(df: DataFrame, path: str, changed_days: list[date] | None = None) -> None:
    """Write the summaries of all pings, or renew only those of ``changed_days``.

    ``df`` then has all pings of these days; pings of other days are passed over."""
    found, mode = daily_summaries(df), "static"
    if changed_days is not None:
        # An empty row for each day also replaces the summaries of days that have no pings left.
        listed = df.sparkSession.createDataFrame([(None, None, d) for d in changed_days], _COLUMNS)
        day = F.col("day")
        wanted = day.isin([d for d in changed_days if d is not None])
        found, mode = found.where(wanted | day.isNull() if None in changed_days else wanted).unionByName(listed), "dynamic"
    found.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(path)


def reach_by_range(spark: SparkSession, path: str, ranges: list[tuple[date, date]]) -> DataFrame:
    """(first_day, last_day, source_id, approx_devices) for each range of days, ends included, and each supplier.

    A null source_id stands for all rows together, those without a supplier included. Reads the summaries only."""
    summaries = spark.read.schema(_COLUMNS).parquet(path)
    asked = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges))
    within = F.filter(asked, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    everything = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("source_id"))
    sets = F.array(everything, F.struct(F.lit(False).alias("all"), "source_id"))
    estimates = (
        summaries.select(F.explode(within).alias("r"), sets.alias("sets"), "devices")
        .select("r.*", F.explode("sets").alias("s"), "devices")
        .groupBy("first_day", "last_day", "s.all", "s.source_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n"))
    )
    suppliers = summaries.where("source_id is not null").select(F.lit(False).alias("all"), "source_id").distinct()
    everyone = spark.createDataFrame([(True, None)], "all boolean, source_id string")
    wanted = suppliers.unionByName(everyone).select(F.explode(asked).alias("r"), "all", "source_id").select("r.*", "all", "source_id")
    same = [wanted[c].eqNullSafe(estimates[c]) for c in ("first_day", "last_day", "all", "source_id")]
    return wanted.join(estimates, same, "left").select(
        wanted["first_day"], wanted["last_day"], wanted["source_id"], F.coalesce("n", F.lit(0)).alias("approx_devices")
    )
