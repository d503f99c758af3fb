"""Which suppliers add devices that the others don't have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_marginal_reach(df: DataFrame) -> DataFrame:
    """Suppliers in the order of the devices each adds to those chosen before it, ties by source_id.

    Devices are counted once per distinct set of suppliers that have them. Each choice is one small
    aggregation over the sets not reached yet, which brings one row per supplier to the Spark driver.
    """
    pairs = df.where(F.col("source_id").isNotNull()).select("source_id", "device_id").distinct()
    sets = (
        pairs.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list("source_id")).alias("sources"))
        .groupBy("sources")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )

    def reach(left: DataFrame) -> dict[str, int]:
        rows = left.select(F.explode("sources").alias("source_id"), "n").groupBy("source_id").agg(F.sum("n").alias("n"))
        return {r["source_id"]: r["n"] for r in rows.collect()}

    sources = {r["source_id"] for r in pairs.select("source_id").distinct().collect()}
    devices = reach(sets)
    total = sets.agg(F.sum("n")).first()[0]
    chosen: list[tuple] = []
    reached, gains = 0, devices
    while gains:
        best = min(gains, key=lambda s: (-gains[s], s))
        reached += gains[best]
        chosen.append((len(chosen) + 1, best, devices[best], gains[best], reached / total))
        sources.remove(best)
        gains = reach(sets.where(~F.arrays_overlap("sources", F.array(*(F.lit(row[1]) for row in chosen)))))
    for source in sorted(sources):
        chosen.append((len(chosen) + 1, source, devices.get(source, 0), 0, 1.0 if total else None))
    columns = "rank int, source_id string, devices bigint, new_devices bigint, reached_share double"
    return df.sparkSession.createDataFrame(chosen, columns)
