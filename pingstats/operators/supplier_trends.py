"""How suppliers' feeds change over time: their accuracy values, and their daily volume."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingstats.functions.time import up_day

#: Size of a quantile sketch, whose ranks are then within 0.2%, and how many quantiles stand for a distribution.
_SKETCH_SIZE = 2000
_QUANTILES = 500
#: Totals that differ by less are equal.
_TIE = 1e-9


def supplier_accuracy_drift(df: DataFrame, days: int = 28) -> DataFrame:
    """Per supplier and up day, the largest difference between the day's distribution of accuracy values and that
    of the ``days`` before; null if they have none.

    Rows without a supplier, a day or an accuracy are left out. Each supplier's day becomes one small quantile
    sketch, and sketches are merged for the days before, so no value is counted twice from the pings."""
    daily = (
        df.select("source_id", up_day("timestamp").alias("day"), "horizontal_accuracy")
        .where("source_id is not null and day is not null and horizontal_accuracy is not null and not isnan(horizontal_accuracy)")
        .groupBy("source_id", "day")
        .agg(F.count(F.lit(1)).alias("pings"), F.kll_sketch_agg_double("horizontal_accuracy", _SKETCH_SIZE).alias("own"))
    )
    before = Window.partitionBy("source_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier = daily.withColumn("baseline_pings", F.coalesce(F.sum("pings").over(before), F.lit(0))).withColumn("sketches", F.collect_list("own").over(before))
    merged = F.aggregate(F.slice("sketches", 2, days), F.get("sketches", F.lit(0)), F.kll_sketch_merge_double)
    shares = F.array(*(F.lit((i + 0.5) / _QUANTILES) for i in range(_QUANTILES)))
    both = earlier.select(
        "source_id", "day", "pings", "baseline_pings",
        F.kll_sketch_get_quantile_double("own", shares).alias("own"), F.kll_sketch_get_quantile_double(merged, shares).alias("base"),
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["own"], batch["base"])
            drift = [largest_gap(own.values.to_numpy(), base.values.to_numpy()) if base.is_valid else None for own, base in pairs]
            yield pa.record_batch([*batch.columns[:4], pa.array(drift, pa.float64())], ["source_id", "day", "pings", "baseline_pings", "drift"])

    return both.mapInArrow(compared, "source_id string, day date, pings long, baseline_pings long, drift double")


def largest_gap(a: np.ndarray, b: np.ndarray) -> float:
    """The largest difference, over all values, between the shares of two ascending lists that are at most that value."""
    values = np.concatenate([a, b])
    return float(np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max())


def steady_segments(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared differences from each segment's mean, plus ``penalty`` per segment,
    are smallest: the first place of each segment. Ties go to fewer segments, then to earlier cuts."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    # Best total, number of segments and first cut of the series from each place on.
    total, segments, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        cost = spread + penalty + total[ends]
        ties = ends[cost <= cost.min() + _TIE]
        cut[start] = ties[segments[ties].argmin()]
        total[start], segments[start] = cost.min(), segments[cut[start]] + 1
    found = [0]
    while cut[found[-1]] < n:
        found.append(int(cut[found[-1]]))
    return found


def supplier_volume_shifts(df: DataFrame, first_day: date, last_day: date, shortest: int = 7, penalty: float = 2.0) -> DataFrame:
    """Per supplier, the stretches of days between ``first_day`` and ``last_day`` with a steady number of rows.

    Days without rows count as 0. Changes are measured on ln(1 + rows), so that a drop by half weighs alike for
    large and small suppliers. Rows are counted per supplier and day first; a supplier is then one short series."""
    days = (last_day - first_day).days + 1
    if days < 1:
        raise ValueError("the period ends before it begins")
    at = F.datediff(up_day("timestamp"), F.lit(first_day))
    at = F.when(at.between(0, days - 1), at)
    counts = df.where("source_id is not null").groupBy("source_id", at.alias("at")).agg(F.count(F.lit(1)).alias("rows"))
    series = counts.groupBy("source_id").agg(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "rows"))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                rows = np.zeros(days, np.int64)
                for day in row["days"]:
                    rows[day["at"]] = day["rows"]
                starts = steady_segments(np.log1p(rows), shortest, penalty)
                for start, end in zip(starts, [*starts[1:], days]):
                    found.append((row["source_id"], first_day + timedelta(start), first_day + timedelta(end - 1), float(rows[start:end].mean())))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.date32(), pa.date32(), pa.float64()))], ["source_id", "first_day", "last_day", "mean_rows"]
            )

    return series.mapInArrow(cut, "source_id string, first_day date, last_day date, mean_rows double")
