"""Bounded-error estimates checked against exact brute-force answers on the shared tables."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from pingstats.functions.time import up_day, up_seconds
from pingstats.operators import activity, approx


@pytest.fixture(params=["sf0.01", "odd"])
def pings(request, spark, data_root):
    path = os.path.join(data_root, request.param, "pings.parquet")
    if not os.path.exists(path):
        pytest.skip("missing table")
    return spark.read.parquet(path)


def within(estimate: int, exact: int) -> bool:
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_daily_devices_and_pings(pings):
    exact = {r.day: r.num_deviceid_perday for r in activity.daily_active_devices(pings).collect()}
    est = {r.day: r.approx_devices for r in approx.approx_daily_active_devices(pings).collect()}
    assert est.keys() == exact.keys() and all(within(est[d], exact[d]) for d in exact)
    exact = {r.day: r.num_deviceid_perday for r in activity.daily_distinct_pings(pings).collect()}
    est = {r.day: r.approx_pings for r in approx.approx_daily_distinct_pings(pings).collect()}
    assert est.keys() == exact.keys() and all(within(est[d], exact[d]) for d in exact)


def test_source_devices(pings):
    exact = {
        r.source_id: r.n
        for r in pings.groupBy("source_id").agg(F.count_distinct("device_id").alias("n")).collect()
    }
    est = {r.source_id: r.approx_devices for r in approx.approx_source_active_devices(pings).collect()}
    assert est.keys() == exact.keys() and all(within(est[s], exact[s]) for s in exact)


def test_quantile_ranks(pings):
    days = {}
    rows = pings.select(up_day("timestamp").alias("day"), "horizontal_accuracy").collect()
    for r in rows:
        v = r.horizontal_accuracy
        if r.day is not None and v is not None and not math.isnan(v):
            days.setdefault(r.day, []).append(v)
    for d in days.values():
        d.sort()
    got = approx.approx_accuracy_quantiles(pings).collect()
    assert {r.day for r in got} == set(days)
    for r in got:
        values = days[r.day]
        n = len(values)
        assert r.n == n
        for p, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            first = bisect.bisect_left(values, v) + 1
            last = bisect.bisect_right(values, v)
            target = math.ceil(p / 100 * n)
            assert first <= last, "returned value is not one of the day's values"
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_heavy_devices(pings):
    total = pings.count()
    counts = {
        r.device_id: r.n
        for r in pings.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.device_id: r.approx_pings for r in approx.approx_top_devices(pings).collect()}
    assert {d for d, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(counts[d] >= 0.005 * total for d in got)
    assert all(abs(got[d] - counts[d]) <= 0.001 * total for d in got)


def test_up_seconds_match_identity_seconds(pings):
    # The tuple count uses the rounded-up second; it must equal the identity's datetime second.
    secs = pings.select(up_seconds("timestamp").alias("s"), F.ceil(F.col("timestamp") / 1000).alias("c"))
    assert secs.where(F.col("s").isNotNull() & (F.col("s") != F.col("c"))).count() == 0
