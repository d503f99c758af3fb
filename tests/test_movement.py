"""Sessions, impossible moves, geohash cells, footfall and supplier reach, against plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pingstats.functions.time import MAX_MILLIS, MIN_MILLIS
from pingstats.operators import reach

M = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC
MINUTE = 60_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, spark, data_root):
    path = os.path.join(data_root, request.param, "pings.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    df = spark.read.parquet(path)
    return df, df.collect()


def timed(all_rows):
    return [r for r in all_rows if r.device_id is not None and r.timestamp is not None and MIN_MILLIS <= r.timestamp <= MAX_MILLIS]


def placed(all_rows):
    for r in all_rows:
        if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            if r.latitude or r.longitude:
                yield r


def km(a, b):
    (_, lat_a, lon_a), (_, lat_b, lon_b) = a, b
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(part)))


def test_reach(rows):
    df, all_rows = rows
    devices = defaultdict(set)
    for r in all_rows:
        if r.source_id is not None:
            devices[r.source_id] |= {r.device_id} - {None}
    everything, reached, left, expected = set().union(*devices.values()), set(), dict(devices), []
    while left:
        best = min(left, key=lambda s: (-len(left[s] - reached), s))
        new = left.pop(best) - reached
        reached |= new
        expected.append((len(expected) + 1, best, len(devices[best]), len(new), len(reached) / len(everything)))
    assert sorted(map(tuple, reach.source_marginal_reach(df).collect())) == expected


def test_reach_without_devices(pings_of):
    found = reach.source_marginal_reach(pings_of([dict(source_id="b"), dict(source_id="a"), dict(device_id="x")]))
    assert sorted(map(tuple, found.collect())) == [(1, "a", 0, 0, None), (2, "b", 0, 0, None)]
