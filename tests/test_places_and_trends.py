"""Site visits, trips, replayed tracks, device summaries, supplier trends and curated exports, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingstats.functions.time import up_day
from pingstats.operators import device_summaries, supplier_trends, visits
from pingstats.plans import curation, ingest
from pingstats.sources import daily_store
from tests.test_movement import M, km, placed, rows, timed

DAY = 86_400_000
ALL_ZERO = "00000000-0000-0000-0000-000000000000"


def day_of(ms: int) -> date:
    return date(1970, 1, 1) + timedelta(-(-ms // 1000) // 86400)


def near_counts(pings, sites, metres):
    found = defaultdict(Counter)
    for site in sites:
        for day, device, lat, lon in pings:
            if km((0, *site), (0, lat, lon)) * 1000 <= metres:
                found[(*site, day)][device] += 1
    return {k: (len(v), sum(v.values())) for k, v in found.items()}


def test_site_visits(rows):
    df, all_rows = rows
    pings = [(day_of(r.timestamp), r.device_id, r.latitude + 0.0, r.longitude + 0.0) for r in placed(timed(all_rows))]
    venues = df.where("location_context like 'venue:%'").where(up_day("timestamp").isNotNull() & F.col("device_id").isNotNull())
    sites = {(r.latitude + 0.0, r.longitude + 0.0) for r in placed(timed(all_rows)) if (r.location_context or "").startswith("venue:")}
    found = visits.site_visits(df, venues, 5000).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == near_counts(pings, sites, 5000) and len(found) > len(sites) > 0


def test_site_visits_at_poles_and_the_date_line(spark, pings_of):
    rng = random.Random(3)
    near = lambda x, most: float(max(-most, min(most, x + rng.uniform(-0.02, 0.02))))
    middles = [(90.0, 10.0), (89.99, -180.0), (-89.98, 0.0), (0.0, 180.0), (-60.0, -179.999), (0.001, 0.001), (51.5, 7.0)]
    spots = [(near(lat, 90), near(lon, 180) if rng.random() < 0.7 else -near(lon, 180)) for lat, lon in middles * 40]
    spots += [(lat, rng.uniform(-180, 180)) for lat, _ in spots if abs(lat) > 89.9]
    pings = pings_of([dict(device_id=str(i % 9), timestamp=M, latitude=lat, longitude=lon) for i, (lat, lon) in enumerate(spots)])
    sites = spark.createDataFrame(middles, "latitude double, longitude double")
    want = near_counts([(day_of(M), str(i % 9), *s) for i, s in enumerate(spots)], middles, 1500)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in visits.site_visits(pings, sites, 1500).collect()} == want and len(want) == 7


def test_reach_from_summaries(spark, pings_of, tmp_path):
    path = str(tmp_path / "summaries")
    rng = random.Random(5)
    pings = [dict(device_id=str(rng.randint(1, 3000)), source_id=rng.choice("xyz"), timestamp=M + rng.randint(0, 9) * DAY) for _ in range(20_000)]
    pings += [dict(device_id="n", timestamp=M), dict(source_id="x", timestamp=M), dict(source_id="late", device_id="1"), dict(source_id="y", device_id="q", timestamp=M + 20 * DAY)]
    ranges = [(date(2026, 3, 1), date(2026, 3, 3)), (date(2026, 3, 3), date(2026, 3, 10)), (date(2026, 3, 21), date(2026, 3, 30))]

    def check(rows):
        found = {tuple(r)[:3]: r.approx_devices for r in device_summaries.reach_by_range(spark, path, ranges).collect()}
        assert len(found) == len(ranges) * 5
        for (first, last, source), n in found.items():
            exact = {r["device_id"] for r in rows if r.get("device_id") and "timestamp" in r and first <= day_of(r["timestamp"]) <= last and source in (None, r.get("source_id"))}
            assert abs(n - len(exact)) <= max(1, 0.05 * len(exact)), (first, last, source)

    device_summaries.store_summaries(pings_of(pings), path)
    check(pings)
    days = [date(2026, 3, 2), date(2026, 3, 21)]
    changed = [r for r in pings if not ("timestamp" in r and day_of(r["timestamp"]) in days)] + [dict(device_id="new", source_id="x", timestamp=M + DAY)]
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("day=2026-03-05/*")}
    device_summaries.store_summaries(pings_of(changed), path, days)
    check(changed)
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("day=2026-03-05/*")}


def test_accuracy_drift(rows):
    df, all_rows = rows
    values = defaultdict(list)
    for r in all_rows:
        if r.source_id is not None and r.timestamp is not None and r.horizontal_accuracy is not None and not math.isnan(r.horizontal_accuracy):
            if -62_135_596_800_000 <= r.timestamp <= 253_402_300_799_000:
                values[r.source_id, day_of(r.timestamp)].append(r.horizontal_accuracy)
    found = {(r.source_id, r.day): r for r in supplier_trends.supplier_accuracy_drift(df).collect()}
    assert set(found) == set(values)
    for (source, day), own in values.items():
        base = [v for back in range(1, 29) for v in values.get((source, day - timedelta(back)), [])]
        got = found[source, day]
        assert (got.pings, got.baseline_pings) == (len(own), len(base))
        exact = max(abs(np.mean(np.array(own) <= v) - np.mean(np.array(base) <= v)) for v in own + base) if base else None
        assert got.drift is None if exact is None else abs(got.drift - exact) <= 0.02


def segmentations(n, shortest):
    if n == 0:
        yield []
    for size in range(shortest, n + 1):
        for rest in segmentations(n - size, shortest):
            yield [size, *rest]


def test_steady_segments_equal_trying_all():
    rng = random.Random(2)
    for n in [3, 13, 14, 15, 21, 22, 26] * 6:
        x = np.log1p([rng.choice([0, 0, 3, 50]) if rng.random() < 0.3 else 10 * (i // 8) for i in range(n)])
        best = None
        for sizes in [[n]] if n < 14 else segmentations(n, 7):
            parts = np.split(x, np.cumsum(sizes)[:-1])
            key = (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * len(parts), 7), len(parts), np.cumsum([0, *sizes[:-1]]).tolist())
            best = min(best or key, key)
        assert supplier_trends.steady_segments(x, 7, 2.0) == best[2]


def test_volume_shifts_count_silent_days(pings_of):
    first, last = date(2026, 3, 1), date(2026, 3, 30)
    pings = [dict(source_id="a", timestamp=M + d * DAY) for d in range(30) for _ in range(40 if d < 12 else 0)] + [dict(source_id="out", timestamp=M - 99 * DAY), dict(source_id="no time"), dict(timestamp=M)]
    found = sorted(map(tuple, supplier_trends.supplier_volume_shifts(pings_of(pings), first, last).collect()))
    silent = [(s, first, last, 0.0) for s in ("no time", "out")]
    assert found == [("a", first, date(2026, 3, 12), 40.0), ("a", date(2026, 3, 13), last, 0.0), *silent]


def test_curated_store(spark, pings_of, tmp_path):
    good = dict(device_id=" ab ", country="us", timestamp=M, latitude=1.0, longitude=1.0)
    pings = [good, good | dict(device_id="AB", timestamp=M * 1000 + 999), good | dict(timestamp=M // 1000 + 5, country=" ")]
    bad = [(dict(device_id=" 　"), "no_device"), (dict(timestamp=17), "bad_time"), (dict(timestamp=None), "bad_time"), (dict(latitude=math.nan), "bad_position")]
    bad += [(dict(latitude=0.0, longitude=-0.0), "bad_position"), (dict(longitude=180.5), "bad_position"), (dict(device_id=None, timestamp=None), "no_device")]
    store, held = str(tmp_path / "store"), str(tmp_path / "held")
    curation.curate_pings(pings_of(pings + [good | b for b, _ in bad]), store, held)
    found = daily_store.read_daily(spark, store)
    assert sorted((r.device_id, r.timestamp, r.country) for r in found.collect()) == [("AB", M, "US"), ("AB", M + 5000, None)]
    quarantined = [(r.device_id, r.timestamp, r.country, r.reason) for r in spark.read.parquet(held).collect()]
    assert sorted(quarantined, key=repr) == sorted([((good | b)["device_id"], (good | b)["timestamp"], "us", why) for b, why in bad], key=repr)
    again, nothing = str(tmp_path / "again"), str(tmp_path / "nothing")
    curation.curate_pings(found, again, nothing)
    assert sorted(daily_store.read_daily(spark, again).collect()) == sorted(found.collect()) and spark.read.parquet(nothing).isEmpty()


@pytest.mark.parametrize("key", [b"a made-up key", b"k" * 100])
def test_pseudonyms(pings_of, key):
    row = dict(device_id="ab12 ", timestamp=M + 23 * 3_600_000 - 1, latitude=48.98500, longitude=-8.005, country="us", device_os="iOS")
    left_out = [row | dict(device_id=d) for d in (None, " ", f" {ALL_ZERO}")] + [row | dict(timestamp=None)]
    found = curation.pseudonymized_pings(pings_of([row, row | dict(device_id="AB12"), row | dict(timestamp=M + DAY), *left_out]), key).collect()
    token = lambda day: hmac.new(key, f"{day}|AB12".encode(), hashlib.sha256).hexdigest()
    one = (date(2026, 3, 1), 23, token("2026-03-01"), 48.99, -8.01, "us", "iOS")
    assert sorted(map(tuple, found)) == [one, one, (date(2026, 3, 2), 0, token("2026-03-02"), *one[3:])]


def test_day_settling(spark):
    line = lambda ms: f"d,,1,1,1,{ms},,,,,,,,,,"
    lines = [(1, 1, "header"), (1, 2, line(M)), (1, 3, line(M)), (1, 4, line("")), (1, 5, "bad"), (2, 1, line(M)), (2, 2, line(M + 5 * DAY)), (3, 1, line(M))]
    manifest = [(1, "2026-03-01 23:59:59", True), (2, "2026-03-04 00:00:00", False)]
    files = spark.createDataFrame(manifest, "file_id long, at string, has_header boolean").withColumn("received_at", F.to_timestamp("at"))
    found = ingest.day_settling(files, spark.createDataFrame(lines, "file_id long, line_no long, line string")).collect()
    assert sorted(map(tuple, found)) == [(date(2026, 3, 1), 0, 2, 2 / 3), (date(2026, 3, 1), 3, 1, 1.0), (date(2026, 3, 6), -2, 1, 1.0)]
