"""Streaming reports fed in several batches, stopped and restarted, end equal to the batch reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pingstats.operators import accuracy, activity, completeness
from pingstats.schema import PING_COLUMNS
from pingstats.streaming import reports
from pingstats.plans.ingest import ingest_lines
from pingstats.sources.daily_store import add_batch, append_days, open_store, read_daily, write_daily

PARTS = 4


@pytest.fixture(scope="module")
def split_pings(spark, tmp_path_factory, data_root):
    """The sf0.01 pings cut into files by a hash, in shuffled row order, landing in two waves."""
    pings = spark.read.parquet(os.path.join(data_root, "sf0.01", "pings.parquet"))
    stage = tmp_path_factory.mktemp("stream-stage")
    bucket = F.pmod(F.xxhash64(*PING_COLUMNS), F.lit(PARTS))
    for part in range(PARTS):
        pings.where(bucket == part).orderBy(F.rand(part)).coalesce(1).write.parquet(str(stage / f"part{part}"))
    return pings, stage


def land(stage, landing, parts):
    landing.mkdir(exist_ok=True)
    for part in parts:
        for name in os.listdir(stage / f"part{part}"):
            if name.endswith(".parquet"):
                os.link(stage / f"part{part}" / name, landing / f"p{part}-{name}")


def run_in_two_waves(spark, split_pings, tmp_path, start):
    pings, stage = split_pings
    landing, sink, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")
    for wave in ([0, 1], [2, 3]):
        land(stage, landing, wave)
        stream = reports.read_ping_stream(spark, str(landing), max_files_per_trigger=1)
        start(stream, sink, checkpoint).awaitTermination()
    return pings, sink


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_device_daily_events(spark, split_pings, tmp_path):
    pings, sink = run_in_two_waves(
        spark, split_pings, tmp_path, lambda s, o, c: reports.start_device_daily_events(s, o, c, available_now=True, snapshot_every=2)
    )
    assert same(reports.read_device_daily_events(spark, sink), activity.device_daily_events(pings))


def test_daily_active_devices(spark, split_pings, tmp_path):
    pings, sink = run_in_two_waves(
        spark, split_pings, tmp_path, lambda s, o, c: reports.start_daily_active_devices(s, o, c, available_now=True)
    )
    assert same(reports.read_daily_active_devices(spark, sink), activity.daily_active_devices(pings))


def test_column_completeness(spark, split_pings, tmp_path):
    pings, sink = run_in_two_waves(
        spark, split_pings, tmp_path, lambda s, o, c: reports.start_column_completeness(s, o, c, available_now=True, snapshot_every=2)
    )
    assert same(reports.read_column_completeness(spark, sink), completeness.column_completeness(pings))


def test_accuracy_histogram(spark, split_pings, tmp_path, data_root):
    bands = spark.read.parquet(os.path.join(data_root, "sf0.01", "accuracy_bands.parquet"))
    pings, sink = run_in_two_waves(
        spark,
        split_pings,
        tmp_path,
        lambda s, o, c: reports.start_accuracy_histogram(s, bands, o, c, available_now=True, snapshot_every=2),
    )
    assert same(reports.read_accuracy_histogram(spark, sink), accuracy.accuracy_histogram(pings, bands))


def test_watermark_closes_days_and_drops_late_pings(spark, tmp_path, pings_of):
    day = 86_400_000
    base = 1710028800000  # 2024-03-10 00:00:00 UTC
    landing, sink, ck = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")
    waves = [
        [dict(device_id=d, timestamp=base + 1000) for d in "abc"] + [dict(device_id="a", timestamp=base + day)],
        [dict(device_id="d", timestamp=base + 5 * day)],
        [dict(device_id="late", timestamp=base + 2000), dict(device_id="e", timestamp=base + 5 * day + 1)],
    ]
    for i, rows in enumerate(waves):
        pings_of(rows).coalesce(1).write.parquet(str(landing / f"w{i}"))
        stream = reports.read_ping_stream(spark, str(landing / "*"))
        reports.start_watermarked_active_devices(stream, sink, ck, available_now=True).awaitTermination()
    got = {(str(r.day), r.active_devices) for r in reports.read_watermarked_active_devices(spark, sink).collect()}
    assert got == {("2024-03-10", 3), ("2024-03-11", 1)}


def test_reports_read_before_any_batch_are_empty(spark, tmp_path):
    sink = str(tmp_path / "nothing")
    assert reports.read_duplicate_groups(spark, sink).count() == 0
    assert reports.read_device_daily_events(spark, sink).count() == 0
    row = reports.read_column_completeness(spark, sink).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


def test_a_batch_is_added_once_however_often_it_runs(spark, tmp_path, pings_of):
    store = str(tmp_path / "store")
    open_store(spark, store)
    batch = pings_of([dict(device_id=str(i), timestamp=i * 86_400_000) for i in range(4)] + [dict(device_id="no day")])
    add_batch(batch, store, "one")
    # Put one day's file back, as if the run had stopped before moving it.
    day = "date_partition=1970-01-03"
    file = next((tmp_path / "store" / day).glob("part-*"))
    file.rename(tmp_path / "store" / "_batches" / "one" / day / file.name)
    assert read_daily(spark, store).count() == 4
    add_batch(batch, store, "one")
    assert same(read_daily(spark, store).select(*PING_COLUMNS), batch)
    add_batch(batch, store, "two")
    assert read_daily(spark, store).count() == 10


def test_a_stopped_write_is_no_store(spark, tmp_path):
    (tmp_path / "date_partition=2026-03-01").mkdir()
    with pytest.raises(FileExistsError):
        open_store(spark, str(tmp_path))
