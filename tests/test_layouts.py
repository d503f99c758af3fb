"""Tables as folders of part files, stores without rows or days, and which days a merge reads."""

from __future__ import annotations

import os
import tempfile

import pytest

from pingstats.operators import activity
from pingstats.plans import jobs
from pingstats.sources import daily_store
from pingstats.sources.tables import read_pings, read_table
from pingstats.streaming import jobs as stream_jobs

DAY = 86_400_000


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


REPORTS = [
    "dedupe_pings",
    "duplicate_groups",
    "device_daily_events",
    "daily_active_devices",
    "accuracy_histogram",
    "column_completeness",
]


@pytest.mark.parametrize("name", REPORTS)
def test_streams_read_a_folder_of_part_files(spark, data_root, folder, name):
    read_pings(spark, os.path.join(data_root, "sf0.001")).repartition(3).write.parquet(f"{folder}/pings.parquet")
    read_table(spark, os.path.join(data_root, "sf0.001"), "accuracy_bands").write.parquet(f"{folder}/accuracy_bands.parquet")
    got = getattr(stream_jobs, f"streaming_{name}")(spark, folder)
    want = getattr(jobs, name)(spark, folder)
    if name == "dedupe_pings":  # which copy is kept depends on arrival
        assert got.count() == want.count() > 0
    else:
        got = got.select(*want.columns)
        assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_store_of_no_rows_and_of_no_days(pings_of, spark, folder):
    for name, rows in (("empty", []), ("dayless", [{"device_id": "a", "timestamp": None}])):
        daily_store.write_daily(pings_of(rows), f"{folder}/{name}")
        got = daily_store.read_daily(spark, f"{folder}/{name}")
        assert dict(got.dtypes)["date_partition"] == "date" and got.count() == len(rows)


def test_merge_reads_only_the_days_of_the_batch(pings_of, spark, folder):
    daily_store.write_daily(pings_of([{"device_id": "a", "timestamp": d * DAY + 5} for d in range(1, 6)]), folder)
    stored = jobs._stored_days_of(spark, folder, pings_of([{"device_id": "b", "timestamp": 2 * DAY + 9}]), None)
    assert len(stored.inputFiles()) >= 1 and stored.count() == 1
    assert "PartitionFilters: [isnotnull(date_partition" in stored._jdf.queryExecution().toString()


def test_last_second_before_year_one_has_no_day(pings_of):
    rows = pings_of([{"device_id": "a", "timestamp": -62_135_596_800_001}, {"device_id": "a", "timestamp": -62_135_596_800_000}])
    assert sorted(str(r["day"]) for r in activity.device_daily_events_raw(rows).collect()) == ["0001-01-01", "None"]
