"""The day-partitioned store: overwrite, per-day replace, append, day-range reads, merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pingstats.plans import jobs
from pingstats.sources import daily_store

DAY = 86_400_000
M = 1710028800000  # 2024-03-10 00:00:00 UTC


@pytest.fixture
def two_days(pings_of):
    return pings_of(
        [
            dict(device_id="a", timestamp=M - 500, latitude=1.0, longitude=1.0),
            dict(device_id="a", timestamp=M - 500, latitude=1.0, longitude=1.0),
            dict(device_id="b", timestamp=M - DAY, latitude=1.0, longitude=1.0),
            dict(device_id="c", timestamp=None, latitude=1.0, longitude=1.0),
        ]
    )


def day_counts(df):
    return {r.date_partition: r["count"] for r in df.groupBy("date_partition").count().collect()}


def test_write_partitions_by_up_day_with_null_folder(spark, tmp_path, two_days):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    names = sorted(os.listdir(path))
    assert "date_partition=2024-03-10" in names and "date_partition=__HIVE_DEFAULT_PARTITION__" in names
    counts = day_counts(daily_store.read_daily(spark, path))
    assert sorted(counts.values()) == [1, 1, 2] and None in counts


def test_second_write_replaces_everything(spark, tmp_path, two_days, pings_of):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    daily_store.write_daily(pings_of([dict(device_id="z", timestamp=M + 5 * DAY)]), path)
    assert [r.device_id for r in daily_store.read_daily(spark, path).collect()] == ["z"]


def test_replace_days_keeps_other_days_and_is_idempotent(spark, tmp_path, two_days, pings_of):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    batch = pings_of([dict(device_id="n", timestamp=M + 1000), dict(device_id="m", timestamp=None)])
    for _ in range(2):
        daily_store.replace_days(batch, path)
        got = sorted((r.device_id or "") for r in daily_store.read_daily(spark, path).collect())
        assert got == ["b", "m", "n"]


def test_append_keeps_existing_rows(spark, tmp_path, two_days):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    daily_store.append_days(two_days, path)
    assert daily_store.read_daily(spark, path).count() == 8


def test_day_range_read_prunes_folders(spark, tmp_path, two_days):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    ranged = daily_store.read_daily(spark, path, "2024-03-10", "2024-03-10")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date_partition" in plan
    assert [r.device_id for r in ranged.collect()] == ["a", "a"]


def test_unfinished_folder_is_not_a_table(spark, tmp_path):
    path = tmp_path / "half"
    (path / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        daily_store.read_daily(spark, str(path))


def test_redelivery_classes_sum_to_rows(spark, sf001):
    out = jobs.redelivery_overlap(spark, sf001)
    total = out.agg(F.sum("rows"), F.sum(F.col("exact_seen") + F.col("identity_seen") + F.col("new_identity"))).first()
    assert total[0] == total[1] == spark.read.parquet(os.path.join(sf001, "ping_redelivery.parquet")).count()


def test_a_failed_overwrite_never_shows_part_of_its_rows(spark, tmp_path, two_days, pings_of):
    path = str(tmp_path / "store")
    daily_store.write_daily(two_days, path)
    # A replacement whose last row cannot be computed, as when an input is lost mid-run.
    failing = pings_of([dict(device_id=f"n{i}", timestamp=M + i) for i in range(50)]).withColumn(
        "device_id", F.when(F.col("timestamp") == M + 49, F.raise_error(F.lit("input lost"))).otherwise(F.col("device_id"))
    )
    with pytest.raises(Exception):
        daily_store.write_daily(failing, path)
    if daily_store.is_complete(spark, path):
        assert sorted((r.device_id or "") for r in daily_store.read_daily(spark, path).collect()) == ["a", "a", "b", "c"]
    else:
        with pytest.raises(FileNotFoundError):
            daily_store.read_daily(spark, path)
