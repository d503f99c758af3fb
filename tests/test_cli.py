"""The command-line runner stores a job's result as Parquet."""

from __future__ import annotations

import pytest

from pingstats.__main__ import available, main


def test_every_listed_job_is_runnable_by_name():
    jobs = available()
    assert {"device_daily_events", "csv_ingest", "streaming_duplicate_groups", "feed_audit"} <= jobs.keys()


def test_runs_a_job_into_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["top_devices", f"{data_root}/sf0.001", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["rank", "device_id", "pings"] and 0 < stored.count() <= 20


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
