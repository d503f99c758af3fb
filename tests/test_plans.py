"""Plan shape: no Python evaluation, pushed filters, pruned columns, one input scan per report."""

from __future__ import annotations

import pytest

from pingstats.plans import jobs

BATCH_REPORTS = [
    "accuracy_histogram",
    "accuracy_distribution",
    "accuracy_percentiles_by_day",
    "daily_distinct_pings",
    "daily_active_devices",
    "device_daily_events",
    "dedupe_pings",
    "duplicate_groups",
    "column_completeness",
    "completeness_by_source",
    "cross_source_duplicates",
    "redelivery_overlap",
    "csv_ingest",
    "next_day_return",
    "rolling_7day_active_devices",
    "approx_daily_active_devices",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_device_lookup_pushes_its_filter(spark, sf001):
    plan = plan_of(jobs.device_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id," in plan


def test_day_reports_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.daily_active_devices(spark, sf001))
    assert "ReadSchema: struct<device_id:string,timestamp:bigint>" in plan


def test_accuracy_reports_scan_pings_once(spark, sf001):
    df = jobs.accuracy_distribution(spark, sf001)
    df.collect()
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    final_main = formatted.split("+- == Initial Plan ==")[0]
    assert final_main.count("Scan parquet") == 2  # pings once, the band table once
    assert "ReusedExchange [Reuses operator id" in formatted  # the row total reuses the value aggregate


def test_dedupe_limits_each_identity_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.dedupe_pings(spark, sf001))
    partial = plan.index("row_number(), 1, Partial")
    assert "Exchange hashpartitioning(device_id" in plan[:partial]


def test_identity_minimum_aggregates_map_side(spark, sf001):
    plan = plan_of(jobs.device_daily_events(spark, sf001))
    assert "partial_min(timestamp" in plan
