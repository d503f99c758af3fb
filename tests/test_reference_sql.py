"""Every report with reference SQL agrees with DuckDB on the shared tables and the odd tables."""

from __future__ import annotations

import pytest

from pingstats.operators import (
    accuracy_sql,
    activity_sql,
    completeness_sql,
    duplicates_sql,
    quality_sql,
    redelivery_sql,
)
from pingstats.plans import jobs
from pingstats.sources import daily_store_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "accuracy_between_counts": accuracy_sql.ACCURACY_BETWEEN_COUNTS_SQL,
    "accuracy_above_counts": accuracy_sql.ACCURACY_ABOVE_COUNTS_SQL,
    "accuracy_histogram": accuracy_sql.ACCURACY_HISTOGRAM_SQL,
    "accuracy_share": accuracy_sql.ACCURACY_SHARE_SQL,
    "accuracy_distribution": accuracy_sql.ACCURACY_DISTRIBUTION_SQL,
    "accuracy_band_totals": accuracy_sql.ACCURACY_BAND_TOTALS_SQL,
    "unbanded_accuracy_values": accuracy_sql.UNBANDED_ACCURACY_VALUES_SQL,
    "accuracy_bands_by_source": accuracy_sql.ACCURACY_BANDS_BY_SOURCE_SQL,
    "accuracy_percentiles_by_day": accuracy_sql.ACCURACY_PERCENTILES_BY_DAY_SQL,
    "daily_distinct_pings": activity_sql.DAILY_DISTINCT_PINGS_SQL,
    "daily_active_devices": activity_sql.DAILY_ACTIVE_DEVICES_SQL,
    "device_daily_events": activity_sql.DEVICE_DAILY_EVENTS_SQL,
    "device_daily_events_raw": activity_sql.DEVICE_DAILY_EVENTS_RAW_SQL,
    "daily_active_devices_by_country": activity_sql.DAILY_ACTIVE_DEVICES_BY_COUNTRY_SQL,
    "hourly_active_devices": activity_sql.HOURLY_ACTIVE_DEVICES_SQL,
    "device_activity_summary": activity_sql.DEVICE_ACTIVITY_SUMMARY_SQL,
    "top_devices": activity_sql.TOP_DEVICES_SQL,
    "busiest_device_days": activity_sql.BUSIEST_DEVICE_DAYS_SQL,
    "device_events_per_day_stats": activity_sql.DEVICE_EVENTS_PER_DAY_STATS_SQL,
    "next_day_return": activity_sql.NEXT_DAY_RETURN_SQL,
    "rolling_7day_active_devices": activity_sql.ROLLING_7DAY_ACTIVE_DEVICES_SQL,
    "day_rule_conflicts": activity_sql.DAY_RULE_CONFLICTS_SQL,
    "device_lookup": activity_sql.DEVICE_LOOKUP_SQL,
    "normalize_pings": duplicates_sql.NORMALIZE_PINGS_SQL,
    "duplicate_groups": duplicates_sql.DUPLICATE_GROUPS_SQL,
    "duplicate_total": duplicates_sql.DUPLICATE_TOTAL_SQL,
    "dedupe_pings": duplicates_sql.DEDUPE_PINGS_SQL,
    "midnight_duplicate_groups": duplicates_sql.MIDNIGHT_DUPLICATE_GROUPS_SQL,
    "presence_flags": completeness_sql.PRESENCE_FLAGS_SQL,
    "column_completeness": completeness_sql.COLUMN_COMPLETENESS_SQL,
    "completeness_by_source": completeness_sql.COMPLETENESS_BY_SOURCE_SQL,
    "completeness_by_day": completeness_sql.COMPLETENESS_BY_DAY_SQL,
    "column_blank_rates": completeness_sql.COLUMN_BLANK_RATES_SQL,
    "invalid_time_by_source": quality_sql.INVALID_TIME_BY_SOURCE_SQL,
    "duplicate_rate_by_source": quality_sql.DUPLICATE_RATE_BY_SOURCE_SQL,
    "cross_source_duplicates": quality_sql.CROSS_SOURCE_DUPLICATES_SQL,
    "ping_quarantine": quality_sql.PING_QUARANTINE_SQL,
    "position_quality_by_source": quality_sql.POSITION_QUALITY_BY_SOURCE_SQL,
    "source_daily_volume": quality_sql.SOURCE_DAILY_VOLUME_SQL,
    "source_daily_volume_anomalies": quality_sql.SOURCE_DAILY_VOLUME_ANOMALIES_SQL,
    "identity_upsert": redelivery_sql.IDENTITY_UPSERT_SQL,
    "identity_insert_new": redelivery_sql.IDENTITY_INSERT_NEW_SQL,
    "redelivery_overlap": redelivery_sql.REDELIVERY_OVERLAP_SQL,
    "parquet_daily_sink": daily_store_sql.PARQUET_DAILY_SINK_SQL,
    "stored_day_range_read": daily_store_sql.STORED_DAY_RANGE_READ_SQL,
    "dedupe_daily_parquet": daily_store_sql.DEDUPE_DAILY_PARQUET_SQL,
    "redelivery_append": daily_store_sql.REDELIVERY_APPEND_SQL,
    "daily_partition_replace": daily_store_sql.DAILY_PARTITION_REPLACE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    expected = duck(sf001).execute(CASES[name]).fetchall()
    assert_same_rows(result.collect(), expected, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    if odd_dir is None:
        pytest.skip("no odd tables")
    result = getattr(jobs, name)(spark, odd_dir)
    expected = duck(odd_dir).execute(CASES[name]).fetchall()
    assert_same_rows(result.collect(), expected, name)
