"""Ready-to-run jobs over a data folder holding one ``<table>.parquet`` per input table.

Every report job takes ``(spark, data_dir)`` and returns a DataFrame; two helpers,
:func:`upsert_store` and :func:`insert_new_into_store`, maintain an existing store
with a re-sent batch. The inputs are ``pings``, ``ping_redelivery`` (a later re-sent
batch), ``feed_manifest`` and ``feed_lines`` (the delivered CSV files and their lines)
and ``accuracy_bands``.
Jobs that store tables write them under a fresh folder inside the cluster's shared
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingstats.functions.time import up_day
from pingstats.operators import (
    accuracy,
    activity,
    approx,
    completeness,
    device_summaries,
    duplicates,
    movement,
    quality,
    reach,
    redelivery,
    supplier_trends,
    visits,
)
from pingstats.operators.normalize import normalize_pings as _normalize
from pingstats.plans import audit, curation, ingest, maintenance
from pingstats.schema import PARTITION_COLUMN, PING_COLUMNS
from pingstats.session import new_work_dir
from pingstats.sources import csv_feed, daily_store
from pingstats.sources.tables import read_pings, read_table

# The device of opted-out users: an all-zero advertising id.
OPTED_OUT_DEVICE = "00000000-0000-0000-0000-000000000000"


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pings(spark, data_dir, "pings")


def _redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pings(spark, data_dir, "ping_redelivery")


def _bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accuracy_bands")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_manifest")


# Accuracy ------------------------------------------------------------------------------


def accuracy_between_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per exact accuracy value in the closed range 26 to 50."""
    return accuracy.accuracy_between_counts(_pings(spark, data_dir), 26, 50, "26 to 50")


def accuracy_above_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per exact accuracy value above 501, NaN included."""
    return accuracy.accuracy_above_counts(_pings(spark, data_dir), 501, "over 501")


def accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per (band, exact accuracy value) over the band table."""
    return accuracy.accuracy_histogram(_pings(spark, data_dir), _bands(spark, data_dir))


def accuracy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy histogram with each row's share of all pings."""
    return accuracy.accuracy_share(_pings(spark, data_dir), _bands(spark, data_dir))


def accuracy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy histogram with shares and a running share within each band."""
    return accuracy.accuracy_distribution(_pings(spark, data_dir), _bands(spark, data_dir))


def accuracy_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per band, empty bands included, plus the pings in no band."""
    return accuracy.accuracy_band_totals(_pings(spark, data_dir), _bands(spark, data_dir))


def unbanded_accuracy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy values that fall in no band, with their ping counts."""
    return accuracy.unbanded_accuracy_values(_pings(spark, data_dir), _bands(spark, data_dir))


def accuracy_bands_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per supplier and accuracy band."""
    return accuracy.accuracy_bands_by_source(_pings(spark, data_dir), _bands(spark, data_dir))


def accuracy_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th accuracy percentile per day."""
    return accuracy.accuracy_percentiles_by_day(_pings(spark, data_dir))


# Activity ------------------------------------------------------------------------------


def daily_distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (device, position, second) pings per day."""
    return activity.daily_distinct_pings(_pings(spark, data_dir))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per day."""
    return activity.daily_active_devices(_pings(spark, data_dir))


def device_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated pings per device per day, newest day first."""
    return activity.device_daily_events(_pings(spark, data_dir))


def device_daily_events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pings per device per day, newest day first."""
    return activity.device_daily_events_raw(_pings(spark, data_dir))


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per day and hour of the day."""
    return activity.hourly_active_devices(_pings(spark, data_dir))


def daily_active_devices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per day and cleaned country code."""
    return activity.daily_active_devices_by_country(_pings(spark, data_dir))


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: pings, active days, first and last valid ping time."""
    return activity.device_activity_summary(_pings(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices with the most pings."""
    return activity.top_devices(_pings(spark, data_dir), 20)


def busiest_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred busiest device-days by deduplicated pings."""
    return activity.busiest_device_days(_pings(spark, data_dir), 100)


def device_events_per_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: devices, deduplicated pings, and the largest and median per-device count."""
    return activity.device_events_per_day_stats(_pings(spark, data_dir))


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of active devices active again the next day."""
    return activity.next_day_return(_pings(spark, data_dir))


def rolling_7day_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct devices active in the seven days ending that day."""
    return activity.rolling_7day_active_devices(_pings(spark, data_dir), 7)


def day_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, pings whose rounded-up and truncated days differ."""
    return activity.day_rule_conflicts(_pings(spark, data_dir))


def device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping of the opted-out (all-zero) device id."""
    return activity.device_lookup(_pings(spark, data_dir), OPTED_OUT_DEVICE)


# Estimates -----------------------------------------------------------------------------


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per day (HyperLogLog++)."""
    return approx.approx_daily_active_devices(_pings(spark, data_dir))


def approx_daily_distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (device, position, second) pings per day."""
    return approx.approx_daily_distinct_pings(_pings(spark, data_dir))


def approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th accuracy percentile per day."""
    return approx.approx_accuracy_quantiles(_pings(spark, data_dir))


def approx_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices sending at least one percent of all pings, with their counts."""
    return approx.approx_top_devices(_pings(spark, data_dir), 0.01)


def approx_source_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per supplier."""
    return approx.approx_source_active_devices(_pings(spark, data_dir))


# Duplicates and normalization ----------------------------------------------------------


def normalize_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings with their datetime text and coordinates rounded to four decimals."""
    return _normalize(_pings(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping identities held by two or more rows, with their row counts."""
    return duplicates.duplicate_groups(_pings(spark, data_dir))


def duplicate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows in repeated identities, first copies included; null when none repeat."""
    return duplicates.duplicate_total(_pings(spark, data_dir))


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per identity, the earliest."""
    return duplicates.dedupe_pings(_pings(spark, data_dir))


def midnight_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated identities whose rows fall on different truncated days."""
    return duplicates.midnight_duplicate_groups(_pings(spark, data_dir))


# Completeness and quality --------------------------------------------------------------


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell replaced by 1 when it holds a value, 0 when null."""
    return completeness.presence_flags(_pings(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of non-null cells per column, as text, in one row."""
    return completeness.column_completeness(_pings(spark, data_dir))


def completeness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null cells per supplier and column."""
    return completeness.completeness_by_source(_pings(spark, data_dir))


def completeness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null cells per day and column."""
    return completeness.completeness_by_day(_pings(spark, data_dir))


def column_blank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blank strings and NaN per column."""
    return completeness.column_blank_rates(_pings(spark, data_dir))


def duplicate_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, rows repeating an identity it already sent."""
    return quality.duplicate_rate_by_source(_pings(spark, data_dir))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of suppliers, the identities both delivered."""
    return quality.cross_source_duplicates(_pings(spark, data_dir))


def invalid_time_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, pings with a missing or impossible timestamp."""
    return quality.invalid_time_by_source(_pings(spark, data_dir))


def position_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, pings with missing, placeholder, out-of-range or valid positions."""
    return quality.position_quality_by_source(_pings(spark, data_dir))


def source_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and day: rows, devices, identities and repeated rows."""
    return quality.source_daily_volume(_pings(spark, data_dir))


def source_daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and day, rows against the trailing seven-day median, with an anomaly flag."""
    return quality.source_daily_volume_anomalies(_pings(spark, data_dir))


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every ping; store valid rows by day and failing rows with their reason; read both back."""
    work = new_work_dir(spark, "ping_quarantine")
    store, held = posixpath.join(work, "store"), posixpath.join(work, "quarantine")
    tagged = quality.quarantine_reason(_pings(spark, data_dir))
    daily_store.write_daily(tagged.where(F.col("reason").isNull()), store)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(held)
    valid = daily_store.read_daily(spark, store).select(*PING_COLUMNS, F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(spark.read.parquet(held).select(*PING_COLUMNS, "reason"))


# Feed ingest ---------------------------------------------------------------------------


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines parsed into typed pings; header lines read as data."""
    return csv_feed.parse_feed_lines(_lines(spark, data_dir))


def csv_ingest_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines parsed into typed pings after each file's first line."""
    return csv_feed.parse_feed_lines_skip_header(_lines(spark, data_dir))


def csv_to_daily_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed once and store it by day, replacing the destination; read it back."""
    store = posixpath.join(new_work_dir(spark, "csv_to_daily_parquet"), "store")
    ingest.ingest_lines(_lines(spark, data_dir), store)
    return daily_store.read_daily(spark, store)


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the manifest's files: skip flagged headers, store good rows, quarantine bad lines, count per file."""
    work = new_work_dir(spark, "manifest_ingest")
    return ingest.manifest_ingest(
        _manifest(spark, data_dir),
        _lines(spark, data_dir),
        posixpath.join(work, "store"),
        posixpath.join(work, "quarantine"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, pings that happened more than two days before it landed."""
    return ingest.late_arrival_report(_manifest(spark, data_dir), _lines(spark, data_dir), 48)


def day_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how its rows arrive over the days around it, to know when a day's figures are final."""
    return ingest.day_settling(_manifest(spark, data_dir), _lines(spark, data_dir))


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, store it by day, and build the five standard reports from the store."""
    return audit.feed_audit(
        spark, _lines(spark, data_dir), _bands(spark, data_dir), new_work_dir(spark, "feed_audit")
    )


def pings_to_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pings as feed CSV files and read them back."""
    out = posixpath.join(new_work_dir(spark, "pings_to_csv_feed"), "csv")
    csv_feed.write_csv_feed(_pings(spark, data_dir), out)
    return csv_feed.read_csv_export(spark, out)


# The day-partitioned store -------------------------------------------------------------


def parquet_daily_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, replacing the destination; read them back."""
    store = posixpath.join(new_work_dir(spark, "parquet_daily_sink"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    return daily_store.read_daily(spark, store)


def stored_day_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, then read only 2026-03-10 to 2026-03-16."""
    store = posixpath.join(new_work_dir(spark, "stored_day_range_read"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    return daily_store.read_daily(spark, store, "2026-03-10", "2026-03-16")


def dedupe_daily_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated pings by day; read them back."""
    store = posixpath.join(new_work_dir(spark, "dedupe_daily_parquet"), "store")
    daily_store.write_daily(duplicates.dedupe_pings(_pings(spark, data_dir)), store)
    return daily_store.read_daily(spark, store)


def redelivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, append the re-sent batch as it is; read back."""
    store = posixpath.join(new_work_dir(spark, "redelivery_append"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    daily_store.append_days(_redelivery(spark, data_dir), store)
    return daily_store.read_daily(spark, store)


def daily_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, replace the days the re-sent batch covers; read back."""
    store = posixpath.join(new_work_dir(spark, "daily_partition_replace"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    daily_store.replace_days(_redelivery(spark, data_dir), store)
    return daily_store.read_daily(spark, store)


def redelivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, re-sent pings that repeat a stored row, change a known identity, or are new."""
    return redelivery.redelivery_overlap(_pings(spark, data_dir), _redelivery(spark, data_dir))


def _stored_days_of(spark: SparkSession, store: str, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows of the days the batch covers, the null day included.

    The batch's days, at most one row per calendar day, are fetched first: as values in the
    filter they keep Spark from opening the folders of other days.
    """
    days = [row["day"] for row in batch.select(up_day("timestamp").alias("day")).distinct().collect()]
    day = F.col(PARTITION_COLUMN)
    covered = day.isin([d for d in days if d is not None])
    return daily_store.read_daily(spark, store, columns=columns).where(covered | day.isNull() if None in days else covered)


def upsert_store(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge ``batch`` into a store of deduplicated pings (the 16 ping columns by day);
    the batch wins per identity.

    Only the days the batch covers are read and rewritten, and only rows that share their
    identity with another row are shuffled. Dynamic partition overwrite writes
    the new day folders to a staging area and swaps them in only when the job commits,
    after every task has finished reading the old ones, so the days can be read and
    replaced in one pass; a rerun with the same batch gives the same table.
    """
    daily_store.finish_rewrite(spark, store)
    stored = _stored_days_of(spark, store, batch, PING_COLUMNS)
    repeated, others = redelivery.split_stored(stored.select(*PING_COLUMNS), batch)
    daily_store.replace_days(redelivery.upsert_by_identity(repeated, batch), store, laid_out=others)


def insert_new_into_store(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append to the store the batch rows whose identity it lacks; return the rows appended.

    The new rows are checkpointed before the append, so the returned rows stay what was
    appended and a rerun with the same batch appends nothing.
    """
    daily_store.finish_rewrite(spark, store)
    stored = _stored_days_of(spark, store, batch, PING_COLUMNS)
    fresh = redelivery.new_identities(stored.select(*PING_COLUMNS), batch).checkpoint(eager=True)
    daily_store.append_days(fresh, store)
    return fresh


def identity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated pings, merge the re-sent batch by identity (the batch wins); read back."""
    store = posixpath.join(new_work_dir(spark, "identity_upsert"), "store")
    daily_store.write_daily(duplicates.dedupe_pings(_pings(spark, data_dir), few_repeats=True), store)
    upsert_store(spark, store, _redelivery(spark, data_dir))
    return _normalize(daily_store.read_daily(spark, store))


def identity_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings, append re-sent pings whose identity is new; return the rows appended."""
    store = posixpath.join(new_work_dir(spark, "identity_insert_new"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    return insert_new_into_store(spark, store, _redelivery(spark, data_dir))


def device_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, erase the devices whose re-sent rows carry a location context; read back."""
    store = posixpath.join(new_work_dir(spark, "device_erasure"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    requests = _redelivery(spark, data_dir).where(F.col("location_context").isNotNull())
    maintenance.erase_devices(spark, store, requests.select("device_id"))
    return daily_store.read_daily(spark, store)


def daily_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, append the re-sent batch, merge each day's small files; read back."""
    store = posixpath.join(new_work_dir(spark, "daily_store_compaction"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    daily_store.append_days(_redelivery(spark, data_dir), store)
    maintenance.compact_days(spark, store)
    return daily_store.read_daily(spark, store)


def store_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pings by day, sort each day by place, and read those from latitude 35 to 45 and longitude -100 to -80."""
    store = posixpath.join(new_work_dir(spark, "store_clustering"), "store")
    daily_store.write_daily(_pings(spark, data_dir), store)
    maintenance.cluster_days(spark, store)
    return maintenance.read_area(spark, store, (35.0, 45.0), (-100.0, -80.0))


# Movement and places -------------------------------------------------------------------


def device_dwell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, runs of pings no more than 30 minutes apart."""
    return movement.device_dwell_sessions(_pings(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, moves too fast to be real."""
    return movement.impossible_travel(_pings(spark, data_dir))


def geohash_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, pings whose geohash doesn't hold their coordinates."""
    return movement.geohash_mismatch_rate(_pings(spark, data_dir))


def footfall_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish devices per day and place, ten at least in each, as a table; read it back."""
    out = posixpath.join(new_work_dir(spark, "footfall_cells"), "published")
    movement.footfall_cells(_pings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def private_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish blurred device counts per day and place of about five kilometres, as a table; read it back."""
    out = posixpath.join(new_work_dir(spark, "private_footfall"), "published")
    movement.private_footfall(_pings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def source_marginal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers in the order of the devices each adds."""
    return reach.source_marginal_reach(_pings(spark, data_dir))


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and pings per day within 250 m of each position that the feed itself reports as a venue."""
    pings = _pings(spark, data_dir)
    venues = pings.where("device_id is not null and startswith(location_context, 'venue:')").where(up_day("timestamp").isNotNull())
    return visits.site_visits(pings, venues)


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between areas of about five kilometres."""
    return visits.trip_flows(_pings(spark, data_dir))


def device_reach_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily device summaries per supplier; estimate from them the devices of a week, a fortnight and a month."""
    path = posixpath.join(new_work_dir(spark, "device_reach_by_range"), "summaries")
    device_summaries.store_summaries(_pings(spark, data_dir), path)
    ranges = [(date(2026, 3, 1), date(2026, 3, 7)), (date(2026, 3, 5), date(2026, 3, 18)), (date(2026, 3, 1), date(2026, 3, 31))]
    return device_summaries.reach_by_range(spark, path, ranges)


# Trends and exports --------------------------------------------------------------------


def supplier_accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and day, how far its accuracy values differ from its four weeks before."""
    return supplier_trends.supplier_accuracy_drift(_pings(spark, data_dir))


def supplier_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, its stretches of steady daily volume from 2026-01-30 to 2026-03-30."""
    return supplier_trends.supplier_volume_shifts(_pings(spark, data_dir), date(2026, 1, 30), date(2026, 3, 30))


def curated_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mend pings, quarantine unusable ones, store the rest by day, one per identity; read them back."""
    work = new_work_dir(spark, "curated_daily_store")
    store = posixpath.join(work, "store")
    curation.curate_pings(_pings(spark, data_dir), store, posixpath.join(work, "quarantine"))
    return daily_store.read_daily(spark, store)


def pseudonymized_export(spark: SparkSession, data_dir: str, key: str = "test key") -> DataFrame:
    """Export pings without device ids, addresses or exact places; read them back. Give a secret key of your own."""
    out = posixpath.join(new_work_dir(spark, "pseudonymized_export"), "export")
    curation.pseudonymized_pings(_pings(spark, data_dir), key.encode()).write.parquet(out)
    return spark.read.parquet(out)
