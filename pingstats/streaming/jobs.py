"""Ready-to-run streaming jobs over a data folder: the ``pings`` table read as a stream.

Each job starts its streaming query with an available-now trigger (process every
file present, then stop), waits for it, and returns the report read from the sink.
Sinks and checkpoints go under a fresh folder inside ``spark.checkpoint.dir``; a
long-running deployment calls the ``start_*`` functions of
:mod:`pingstats.streaming.reports` with a processing-time trigger instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pingstats.session import new_work_dir
from pingstats.sources.tables import is_folder, read_table, table_path
from pingstats.streaming import reports


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return posixpath.join(work, "out"), posixpath.join(work, "checkpoint")


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, "pings")
    if is_folder(spark, path):
        return reports.read_ping_stream(spark, path)
    return reports.read_ping_stream(spark, data_dir, file_glob="pings.parquet")


def streaming_dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, passing on each identity once."""
    sink, checkpoint = _folders(spark, "streaming_dedupe_pings")
    reports.start_dedupe_pings(_pings(spark, data_dir), sink, checkpoint, available_now=True).awaitTermination()
    return reports.read_dedupe_pings(spark, sink)


def streaming_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, keeping rows per identity; report the repeated ones."""
    sink, checkpoint = _folders(spark, "streaming_duplicate_groups")
    reports.start_duplicate_groups(_pings(spark, data_dir), sink, checkpoint, available_now=True).awaitTermination()
    return reports.read_duplicate_groups(spark, sink)


def streaming_device_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, keeping each identity's earliest time; report per device and day."""
    sink, checkpoint = _folders(spark, "streaming_device_daily_events")
    reports.start_device_daily_events(
        _pings(spark, data_dir), sink, checkpoint, available_now=True
    ).awaitTermination()
    return reports.read_device_daily_events(spark, sink)


def streaming_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, keeping the distinct (day, device) pairs; report per day."""
    sink, checkpoint = _folders(spark, "streaming_daily_active_devices")
    reports.start_daily_active_devices(
        _pings(spark, data_dir), sink, checkpoint, available_now=True
    ).awaitTermination()
    return reports.read_daily_active_devices(spark, sink)


def streaming_accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, keeping rows per accuracy value with its band."""
    sink, checkpoint = _folders(spark, "streaming_accuracy_histogram")
    bands = read_table(spark, data_dir, "accuracy_bands")
    reports.start_accuracy_histogram(
        _pings(spark, data_dir), bands, sink, checkpoint, available_now=True
    ).awaitTermination()
    return reports.read_accuracy_histogram(spark, sink)


def streaming_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings, keeping non-null counts per column."""
    sink, checkpoint = _folders(spark, "streaming_column_completeness")
    reports.start_column_completeness(
        _pings(spark, data_dir), sink, checkpoint, available_now=True
    ).awaitTermination()
    return reports.read_column_completeness(spark, sink)


def streaming_watermarked_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pings; emit distinct devices per day once the day closes."""
    sink, checkpoint = _folders(spark, "streaming_watermarked_active_devices")
    reports.start_watermarked_active_devices(
        _pings(spark, data_dir), sink, checkpoint, available_now=True
    ).awaitTermination()
    return reports.read_watermarked_active_devices(spark, sink)
