"""The whole audit job: ingest a CSV feed once, store it by day, then build the standard reports.

Reports are computed from the stored Parquet table, not from the CSV: the columnar
store lets each report read only the columns it needs. Each report is written as
its own Parquet table next to the store, so all of them stay available after the job.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingstats.operators.accuracy import accuracy_distribution
from pingstats.operators.activity import daily_distinct_pings, device_daily_events
from pingstats.operators.completeness import column_completeness
from pingstats.operators.duplicates import duplicate_groups
from pingstats.functions.time import UTC
from pingstats.plans.ingest import ingest_files, ingest_lines
from pingstats.schema import PING_COLUMNS
from pingstats.sources.daily_store import read_daily


def standard_reports(bands: DataFrame, tz: str = UTC) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The five standard reports, by name, each a function of the stored pings."""
    return {
        "duplicate_groups": lambda pings: duplicate_groups(pings, tz),
        "daily_distinct_pings": lambda pings: daily_distinct_pings(pings, tz),
        "column_completeness": column_completeness,
        "device_daily_events": lambda pings: device_daily_events(pings, tz),
        "accuracy_distribution": lambda pings: accuracy_distribution(pings, bands),
    }


def feed_audit(spark: SparkSession, lines: DataFrame, bands: DataFrame, work_dir: str, tz: str = UTC) -> DataFrame:
    """Run the audit over a line table; return (report, row_count), one row per report.

    Writes ``<work_dir>/store`` (the day-partitioned pings) and
    ``<work_dir>/reports/<name>`` for each report. Days follow ``tz`` (UTC by default).
    """
    store = posixpath.join(work_dir, "store")
    ingest_lines(lines, store, tz)
    return audit_store(spark, store, bands, work_dir, tz)


def audit_csv_files(
    spark: SparkSession, paths: str | list[str], bands: DataFrame, work_dir: str, tz: str = UTC
) -> DataFrame:
    """The same audit over headerless CSV files on shared storage."""
    store = posixpath.join(work_dir, "store")
    ingest_files(spark, paths, store, tz)
    return audit_store(spark, store, bands, work_dir, tz)


def audit_store(spark: SparkSession, store: str, bands: DataFrame, work_dir: str, tz: str = UTC) -> DataFrame:
    """Build the five standard reports from a stored table into ``<work_dir>/reports``."""
    stored = read_daily(spark, store).select(*PING_COLUMNS)
    reports = standard_reports(bands, tz)
    paths = {name: posixpath.join(work_dir, "reports", name) for name in reports}

    def write(name: str) -> None:
        reports[name](stored).write.mode("overwrite").parquet(paths[name])

    # The reports are independent jobs over the same store; submitting them together
    # lets the scheduler fill the cluster instead of running them one after another.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        for finished in [pool.submit(write, name) for name in reports]:
            finished.result()
    counts = [
        spark.read.parquet(paths[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name in reports
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
