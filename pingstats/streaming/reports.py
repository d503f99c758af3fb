"""Structured Streaming reports over a stream of pings.

Each report is a stateful streaming query whose state lives in its checkpoint
folder, so a stopped query resumes where it left off without counting a row twice.
Queries in append mode write to Spark's file sink, which commits each batch exactly
once through its own log. Queries in update mode pass each batch's changed groups to
``foreachBatch``, which writes them to a log folder named by the batch id and
overwrites it if the batch is replayed after a failure. Every logged value only
grows (counts) or only shrinks (earliest timestamps), so the current result is the
largest or smallest logged value per group. Every ``SNAPSHOT_EVERY`` batches the
log is folded into a snapshot, also named by batch id; the ``read_*`` functions
combine the latest committed snapshot with the batches logged after it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pingstats.functions.time import cut_day, seconds_to_date, up_day
from pingstats.functions.values import percent_text
from pingstats.operators.accuracy import VALUE, band_join
from pingstats.operators.normalize import finish_identity, with_identity_key
from pingstats.schema import IDENTITY_COLUMNS, IDENTITY_KEY, NORMALIZED_COLUMNS, PING_COLUMNS, PING_SCHEMA

BATCH = "batch_id"


def _unique(name: str) -> str:
    """A query name unique to this start, so the same report can run twice at once."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def read_ping_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pings arriving as Parquet files under ``path`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(PING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Every this many batches the update log is folded into a snapshot, so that reading a
# report touches the latest snapshot and the batches after it, not the whole history.
SNAPSHOT_EVERY = 20


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), jvm


def _committed(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Ids of the committed ``<name>=<id>`` sub-folders of ``folder``."""
    fs, jvm = _hadoop(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, f"{name}=*/_SUCCESS"))
    return sorted(int(st.getPath().getParent().getName().split("=", 1)[1]) for st in (found or []))


def _current(
    spark: SparkSession,
    sink: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    upto: int | None = None,
) -> DataFrame:
    """The combined state: the latest snapshot (before ``upto``) plus the logged batches
    after it (up to ``upto``), folded with ``combine``."""
    snapshots = [i for i in _committed(spark, posixpath.join(sink, "snapshot"), "at") if upto is None or i < upto]
    base = snapshots[-1] if snapshots else -1
    logged = [i for i in _committed(spark, posixpath.join(sink, "log"), BATCH) if i > base and (upto is None or i <= upto)]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(posixpath.join(sink, "snapshot", f"at={base}")))
    if logged:
        parts.append(spark.read.parquet(*[posixpath.join(sink, "log", f"{BATCH}={i}") for i in logged]))
    if not parts:
        return combine(spark.createDataFrame([], schema))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return combine(rows)


def _log_updates(
    sink: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] | None,
    snapshot_every: int,
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(posixpath.join(sink, "log", f"{BATCH}={batch_id}"))
        if batch_id > 0 and batch_id % snapshot_every == 0:
            state = _current(batch.sparkSession, sink, schema, combine, upto=batch_id)
            state.write.mode("overwrite").parquet(posixpath.join(sink, "snapshot", f"at={batch_id}"))

    return write


def _start_update_log(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    name: str,
    available_now: bool,
    interval: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .queryName(_unique(name))
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_updates(sink, schema, combine, prepare, snapshot_every))
    )
    return _trigger(writer, available_now, interval).start()


def _start_append(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    name: str,
    available_now: bool,
    interval: str,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").queryName(_unique(name)).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer.format("parquet"), available_now, interval).start(sink)


# Distinct identities ---------------------------------------------------------------------


def start_dedupe_pings(
    pings: DataFrame, sink: str, checkpoint: str, available_now: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Pass on the first row seen of every identity; later repeats are dropped.

    The set of identities already passed on is the query's state, so a restart
    neither repeats nor loses one. Output rows carry the 16 ping columns and the
    normalized ones, appended to a Parquet folder.
    """
    first = with_identity_key(pings.select(*PING_COLUMNS)).dropDuplicates(IDENTITY_KEY)
    rows = finish_identity(first).select(*PING_COLUMNS, *NORMALIZED_COLUMNS)
    return _start_append(rows, sink, checkpoint, "dedupe_pings", available_now, interval)


def read_dedupe_pings(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*PING_COLUMNS, *NORMALIZED_COLUMNS)


# Duplicate groups ------------------------------------------------------------------------

_COUNTS_SCHEMA = "device_id string, round_latitude double, round_longitude double, up_seconds bigint, count bigint"


def _latest_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*IDENTITY_KEY).agg(F.max("count").alias("count"))


def start_duplicate_groups(
    pings: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep rows per identity; each batch logs the repeated identities whose count changed."""
    counts = with_identity_key(pings).groupBy(*IDENTITY_KEY).agg(F.count(F.lit(1)).alias("count"))
    return _start_update_log(
        counts, sink, checkpoint, "duplicate_groups", available_now, interval,
        _COUNTS_SCHEMA, _latest_counts, prepare=lambda batch: batch.where("count > 1"), snapshot_every=snapshot_every,
    )


def read_duplicate_groups(spark: SparkSession, sink: str) -> DataFrame:
    """Identities currently held by two or more rows, with their row counts."""
    latest = _current(spark, sink, _COUNTS_SCHEMA, _latest_counts)
    return finish_identity(latest).select(*IDENTITY_COLUMNS, "count")


# Deduplicated events per device per day --------------------------------------------------

_FIRSTS_SCHEMA = "device_id string, round_latitude double, round_longitude double, up_seconds bigint, timestamp bigint"


def _earliest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*IDENTITY_KEY).agg(F.min("timestamp").alias("timestamp"))


def start_device_daily_events(
    pings: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep each identity's earliest timestamp; each batch logs the identities whose earliest time moved."""
    firsts = with_identity_key(pings).groupBy(*IDENTITY_KEY).agg(F.min("timestamp").alias("timestamp"))
    return _start_update_log(
        firsts, sink, checkpoint, "device_daily_events", available_now, interval,
        _FIRSTS_SCHEMA, _earliest_times, snapshot_every=snapshot_every,
    )


def read_device_daily_events(spark: SparkSession, sink: str) -> DataFrame:
    """Deduplicated pings per (device, cut day) from the current earliest time of every identity."""
    kept = _current(spark, sink, _FIRSTS_SCHEMA, _earliest_times)
    return kept.groupBy("device_id", cut_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("count_event")
    ).select("device_id", "count_event", "day")


# Active devices per day ------------------------------------------------------------------


def start_daily_active_devices(
    pings: DataFrame, sink: str, checkpoint: str, available_now: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the distinct (up day, device) pairs; each batch appends the pairs first seen in it.

    No watermark: a late ping for an old day still counts. A day whose rows all lack
    a device keeps one (day, null) pair so that the day is reported with 0 devices.
    """
    pairs = pings.select(up_day("timestamp").alias("day"), "device_id").dropDuplicates(["day", "device_id"])
    return _start_append(pairs, sink, checkpoint, "daily_active_devices", available_now, interval)


def read_daily_active_devices(spark: SparkSession, sink: str) -> DataFrame:
    pairs = spark.read.parquet(sink)
    return pairs.groupBy("day").agg(F.count("device_id").alias("num_deviceid_perday"))


# Accuracy histogram ----------------------------------------------------------------------

_HISTOGRAM_SCHEMA = "ha_range_name string, horizontal_accuracy double, total_events_ha bigint"


def _latest_histogram(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ha_range_name", VALUE).agg(F.max("total_events_ha").alias("total_events_ha"))


def start_accuracy_histogram(
    pings: DataFrame,
    bands: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep rows per accuracy value; each batch logs its changed values with their bands.

    The band table is static; it is applied to each batch's changed values inside
    ``foreachBatch`` with :func:`pingstats.operators.accuracy.band_join`.
    """
    counts = pings.groupBy(VALUE).agg(F.count(F.lit(1)).alias("total_events_ha"))

    def banded(batch: DataFrame) -> DataFrame:
        return band_join(batch, bands).select("ha_range_name", VALUE, "total_events_ha")

    return _start_update_log(
        counts, sink, checkpoint, "accuracy_histogram", available_now, interval,
        _HISTOGRAM_SCHEMA, _latest_histogram, prepare=banded, snapshot_every=snapshot_every,
    )


def read_accuracy_histogram(spark: SparkSession, sink: str) -> DataFrame:
    return _current(spark, sink, _HISTOGRAM_SCHEMA, _latest_histogram)


# Column completeness ---------------------------------------------------------------------


def _totals_schema(columns: list[str]) -> str:
    return "rows bigint, " + ", ".join(f"n_{c} bigint" for c in columns)


def _latest_totals(columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.agg(F.max("rows").alias("rows"), *[F.max(f"n_{c}").alias(f"n_{c}") for c in columns])

    return combine


def start_column_completeness(
    pings: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the row count and the non-null count of every column; each batch logs the new totals."""
    columns = pings.columns
    totals = pings.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"n_{c}") for c in columns])
    return _start_update_log(
        totals, sink, checkpoint, "column_completeness", available_now, interval,
        _totals_schema(columns), _latest_totals(columns), snapshot_every=snapshot_every,
    )


def read_column_completeness(spark: SparkSession, sink: str, columns: list[str] | None = None) -> DataFrame:
    """One row of percentage_<column> texts from the latest totals."""
    cols = columns or PING_COLUMNS
    latest = _current(spark, sink, _totals_schema(cols), _latest_totals(cols))
    return latest.select(
        *[
            percent_text(F.try_divide(F.col(f"n_{c}"), F.col("rows")) * F.lit(100.0)).alias(f"percentage_{c}")
            for c in cols
        ]
    )


# Active devices per day with a lateness allowance ----------------------------------------


def start_watermarked_active_devices(
    pings: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "2 days",
    max_future: str = "1 day",
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Distinct devices per UTC day, each day emitted once it closes.

    A day closes when the watermark (the latest event time seen, minus ``lateness``)
    passes its end; pings arriving for a closed day are dropped, and the state of
    closed days is freed. Pings stamped more than ``max_future`` after the batch's
    processing time are dropped as invalid, so a wrong clock cannot close every day
    at once. Appends (day, active_devices) rows to a Parquet folder.
    """
    event_time = F.timestamp_millis(
        F.when(F.col("timestamp").between(-62_135_596_800_000, 253_402_300_799_999), F.col("timestamp"))
    )
    events = (
        pings.select("device_id", event_time.alias("event_time"))
        .where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
        .where(F.col("event_time") <= F.current_timestamp() + F.expr(f"INTERVAL {max_future}"))
        .withWatermark("event_time", lateness)
    )
    per_device_day = events.groupBy(F.window("event_time", "1 day").alias("w"), "device_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_day = per_device_day.groupBy(F.window(F.window_time("w"), "1 day").alias("day_window")).agg(
        F.count(F.lit(1)).alias("active_devices")
    )
    rows = per_day.select(seconds_to_date(F.unix_seconds(F.col("day_window.start"))).alias("day"), "active_devices")
    return _start_append(rows, sink, checkpoint, "watermarked_active_devices", available_now, interval)


def read_watermarked_active_devices(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("day", "active_devices")
