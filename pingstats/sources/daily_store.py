"""The day-partitioned Parquet store of pings: ``<path>/date_partition=YYYY-MM-DD/``.

``date_partition`` is the up day (UTC date of the timestamp rounded up to a whole
second); rows without a valid time go to Spark's default null partition. Writers
rebalance rows by day before writing, so each day gets a few well-sized files rather
than one file per task per day.

A write commits through Spark's output committer: new files become visible only when
the job commits, and a ``_SUCCESS`` marker is written last. A run that dies before its
write stage leaves the previous table as it was; one that dies while writing leaves the
folder without a marker. :func:`read_daily` refuses a folder without the marker, so
readers see the last finished table or none, never part of a stopped run.

Jobs that rewrite days of a store (:func:`rewrite_days`) first write them whole to a folder inside the store that
readers don't see, and then put them in place. Every writer finishes a rewrite that was stopped in between before
it does anything else, so no order of stops, reruns and other writes loses or doubles a row. Until then a day that
was being put in place can be missing. Only one job may change a store at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingstats.functions.places import curve_place
from pingstats.functions.time import UTC, up_day
from pingstats.schema import PARTITION_COLUMN, PING_COLUMNS, PING_SCHEMA


# Declared, not inferred: a store may hold no rows, or only rows without a day.
_STORED_SCHEMA = T.StructType(
    [
        *PING_SCHEMA.fields,
        T.StructField("datetime", T.StringType()),
        T.StructField("round_latitude", T.DoubleType()),
        T.StructField("round_longitude", T.DoubleType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
    ]
)


def with_partition_day(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Add date_partition, the up day of each row (in ``tz``, UTC by default)."""
    return df.withColumn(PARTITION_COLUMN, up_day("timestamp", tz))


def _by_day(df: DataFrame) -> DataFrame:
    """Cluster rows by day before writing; adaptive execution splits an oversized day."""
    return df.hint("rebalance", PARTITION_COLUMN)


def _one_file_a_day(rows: DataFrame) -> DataFrame:
    """One task for each day reads the day's files, so that nothing is shuffled."""
    day = F.col(PARTITION_COLUMN)
    days = [row[0] for row in rows.select(day).distinct().collect()]  # one row a calendar day at most
    parts = [rows.where(day.isNull() if d is None else day == F.lit(d)).coalesce(1) for d in days]
    return reduce(DataFrame.unionAll, parts) if parts else rows


def _by_place(rows: DataFrame, shuffle: bool = True) -> DataFrame:
    """Rows of a day in the order of a curve that keeps nearby positions together; those without one come first.

    Ranges are cut by the timestamp too, so that a busy place is shared out."""
    curve = rows.withColumn("__place", curve_place(F.col("latitude"), F.col("longitude")))
    order = [PARTITION_COLUMN, "__place", "timestamp"]
    return (curve.repartitionByRange(*order) if shuffle else curve).sortWithinPartitions(*order).drop("__place")


#: Ways to lay out rewritten days, each with the folder where its days wait to be put in place.
MERGED, BALANCED, CLUSTERED = "_merged_days", "_rewritten_days", "_clustered_days"
_LAYOUTS: dict[str, Callable[[DataFrame], DataFrame]] = {MERGED: _one_file_a_day, BALANCED: _by_day, CLUSTERED: _by_place}
#: The same for days that wait laid out already: their files are copied without another shuffle.
_KEPT_LAYOUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    MERGED: _one_file_a_day,
    BALANCED: lambda rows: rows,
    CLUSTERED: lambda rows: _by_place(rows, shuffle=False),
}


def _write_days(rows: DataFrame, path: str, mode: str) -> None:
    """Overwrite the table, or with mode "dynamic" only the days in ``rows``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PARTITION_COLUMN).parquet(path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Put in place the days that a stopped rewrite has made ready; does nothing if there are none."""
    for layout, keep in _KEPT_LAYOUTS.items():
        ready = posixpath.join(path, layout)
        if not is_complete(spark, ready):
            continue
        rows = read_daily(spark, ready)
        if not rows.isEmpty():
            _write_days(keep(rows), path, "dynamic")
            _write_days(spark.createDataFrame([], rows.schema), ready, "static")


def rewrite_days(rows: DataFrame, path: str, layout: str = BALANCED) -> None:
    """Replace the days in ``rows``, which may be read from the store itself."""
    _write_days(_LAYOUTS[layout](rows), posixpath.join(path, layout), "static")
    finish_rewrite(rows.sparkSession, path)


def write_daily(df: DataFrame, path: str, columns: list[str] | None = None, tz: str = UTC) -> None:
    """Replace everything under ``path`` with ``df`` partitioned by up day.

    Static overwrite is set on the writer itself, so days absent from ``df`` are gone
    afterwards whatever the session's partition overwrite mode is.
    """
    cols = columns or PING_COLUMNS
    out = _by_day(with_partition_day(df.select(*cols), tz))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def replace_days(
    df: DataFrame, path: str, columns: list[str] | None = None, tz: str = UTC, laid_out: DataFrame | None = None
) -> None:
    """Replace only the days present in ``df`` (null day included); other days keep their files.

    ``laid_out`` are more rows of these days, read from a store: they lie by day already and are not shuffled.
    Dynamic partition overwrite: rerunning with the same batch gives the same table.
    """
    finish_rewrite(df.sparkSession, path)
    cols = columns or PING_COLUMNS
    out = _by_day(with_partition_day(df.select(*cols), tz))
    if laid_out is not None:
        out = out.unionByName(with_partition_day(laid_out.select(*cols), tz))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def append_days(df: DataFrame, path: str, columns: list[str] | None = None, tz: str = UTC) -> None:
    """Add ``df``'s rows under their days; existing files are left untouched."""
    finish_rewrite(df.sparkSession, path)
    cols = columns or PING_COLUMNS
    out = _by_day(with_partition_day(df.select(*cols), tz))
    out.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and how to make paths for it."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), new_path


def open_store(spark: SparkSession, path: str) -> None:
    """Create an empty store at ``path`` unless it holds one; fails on what a stopped write has left."""
    if is_complete(spark, path):
        return
    fs, new_path = _files(spark, path)
    if fs.exists(new_path(path)) and len(fs.listStatus(new_path(path))):
        raise FileExistsError(f"{path} holds files but no committed table")
    empty = spark.createDataFrame([], PING_SCHEMA)
    with_partition_day(empty).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def add_batch(df: DataFrame, path: str, name: str, tz: str = UTC) -> None:
    """Add ``df``'s rows under their days, once for each ``name``, however often a stopped run is repeated.

    The batch's files are written to a folder of that name and moved to their days one by one; the folder stays,
    empty, as a record."""
    spark = df.sparkSession
    finish_rewrite(spark, path)
    waiting = posixpath.join(path, "_batches", name)
    if not is_complete(spark, waiting):
        rows = _by_day(with_partition_day(df.select(*PING_COLUMNS), tz))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN).parquet(waiting)
    fs, new_path = _files(spark, path)
    for day in fs.listStatus(new_path(waiting)):
        if not day.isDirectory():
            continue
        target = new_path(path, day.getPath().getName())
        fs.mkdirs(target)
        for file in fs.listStatus(day.getPath()):
            if file.getPath().getName().startswith("part-") and not fs.rename(file.getPath(), new_path(target, file.getPath().getName())):
                raise OSError(f"can't move {file.getPath()} to {target}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its ``_SUCCESS`` marker exists)."""
    fs, new_path = _files(spark, path)
    return bool(fs.exists(new_path(path, "_SUCCESS")))


def read_daily(
    spark: SparkSession,
    path: str,
    start: date | str | None = None,
    end: date | str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read the stored table, optionally only the days from ``start`` to ``end`` inclusive.

    A day range becomes a partition filter, so only the folders of those days are
    listed and read; the null day is outside every range.
    """
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no committed table")
    df = spark.read.schema(_STORED_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(end).cast("date"))
    cols = columns or PING_COLUMNS
    return df.select(*cols, PARTITION_COLUMN)
