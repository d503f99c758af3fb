"""Ingest jobs: CSV feed to the day-partitioned Parquet store, with manifest checks.

A feed arrives as CSV files; here it is given as a line table (file_id, line_no,
line) holding each file's lines, or as files on shared storage. Each line is parsed
once. Stores are written through :mod:`pingstats.sources.daily_store`, whose
commits are atomic, so a stopped run leaves nothing a reader would take for a table
and rerunning the job replaces whatever the stopped run wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingstats.functions.time import UTC, millis_to_timestamp, seconds_to_date, up_day, valid_millis
from pingstats.session import new_work_dir
from pingstats.sources.csv_feed import parse_feed_lines, parse_lines, read_csv_files
from pingstats.sources.daily_store import write_daily


def ingest_lines(lines: DataFrame, store_path: str, tz: str = UTC) -> None:
    """Parse a line table once and replace the store at ``store_path`` with its rows.

    Header lines are parsed as data; rows are stored without deduplication, under
    their up day in ``tz`` (UTC by default).
    """
    write_daily(parse_feed_lines(lines), store_path, tz=tz)


def ingest_files(
    spark: SparkSession, paths: str | list[str], store_path: str, tz: str = UTC, skip_header: bool = False
) -> None:
    """Parse feed files once and replace the store at ``store_path`` with their rows."""
    write_daily(read_csv_files(spark, paths, skip_header), store_path, tz=tz)


def manifest_data_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The data lines of the manifest's files, parsed, with file_id, line_no, line and bad_line.

    Only files the manifest lists are read. A file's first line is dropped when the
    manifest flags a header; empty lines are dropped. The header lines to drop are found per file with an aggregate and removed
    with an anti join on the unique (file_id, line_no) key.
    """
    listed = lines.join(manifest.select("file_id"), "file_id", "left_semi")
    flagged = manifest.where(F.col("has_header")).select("file_id")
    headers = (
        listed.join(flagged, "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"))
    )
    data = listed.join(headers, ["file_id", "line_no"], "left_anti")
    return parse_lines(data, keep=["file_id", "line_no", "line"])


def manifest_ingest(manifest: DataFrame, lines: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Store good rows by day, quarantine bad lines, and report line counts per manifest file.

    Bad lines (wrong field count, or an invalid non-empty number) go to
    ``quarantine_path`` with file_id, line_no and their text. The parsed lines are
    first written to the shared work folder; the store, the quarantine and the counts
    are made from there, so each line is parsed once, even if an executor is lost.
    Returns one row per manifest file, files without lines included.
    """
    spark = lines.sparkSession
    work = posixpath.join(new_work_dir(spark, "manifest-ingest"), "lines")
    # Only a bad line's text is needed again.
    text = F.when(F.col("bad_line"), F.col("line"))
    manifest_data_lines(manifest, lines).withColumn("line", text).write.parquet(work)
    parsed = spark.read.parquet(work)
    write_daily(parsed.where(~F.col("bad_line")), store_path)
    bad = parsed.where(F.col("bad_line")).select("file_id", "line_no", "line")
    bad.write.mode("overwrite").parquet(quarantine_path)
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("bad_line")).alias("good_rows"),
        F.count_if(F.col("bad_line")).alias("bad_rows"),
    )
    return (
        manifest.select("file_id", "declared_rows")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("good_rows", F.lit(0)).alias("good_rows"),
            F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
            "declared_rows",
        )
        .withColumn("count_matches", F.col("declared_rows") == F.col("data_lines"))
    )


def late_arrival_report(manifest: DataFrame, lines: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per manifest file: good rows, rows that happened more than ``lateness_hours`` before
    the file landed, and the earliest valid event instant among its rows.

    The per-row test needs the file's landing time, so rows meet the manifest in a
    join on file_id; adaptive execution broadcasts the manifest when it is small and
    splits an oversized file's rows otherwise.
    """
    good = manifest_data_lines(manifest, lines).where(~F.col("bad_line"))
    millis = valid_millis("timestamp")
    landed = manifest.select("file_id", "source_id", F.unix_micros("received_at").alias("__landed"))
    limit_micros = F.lit(lateness_hours * 3600 * 1_000_000)
    rows = good.select("file_id", millis.alias("__ms")).join(landed.select("file_id", "__landed"), "file_id")
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__ms") * 1000 < F.col("__landed") - limit_micros).alias("late_rows"),
        F.min("__ms").alias("__oldest"),
    )
    return (
        landed.join(per_file, "file_id", "left")
        .select(
            "file_id",
            "source_id",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
            millis_to_timestamp(F.col("__oldest")).alias("oldest_event"),
        )
    )


def day_settling(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per up day and delay in days, the rows that arrived with it, and the share that had arrived by then.

    The delay is the UTC date on which a row's file landed minus the row's day; it is negative for rows dated after
    their arrival. Good rows with a valid time count, repeats included. Rows are counted per file and day before
    they meet the manifest."""
    good = manifest_data_lines(manifest, lines).where(~F.col("bad_line"))
    counts = good.groupBy("file_id", up_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    landed = seconds_to_date(F.floor(F.unix_micros("received_at") / 1_000_000))
    delays = counts.join(manifest.select("file_id", landed.alias("landed")), "file_id")
    rows = delays.groupBy("day", F.datediff("landed", "day").alias("delay_days")).agg(F.sum("n").alias("rows"))
    whole = Window.partitionBy("day")
    so_far = F.sum("rows").over(whole.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("arrived_share", so_far / F.sum("rows").over(whole))


__all__ = [
    "day_settling",
    "ingest_files",
    "ingest_lines",
    "late_arrival_report",
    "manifest_data_lines",
    "manifest_ingest",
]
