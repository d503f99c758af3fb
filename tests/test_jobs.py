"""Whole jobs checked against their parts and against brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pingstats.plans import jobs
from pingstats.plans.ingest import manifest_data_lines
from tests.test_csv_feed import parse_line


def test_late_arrivals_match_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "feed_lines.parquet"))
    manifest = spark.read.parquet(os.path.join(sf001, "feed_manifest.parquet"))
    landed = {
        r.file_id: (r.source_id, r.us)
        for r in manifest.select("file_id", "source_id", F.unix_micros("received_at").alias("us")).collect()
    }
    per_file = {f: [0, 0, None] for f in landed}
    for r in manifest_data_lines(manifest, lines).where(~F.col("bad_line")).select("file_id", "line").collect():
        row, _ = parse_line(r.line)
        ts = row[5]
        stats = per_file[r.file_id]
        stats[0] += 1
        if ts is not None and -62135596800000 <= ts <= 253402300799999:
            if ts * 1000 < landed[r.file_id][1] - 48 * 3600 * 1_000_000:
                stats[1] += 1
            stats[2] = ts if stats[2] is None else min(stats[2], ts)
    report = jobs.late_arrival_report(spark, sf001)
    got = {
        r.file_id: (r.source_id, r.rows, r.late_rows, r.oldest_ms)
        for r in report.select("*", F.unix_millis("oldest_event").alias("oldest_ms")).collect()
    }
    expected = {f: (landed[f][0], s[0], s[1], s[2]) for f, s in per_file.items()}
    assert got == expected
