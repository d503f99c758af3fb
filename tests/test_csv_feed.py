"""CSV feed parsing against a brute-force reader of the dialect, and an exact export round trip."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pingstats.plans.ingest import manifest_data_lines
from pingstats.schema import PING_FIELDS

_LONG = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WORDS = {"NaN": math.nan, "Inf": math.inf, "-Inf": -math.inf, "Infinity": math.inf, "-Infinity": -math.inf}


def split_fields(line: str) -> list[str | None]:
    """Comma-split outside double quotes; a backslash inside quotes escapes the next character."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                c = line[i]
                if c == "\\" and i + 1 < n:
                    buf.append(line[i + 1])
                    i += 2
                    continue
                if c == '"':
                    i += 1
                    break
                buf.append(c)
                i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            value = "".join(buf)
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j]
            i = j
        out.append(value if value != "" else None)
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def typed(text, kind):
    if text is None or kind == "string":
        return text, False
    if kind == "bigint":
        if _LONG.fullmatch(text) and -(2**63) <= int(text) < 2**63:
            return int(text), False
        return None, True
    if text in _WORDS:
        return _WORDS[text], False
    if _DOUBLE.fullmatch(text):
        return float(text), False
    return None, True


def parse_line(line: str):
    fields = split_fields(line)
    padded = (fields + [None] * 16)[:16]
    row, bad = [], len(fields) != 16
    for (name, dtype), text in zip(PING_FIELDS, padded):
        value, invalid = typed(text, dtype.simpleString())
        row.append(value)
        bad = bad or invalid
    return tuple(row), bad


def canon(row):
    return tuple(("nan" if isinstance(v, float) and math.isnan(v) else v) for v in row)


def key(row):
    return tuple(str(v) for v in row)


def brute_force_rows(lines):
    return sorted((canon(parse_line(r.line)[0]) for r in lines if r.line != ""), key=key)


def spark_rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=key)


@pytest.fixture(params=["sf0.01", "odd"])
def feed_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing folder")
    return path


def test_manifest_counts_match_brute_force(spark, feed_dir):
    lines = spark.read.parquet(os.path.join(feed_dir, "feed_lines.parquet"))
    manifest = spark.read.parquet(os.path.join(feed_dir, "feed_manifest.parquet"))
    got = {}
    for r in manifest_data_lines(manifest, lines).collect():
        c = got.setdefault(r.file_id, [0, 0])
        c[0] += 1
        c[1] += int(r.bad_line)
    headers = {m.file_id for m in manifest.collect() if m.has_header}
    all_lines = lines.collect()
    first = {}
    for r in all_lines:
        first[r.file_id] = min(first.get(r.file_id, r.line_no), r.line_no)
    expected = {}
    for r in all_lines:
        if (r.file_id in headers and r.line_no == first[r.file_id]) or r.line == "":
            continue
        c = expected.setdefault(r.file_id, [0, 0])
        c[0] += 1
        c[1] += int(parse_line(r.line)[1])
    assert got == expected


def test_manifest_ingest_reads_only_listed_files(spark, tmp_path):
    from pingstats.plans.ingest import manifest_ingest

    # Made-up files: 1 has a header and a short line, 2 has no lines, 3 is not listed.
    good = "d,aaid,1.0,2.0,5,1700000000000,,iOS,,,US,1,p,a,,g"
    lines = spark.createDataFrame(
        [(1, 1, "device_id,id_type"), (1, 2, good), (1, 3, "x,aaid"), (1, 4, ""), (3, 1, good)],
        "file_id long, line_no long, line string",
    )
    manifest = spark.createDataFrame(
        [(1, "a.csv", "1", True, 2), (2, "b.csv", "1", False, None)],
        "file_id long, file_name string, source_id string, has_header boolean, declared_rows long",
    )
    report = manifest_ingest(manifest, lines, str(tmp_path / "store"), str(tmp_path / "bad"))
    got = {r.file_id: (r.data_lines, r.good_rows, r.bad_rows, r.count_matches) for r in report.collect()}
    assert got == {1: (2, 1, 1, True), 2: (0, 0, 0, None)}
    assert spark.read.parquet(str(tmp_path / "store")).count() == 1
    assert [(r.file_id, r.line_no) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(1, 3)]


def test_audit_over_files_equals_audit_over_lines(spark, tmp_path, sf001):
    from pingstats.plans import audit

    lines = spark.read.parquet(os.path.join(sf001, "feed_lines.parquet"))
    bands = spark.read.parquet(os.path.join(sf001, "accuracy_bands.parquet"))
    folder = tmp_path / "files"
    folder.mkdir()
    for file_id in sorted(r.file_id for r in lines.select("file_id").distinct().collect()):
        text = "\n".join(r.line for r in lines.where(F.col("file_id") == file_id).orderBy("line_no").collect())
        (folder / f"f{file_id}.csv").write_text(text + "\n", encoding="utf-8")
    from_files = audit.audit_csv_files(spark, str(folder), bands, str(tmp_path / "a"))
    from_lines = audit.feed_audit(spark, lines, bands, str(tmp_path / "b"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_lines.collect()))
