"""Hand-built pings with known answers: day rules, rounding ties, null keys, band edges."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pingstats.operators import accuracy, activity, completeness, quality
from pingstats.operators.normalize import normalize_pings

M = 1710028800000  # 2024-03-10 00:00:00 UTC
D9, D10 = dt.date(2024, 3, 9), dt.date(2024, 3, 10)

BANDS = [
    ("0 to 5", 0, 5),
    ("6 to 10", 6, 10),
    ("11 to 25", 11, 25),
    ("26 to 50", 26, 50),
    ("51 to 100", 51, 100),
    ("101 to 500", 101, 500),
    ("over 501", 501, None),
]


@pytest.fixture
def bands(spark):
    return spark.createDataFrame(BANDS, "ha_range string, low_bound int, high_bound int")


@pytest.fixture
def boundary(pings_of):
    """Ten rows around midnight, on grid-cell ties, band edges and null keys."""
    rows = [
        ("a", 1.00001, 2.0, 0.0, M - 3_600_000),
        ("a", 1.00004, 2.0, 5.0, M - 3_600_000),
        ("a", 1.00005, 2.0, 5.5, M - 3_600_000),
        ("b", 3.0, 4.0, 6.0, M - 500),
        ("b", 3.0, 4.0, 10.0, M),
        ("b", 3.0, 4.0, 500.0, M + 1),
        (None, 5.0, 6.0, 501.0, M + 60_000),
        (None, 5.0, 6.0, 501.5, M + 60_000),
        ("c", None, 8.0, None, M + 60_000),
        ("c", 7.0, -8.00005, -1.0, None),
    ]
    return pings_of(
        [
            dict(
                device_id=d, latitude=lat, longitude=lon, horizontal_accuracy=ha, timestamp=ts,
                id_type="aaid", source_id="1", country="US",
            )
            for d, lat, lon, ha, ts in rows
        ]
    )


@pytest.fixture
def seven(pings_of):
    """Seven pings of four devices on 2024-03-09 UTC, one exact copy, one missing id_type."""
    rows = [
        ("dev-a", "aaid", 10.12341, 20.54322, 46.0, 1709998200000),
        ("dev-b", "aaid", 11.22223, 21.3333, 22.0, 1710027000000),
        ("dev-c", "aaid", 12.5, 22.5, 31.0, 1710012600000),
        ("dev-c", "aaid", 12.5, 22.5, 31.0, 1710012600000),
        ("dev-d", None, 12.5, 22.5, 31.0, 1710012600000),
        ("dev-d", "other", 13.5, 22.5, 31.0, 1710012600000),
        ("dev-d", "other", 13.5, 22.5, 31.0, 1709998200000),
    ]
    filler = dict(device_os="iOS", country="US", source_id="7", publisher_id="p", app_id="x", geohash="g")
    return pings_of(
        [
            dict(device_id=d, id_type=t, latitude=la, longitude=lo, horizontal_accuracy=h, timestamp=ts, **filler)
            for d, t, la, lo, h, ts in rows
        ]
    )


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_normalize_rounds_half_away_from_zero_and_up_to_the_second(boundary):
    rows = {(r.latitude, r.longitude): r for r in normalize_pings(boundary).collect()}
    assert rows[(1.00001, 2.0)].round_latitude == 1.0
    assert rows[(1.00004, 2.0)].round_latitude == 1.0
    assert rows[(1.00005, 2.0)].round_latitude == 1.0001
    assert rows[(7.0, -8.00005)].round_longitude == -8.0001
    assert rows[(7.0, -8.00005)].datetime is None
    texts = sorted(r.datetime for r in normalize_pings(boundary).collect() if r.device_id == "b")
    assert texts == ["2024-03-10 00:00:00", "2024-03-10 00:00:00", "2024-03-10 00:00:01"]


def test_shortest_text_rounding(pings_of):
    df = pings_of([dict(latitude=48.97915, longitude=float("nan")), dict(latitude=-0.0, longitude=None)])
    rows = normalize_pings(df).collect()
    assert rows[0].round_latitude == 48.9792 and math.isnan(rows[0].round_longitude)
    assert rows[1].round_latitude == 0.0 and rows[1].round_longitude is None


def test_out_of_range_timestamps_keep_the_row(pings_of):
    df = pings_of(
        [
            dict(device_id="u", timestamp=1_773_867_825_000_000),  # microseconds by mistake
            dict(device_id="s", timestamp=1_773_867_825),  # seconds by mistake
            dict(device_id="n", timestamp=-1500),
        ]
    )
    rows = {r.device_id: r.datetime for r in normalize_pings(df).collect()}
    assert rows == {"u": None, "s": "1970-01-21 12:44:28", "n": "1969-12-31 23:59:59"}
    cut = {r.device_id: r.day for r in activity.device_daily_events_raw(df).collect()}
    assert cut == {"u": None, "s": dt.date(1970, 1, 21), "n": dt.date(1969, 12, 31)}


def test_daily_counts_on_boundary_rows(boundary):
    assert as_set(activity.daily_distinct_pings(boundary), "day", "num_deviceid_perday") == {
        (D9, 3), (D10, 2), (None, 0)
    }
    assert as_set(activity.daily_active_devices(boundary), "day", "num_deviceid_perday") == {
        (D9, 1), (D10, 2), (None, 1)
    }


def test_device_daily_events_both_ways(boundary):
    deduped = as_set(activity.device_daily_events(boundary), "day", "device_id", "count_event")
    assert deduped == {(D10, None, 1), (D10, "b", 1), (D10, "c", 1), (D9, "a", 2), (D9, "b", 1), (None, "c", 1)}
    raw = as_set(activity.device_daily_events_raw(boundary), "day", "device_id", "count_event")
    assert raw == {(D10, None, 2), (D10, "b", 2), (D10, "c", 1), (D9, "a", 3), (D9, "b", 1), (None, "c", 1)}
    ordered = [r.day for r in activity.device_daily_events(boundary).collect()]
    assert ordered == sorted([d for d in ordered if d], reverse=True) + [None]


def test_results_do_not_depend_on_session_zone(spark, seven, boundary):
    before = [sorted(map(tuple, f(boundary).collect()), key=str) for f in (normalize_pings, activity.device_daily_events)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        after = [sorted(map(tuple, f(boundary).collect()), key=str) for f in (normalize_pings, activity.device_daily_events)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_accuracy_distribution_on_band_edges(boundary, bands):
    rows = accuracy.accuracy_distribution(boundary, bands).collect()
    got = sorted((r.horizontal_accuracy, r.total_events_ha, r.percentage, r.cumulative) for r in rows)
    assert got == [
        (0.0, 1, 10.0, 10.0), (5.0, 1, 10.0, 20.0), (6.0, 1, 10.0, 10.0),
        (10.0, 1, 10.0, 20.0), (500.0, 1, 10.0, 10.0), (501.5, 1, 10.0, 10.0),
    ]
    unbanded = as_set(accuracy.unbanded_accuracy_values(boundary, bands), "horizontal_accuracy", "rows")
    assert unbanded == {(5.5, 1), (501.0, 1), (-1.0, 1), (None, 1)}
    totals = as_set(accuracy.accuracy_band_totals(boundary, bands), "ha_range_name", "events")
    assert totals == {
        ("0 to 5", 2), ("6 to 10", 2), ("11 to 25", 0), ("26 to 50", 0), ("51 to 100", 0),
        ("101 to 500", 1), ("over 501", 1), (None, 4),
    }


def test_nan_is_in_the_open_band_and_zero_signs_merge(pings_of, bands):
    df = pings_of([dict(horizontal_accuracy=float("nan")), dict(horizontal_accuracy=0.0), dict(horizontal_accuracy=-0.0)])
    rows = accuracy.accuracy_histogram(df, bands).collect()
    by_band = {(r.ha_range_name, "nan" if math.isnan(r.horizontal_accuracy) else r.horizontal_accuracy): r.total_events_ha for r in rows}
    assert by_band == {("over 501", "nan"): 1, ("0 to 5", 0.0): 2}
    above = accuracy.accuracy_above_counts(df).collect()
    assert len(above) == 1 and math.isnan(above[0].horizontal_accuracy)
    assert accuracy.accuracy_between_counts(df, 0, 5, "0 to 5").first().total_events_ha == 2


def test_overlapping_bands_are_rejected(spark, seven):
    bad = spark.createDataFrame([("x", 0, 10), ("y", 5, 20)], "ha_range string, low_bound int, high_bound int")
    with pytest.raises(ValueError):
        accuracy.accuracy_histogram(seven, bad)


def test_exact_percentiles(pings_of):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, None, float("nan")]
    df = pings_of([dict(horizontal_accuracy=v, timestamp=M) for v in values])
    row = accuracy.accuracy_percentiles_by_day(df).first()
    assert (row.n, row.p50, row.p90, row.p99) == (10, 5.0, 9.0, 10.0)


def test_completeness_on_odd_names_and_empty_input(spark):
    df = spark.createDataFrame([("x", None), ("", 1.0)], "`a b` string, `c.d` double")
    flags = completeness.presence_flags(df)
    assert flags.columns == ["a b", "c.d"] and sorted(map(tuple, flags.collect())) == [(1, 0), (1, 1)]
    assert completeness.column_completeness(df).first().asDict() == {
        "percentage_a b": "100.0 %", "percentage_c.d": "50.0 %"
    }
    empty = completeness.column_completeness(df.where(F.lit(False))).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_blank_rates_count_unicode_white_space(pings_of):
    # Made-up values: an empty string, white space only (tab, no-break space), and text.
    df = pings_of([dict(country=""), dict(country="\t "), dict(country=" US"), dict(horizontal_accuracy=float("nan"))])
    rows = {r.column_name: r for r in completeness.column_blank_rates(df).collect()}
    assert (rows["country"].blank_count, rows["country"].null_count) == (2, 1)
    assert rows["horizontal_accuracy"].nan_count == 1 and rows["latitude"].blank_count == 0


def test_quarantine_rules_in_order(pings_of):
    df = pings_of(
        [
            dict(device_id=" ", timestamp=None, latitude=1.0, longitude=1.0),
            dict(device_id="x", timestamp=10**16, latitude=1.0, longitude=1.0),
            dict(device_id="x", timestamp=1000, latitude=91.25, longitude=1.0),
            dict(device_id="x", timestamp=1000, latitude=float("nan"), longitude=1.0),
            dict(device_id="x", timestamp=1000, latitude=-90.0, longitude=180.0),
        ]
    )
    reasons = [r.reason for r in quality.quarantine_reason(df).collect()]
    assert reasons == ["no_device", "bad_time", "bad_position", "bad_position", None]


def test_cross_source_pairs_match_brute_force(pings_of):
    rows = []
    for ident in range(6):
        for src in ["1", "2", "3", "10"][: 1 + ident % 4]:
            rows.append(dict(device_id=f"d{ident}", latitude=1.0, longitude=2.0, timestamp=1000 * ident, source_id=src))
    rows.append(dict(device_id="d0", latitude=1.0, longitude=2.0, timestamp=0, source_id=None))
    got = as_set(quality.cross_source_duplicates(pings_of(rows)), "source_a", "source_b", "shared_identities")
    sets = {}
    for r in rows:
        if r["source_id"] is not None:
            sets.setdefault(r["device_id"], set()).add(r["source_id"])
    expected = {}
    for s in sets.values():
        for a in s:
            for b in s:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == {(a, b, n) for (a, b), n in expected.items()}


def test_rolling_and_return(pings_of):
    day = 86_400_000
    rows = [dict(device_id="x", timestamp=M + k * day) for k in (0, 1, 3)]
    rows += [dict(device_id="y", timestamp=M), dict(device_id=None, timestamp=M + 10 * day)]
    df = pings_of(rows)

    def d(k):
        return D10 + dt.timedelta(days=k)

    assert as_set(activity.rolling_7day_active_devices(df), "day", "active_devices_7d") == {
        (d(0), 2), (d(1), 2), (d(3), 2), (d(10), 0)
    }
    assert as_set(activity.next_day_return(df), "day", "active_devices", "returning_devices") == {
        (d(0), 2, 1), (d(1), 1, 0), (d(3), 1, 0)
    }


def _every_band(values, bands, how="inner"):
    """Test each value against each band."""
    every = bands.selectExpr("ha_range AS ha_range_name", "double(low_bound) AS low", "double(high_bound) AS high")
    inside = "CASE WHEN high IS NULL THEN horizontal_accuracy > low ELSE horizontal_accuracy BETWEEN low AND high END"
    return values.join(every, F.expr(inside), how)


@pytest.mark.parametrize(
    "report",
    ["accuracy_histogram", "accuracy_distribution", "accuracy_band_totals", "unbanded_accuracy_values", "accuracy_bands_by_source"],
)
def test_binned_join_equals_testing_every_band(spark, monkeypatch, sf001, bands, boundary, report):
    pings = spark.read.parquet(f"{sf001}/pings.parquet").unionByName(boundary)
    fn = getattr(accuracy, report)
    binned_rows = fn(pings, bands).collect()
    monkeypatch.setattr(accuracy, "band_join", _every_band)
    assert sorted(map(str, binned_rows)) == sorted(map(str, fn(pings, bands).collect()))


def test_binned_join_with_many_narrow_bands(spark, monkeypatch, pings_of):
    # Bands [10k, 10k + 4] for k = 0..399 and an open band above 5000; values hit edges and gaps.
    rows = [(f"b{k:03d}", 10 * k, 10 * k + 4) for k in range(400)] + [("open", 5000, None)]
    many = spark.createDataFrame(rows, "ha_range string, low_bound int, high_bound int")
    values = [0.0, 4.0, 4.5, 5.0, 9.99, 10.0, 3994.0, 3995.0, 5000.0, 5000.5, float("nan"), -1.0, None]
    df = pings_of([dict(horizontal_accuracy=v) for v in values])
    got = accuracy.accuracy_histogram(df, many).collect()
    monkeypatch.setattr(accuracy, "band_join", _every_band)
    expected = accuracy.accuracy_histogram(df, many).collect()
    monkeypatch.undo()
    assert sorted(map(str, got)) == sorted(map(str, expected))
    labels = {("nan" if math.isnan(r.horizontal_accuracy) else r.horizontal_accuracy): r.ha_range_name for r in got}
    assert labels == {0.0: "b000", 4.0: "b000", 10.0: "b001", 3994.0: "b399", 5000.5: "open", "nan": "open"}
    overlapping = spark.createDataFrame(rows + [("clash", 3, 11)], "ha_range string, low_bound int, high_bound int")
    with pytest.raises(ValueError):
        accuracy.accuracy_histogram(df, overlapping)


def test_which_bands_may_meet(spark, pings_of):
    df = pings_of([dict(horizontal_accuracy=v) for v in (0.0, 500.0, 500.5, 7.0)])

    def labels(*rows):
        table = spark.createDataFrame(rows, "ha_range string, low_bound int, high_bound int")
        return as_set(accuracy.accuracy_histogram(df, table), "ha_range_name", "horizontal_accuracy")

    # An open band starts just above the closed band's upper bound.
    assert labels(("a", 0, 500), ("b", 500, None)) == {("a", 0.0), ("a", 7.0), ("a", 500.0), ("b", 500.5)}
    # One label may have several bands; a band may be a single value.
    assert labels(("a", 0, 0), ("a", 7, 7)) == {("a", 0.0), ("a", 7.0)}
    for clash in (
        [("a", 0, 5), ("b", 5, 10)],
        [("a", 0, 10), ("a", 5, 20)],
        [("a", 5, None), ("a", 9, None)],
        [("a", 0, 501), ("b", 500, None)],
    ):
        with pytest.raises(ValueError):
            labels(*clash)


def test_standard_bands_are_the_default(spark, seven, bands):
    with_table = sorted(map(tuple, accuracy.accuracy_distribution(seven, bands).collect()))
    default = sorted(map(tuple, accuracy.accuracy_distribution(seven).collect()))
    assert default == with_table == [
        ("11 to 25", 22.0, 1, 14.285714285714286, 14.285714285714286),
        ("26 to 50", 31.0, 5, 71.42857142857143, 71.42857142857143),
        ("26 to 50", 46.0, 1, 14.285714285714286, 85.71428571428571),
    ]
    missing = spark.createDataFrame([("x", None, 5)], "ha_range string, low_bound int, high_bound int")
    with pytest.raises(ValueError):
        accuracy.accuracy_histogram(seven, missing)


def test_fast_rounding_equals_decimal_rounding(spark):
    from pingstats.functions.values import round4

    # Random coordinates, exact .00005 ties on the 0.0001 grid, signs, zeros and specials.
    uniform = spark.range(200000).select((F.rand(11) * 360 - 180).alias("x"))
    ties = spark.range(200000).select((F.floor(F.rand(5) * 3600000) / 20000 + F.lit(0.00005) - 90).alias("x"))
    specials = spark.createDataFrame(
        [(v,) for v in [0.0, -0.0, -0.00004, 0.00005, -0.00005, 1e12, -1e12, float("inf"), float("nan"), None]], "x double"
    )
    large = spark.range(50000).select((F.floor(F.rand(9) * 1e11) / 100000 + F.lit(0.000005)).alias("x"))
    values = uniform.unionByName(ties).unionByName(specials).unionByName(large)
    exact, fast = F.round("x", 4), round4(F.col("x"))
    same = exact.eqNullSafe(fast) | (F.isnan(exact) & F.isnan(fast))
    assert values.where(~same).count() == 0
    assert values.where(fast.eqNullSafe(F.lit(-0.0)) & (F.hex(fast) != F.hex(F.lit(0.0)))).count() == 0


def test_hourly_devices_use_the_rounded_up_second(pings_of):
    df = pings_of(
        [
            dict(device_id="a", timestamp=M - 500),
            dict(device_id="b", timestamp=M + 5 * 3_600_000 - 1),
            dict(device_id="b", timestamp=M + 5 * 3_600_000 + 1),
            dict(device_id=None, timestamp=None),
        ]
    )
    got = as_set(activity.hourly_active_devices(df), "day", "hour", "active_devices")
    assert got == {(D10, 0, 1), (D10, 5, 1), (None, None, 0)}


def test_volume_anomalies_against_the_days_before(pings_of):
    day = 86_400_000
    counts = {0: 10, 1: 20, 2: 100, 10: 5}
    rows = [dict(source_id="s", timestamp=M + k * day + i) for k, n in counts.items() for i in range(n)]
    got = {
        (r.day - D10).days: (r.rows, r.trailing_median, r.anomaly)
        for r in quality.source_daily_volume_anomalies(pings_of(rows)).collect()
    }
    assert got == {0: (10, None, None), 1: (20, 10.0, False), 2: (100, 15.0, True), 10: (5, None, None)}


def test_silent_days_are_volume_anomalies(pings_of):
    day = 86_400_000
    # Supplier a falls silent on the 12th; b delivers every other day up to the 30th.
    rows = [dict(source_id="a", timestamp=M + d * day) for d in (0, 1) for _ in range(5)]
    rows += [dict(source_id="b", timestamp=M + d * day) for d in range(0, 20, 2)]
    found = {(r.source_id, (r.day - D10).days): (r.rows, r.trailing_median, r.anomaly) for r in quality.source_daily_volume_anomalies(pings_of(rows)).collect()}
    assert {d: v for (s, d), v in found.items() if s == "a" and d > 1} == {d: (0, 5.0, True) for d in (2, 4, 6, 8)}
    assert found["b", 1] == (0, 1.0, True) and ("b", 3) not in found and found["b", 18] == (1, 1.0, False)
