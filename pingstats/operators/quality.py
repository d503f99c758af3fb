"""Feed quality checks: validity rules, invalid times and duplicate rates per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingstats.functions.time import is_invalid_time, seconds_to_date, up_day
from pingstats.functions.values import trim_space
from pingstats.operators.normalize import with_identity_key
from pingstats.schema import IDENTITY_KEY, PING_COLUMNS

# Validity rules, in the order they are tested.
RULES = ("no_device", "bad_time", "bad_position")


def quarantine_reason(df: DataFrame) -> DataFrame:
    """The 16 columns plus ``reason``: the first failed rule, or null when the row is valid.

    no_device: device id null or blank; bad_time: timestamp null or outside years
    1-9999; bad_position: a coordinate null or NaN, or out of [-90, 90] / [-180, 180].
    """
    lat, lon, ts = F.col("latitude"), F.col("longitude"), F.col("timestamp")
    no_device = F.col("device_id").isNull() | (trim_space(F.col("device_id")) == "")
    bad_time = ts.isNull() | is_invalid_time(ts)
    bad_position = (
        lat.isNull()
        | lon.isNull()
        | F.isnan(lat)
        | F.isnan(lon)
        | ~lat.between(-90.0, 90.0)
        | ~lon.between(-180.0, 180.0)
    )
    reason = (
        F.when(no_device, F.lit(RULES[0]))
        .when(bad_time, F.lit(RULES[1]))
        .when(bad_position, F.lit(RULES[2]))
    )
    return df.select(*PING_COLUMNS, reason.alias("reason"))


def invalid_time_by_source(df: DataFrame) -> DataFrame:
    """Per supplier (null one group): rows, null timestamps and timestamps outside years 1-9999."""
    ts = F.col("timestamp")
    return df.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("null_timestamp"),
        F.count_if(is_invalid_time(ts)).alias("invalid_timestamp"),
    )


def duplicate_rate_by_source(df: DataFrame) -> DataFrame:
    """Per supplier: rows, distinct identities (nulls equal), repeated rows and their share.

    Two aggregations: (supplier, identity) counts, then per supplier. Nulls in the
    identity group together, which a distinct count would not do.
    """
    per_identity = (
        with_identity_key(df).groupBy("source_id", *IDENTITY_KEY).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_identity.groupBy("source_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_identities"))
        .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_identities"))
        .withColumn("duplicate_share", F.col("duplicate_rows") / F.col("rows"))
    )


def cross_source_duplicates(df: DataFrame) -> DataFrame:
    """Per unordered pair of suppliers, the identities both delivered.

    Few identities have two suppliers. They are found first, by the least and greatest hash
    of the supplier, which aggregates without sorting; only their rows go on.
    These identities are then reduced to their sorted set of suppliers; identical sets are
    then counted together, and only each distinct set is expanded into its supplier
    pairs. The expansion therefore grows with the number of distinct supplier sets,
    not with the number of identities or rows.
    """
    rows = with_identity_key(df).where(F.col("source_id").isNotNull()).select(*IDENTITY_KEY, "source_id")
    supplier = F.xxhash64("source_id")
    several = rows.groupBy(*IDENTITY_KEY).agg(F.min(supplier).alias("lo"), F.max(supplier).alias("hi")).where("lo < hi")
    # A hash of the identity is enough here: a chance match only lets rows of one supplier through.
    identity = F.xxhash64(*IDENTITY_KEY).alias("identity")
    sets = (
        rows.select("*", identity)
        .join(several.select(identity), "identity", "left_semi")
        .groupBy(*IDENTITY_KEY)
        .agg(F.sort_array(F.collect_set("source_id")).alias("sources"))
        .where(F.size("sources") >= 2)
        .groupBy("sources")
        .agg(F.count(F.lit(1)).alias("identities"))
    )
    pairs = sets.select(
        "identities",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("sources") - 1),
                    lambda i: F.transform(
                        F.slice("sources", i + 1, F.size("sources")),
                        lambda b: F.struct(F.element_at("sources", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.a").alias("source_a"), F.col("pair.b").alias("source_b")).agg(
        F.sum("identities").cast("bigint").alias("shared_identities")
    )


def position_quality_by_source(df: DataFrame) -> DataFrame:
    """Per supplier (null one group), rows by the quality of their position.

    Each row is counted once, in the first class that applies: missing_position (a
    coordinate null or NaN), null_island (both coordinates exactly 0, a common
    placeholder), out_of_range (latitude outside [-90, 90] or longitude outside
    [-180, 180]), otherwise valid_position. The classes sum to rows.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    island = ~missing & (lat == 0) & (lon == 0)
    outside = ~missing & ~island & (~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0))
    return df.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_position"),
        F.count_if(island).alias("null_island"),
        F.count_if(outside).alias("out_of_range"),
        F.count_if(~missing & ~island & ~outside).alias("valid_position"),
    )


def source_daily_volume(df: DataFrame) -> DataFrame:
    """Per supplier and up day (nulls one group each): rows, distinct devices, distinct
    identities (nulls equal) and the rows that repeat an identity.

    Rows are first counted per (supplier, identity); an identity fixes its up day and
    its device, so the second aggregation yields all four figures.
    """
    per_identity = (
        with_identity_key(df)
        .groupBy("source_id", *IDENTITY_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", seconds_to_date(F.col("up_seconds")))
    )
    return (
        per_identity.groupBy("source_id", "day")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct("device_id").alias("devices"),
            F.count(F.lit(1)).alias("distinct_identities"),
        )
        .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_identities"))
    )


def source_daily_volume_anomalies(df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Per known supplier and up day, rows against the median of its daily rows over the
    seven calendar days before; flagged when above ``factor`` times that median or
    below it divided by ``factor``. Days without earlier data have a null median and flag.

    A day without rows is reported with 0 if the supplier delivered in the seven days before it and any supplier
    delivered on it, so an outage is flagged for its first week. Such days don't count in later medians.

    Rows are counted per (supplier, day) first, so each supplier's window holds one row
    per day it delivered, however many pings it sent.
    """
    daily = (
        df.select("source_id", up_day("timestamp").alias("day"))
        .where(F.col("source_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("source_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    expected = daily.select("source_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda i: F.date_add("day", i))).alias("day"))
    silent = expected.distinct().join(daily.select("day").distinct(), "day", "left_semi").withColumn("rows", F.lit(0).cast("bigint"))
    daily = daily.unionByName(silent).groupBy("source_id", "day").agg(F.sum("rows").alias("rows"))
    before = Window.partitionBy("source_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    # The frame holds at most seven daily counts; their median is read off the sorted list.
    window_rows = F.sort_array(F.collect_list(F.when(F.col("rows") > 0, F.col("rows"))).over(before))
    n = F.size(window_rows)
    middle = F.element_at(window_rows, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(window_rows, F.floor(n / 2 + 1).cast("int"))
    median = F.when(n == 0, F.lit(None)).when(n % 2 == 1, middle.cast("double")).otherwise((middle + upper) / 2.0)
    return daily.withColumn("trailing_median", median.cast("double")).withColumn(
        "anomaly",
        (F.col("rows") > F.col("trailing_median") * factor) | (F.col("rows") * factor < F.col("trailing_median")),
    )
