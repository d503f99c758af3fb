"""Distribution of location accuracy (horizontal_accuracy) over labelled bands.

Bands come from a band table (ha_range, low_bound, high_bound), by default the
standard bands (:data:`STANDARD_BANDS`): a value is in a
closed band when low_bound <= value <= high_bound and in an open band (null
high_bound) when value > low_bound. Spark orders NaN above every number, so NaN
falls in the open band and in no closed band. Nulls, negatives and gaps fall in
no band. Grouping treats 0.0 and -0.0 as one value.

Plan shape: the pings are first aggregated to one row per distinct accuracy value
(hash aggregate, combined map-side), which is small next to the pings. Only those
value rows meet the band table, in an equi-join on value bins (:func:`band_join`). The total row count N comes from the same value aggregate
through a scalar subquery, so the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingstats.functions.time import up_day
from pingstats.operators.ordered import double_bucket, running_total

VALUE = "horizontal_accuracy"

# The bin of the open band.
OPEN_BIN = -1

# The standard accuracy bands, in metres: (label, low bound, high bound); the last is
# open above its low bound.
STANDARD_BANDS = [
    ("0 to 5", 0, 5),
    ("6 to 10", 6, 10),
    ("11 to 25", 11, 25),
    ("26 to 50", 26, 50),
    ("51 to 100", 51, 100),
    ("101 to 500", 101, 500),
    ("over 501", 501, None),
]


def standard_bands(spark) -> DataFrame:
    """The standard bands as a band table (ha_range, low_bound, high_bound)."""
    return spark.createDataFrame(STANDARD_BANDS, "ha_range string, low_bound int, high_bound int")


def _band_columns(bands: DataFrame) -> DataFrame:
    return bands.select(
        F.col("ha_range").alias("ha_range_name"),
        F.col("low_bound").cast("double").alias("low"),
        F.col("high_bound").cast("double").alias("high"),
    )


def in_band(value: Column, low: Column, high: Column) -> Column:
    """Band membership: closed [low, high], or open (value > low) when high is null."""
    return F.when(high.isNull(), value > low).otherwise((value >= low) & (value <= high))


def _binned_bands(bands: DataFrame) -> tuple[DataFrame, Column]:
    """The bands by bin (``__at``), and the bin of an accuracy value.

    Closed bands are spread over bins of equal width, four times as many as there are
    bands, so there are at most about six rows per band; the open band has a bin of its
    own. Raises ValueError for a band without a label or low bound, and for two bands,
    of whatever labels, that share a value. An open band does not hold its low bound,
    so it may start at a closed band's upper bound.
    """
    b = _band_columns(bands)
    is_open = F.col("high").isNull()
    is_closed = F.col("low") <= F.col("high")
    seen = b.agg(
        F.count_if(F.col("low").isNull() | F.col("ha_range_name").isNull()).alias("bad"),
        F.count_if(is_open).alias("n_open"),
        F.min(F.when(is_open, F.col("low"))).alias("above"),
        F.count_if(is_closed).alias("n_closed"),
        F.min(F.when(is_closed, F.col("low"))).alias("lo"),
        F.max(F.when(is_closed, F.col("high"))).alias("hi"),
        F.sum(F.when(is_closed, F.col("high") - F.col("low"))).alias("covered"),
    ).first()
    if seen.bad:
        raise ValueError("every accuracy band needs a label and a low bound")
    span = seen.hi - seen.lo if seen.n_closed else 0.0
    beyond = seen.n_open == 1 and seen.n_closed > 0 and seen.hi > seen.above
    if seen.n_open > 1 or beyond or (seen.n_closed and seen.covered > span * (1 + 1e-9)):
        raise ValueError("accuracy bands overlap")

    lo, width = seen.lo or 0.0, span / (4 * max(1, seen.n_closed)) or 1.0

    def bin_of(value: Column) -> Column:
        return F.floor((value - F.lit(lo)) / F.lit(width))

    open_bin = F.lit(OPEN_BIN).cast("bigint")
    bins = F.when(is_open, F.array(open_bin)).when(is_closed, F.sequence(bin_of(F.col("low")), bin_of(F.col("high"))))
    binned = b.withColumn("__at", F.explode(bins))
    before = F.lag("high").over(Window.partitionBy("__at").orderBy("low", "high"))
    if not binned.withColumn("__before", before).where(F.col("__before") >= F.col("low")).isEmpty():
        raise ValueError("accuracy bands overlap")
    place = F.when(F.col(VALUE) > F.lit(seen.above).cast("double"), open_bin)
    place = place.when(F.col(VALUE).between(F.lit(seen.lo).cast("double"), F.lit(seen.hi).cast("double")), bin_of(F.col(VALUE)))
    return binned, place


def band_join(values: DataFrame, bands: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Rows of ``values`` (distinct rows holding horizontal_accuracy) with their band.

    ``how`` is "inner" (banded rows only), "left" (every row, ha_range_name null when
    in no band) or "left_anti" (rows in no band). Values and bands meet in an equi-join
    on a value bin plus the exact range test, whatever the band table's size; Spark
    broadcasts the bands when they are small.
    """
    binned, place = _binned_bands(bands if bands is not None else standard_bands(values.sparkSession))
    same_bin = F.col("__bin") == F.col("__at")
    inside = in_band(F.col(VALUE), F.col("low"), F.col("high"))
    return values.withColumn("__bin", place).join(binned, same_bin & inside, how).drop("__bin", "__at")


def value_counts(df: DataFrame, value: str = VALUE) -> DataFrame:
    """Rows per distinct accuracy value, null being one value."""
    return df.groupBy(F.col(value).alias(VALUE)).agg(F.count(F.lit(1)).alias("total_events_ha"))


def accuracy_between_counts(df: DataFrame, low: float = 26, high: float = 50, label: str = "26 to 50") -> DataFrame:
    """Rows per distinct value within the closed range [low, high]; null and NaN never qualify."""
    v = F.col(VALUE)
    picked = df.where(v.between(F.lit(low), F.lit(high)) & ~F.isnan(v))
    return value_counts(picked).select(F.lit(label).alias("ha_range"), VALUE, "total_events_ha")


def accuracy_above_counts(df: DataFrame, threshold: float = 501, label: str = "over 501") -> DataFrame:
    """Rows per distinct value strictly above ``threshold``; NaN qualifies, null does not."""
    picked = df.where(F.col(VALUE) > F.lit(threshold))
    return value_counts(picked).select(F.lit(label).alias("ha_range"), VALUE, "total_events_ha")


def accuracy_histogram(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Rows per (band, distinct value); empty bands give no row."""
    return band_join(value_counts(df), bands).select("ha_range_name", VALUE, "total_events_ha")


def _total_rows(values: DataFrame) -> Column:
    """All input rows, as a scalar subquery over the value aggregate."""
    return values.select(F.sum("total_events_ha")).scalar()


def accuracy_share(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """The histogram plus each row's share of all input rows, total_events_ha * 100.0 / N."""
    values = value_counts(df)
    n = _total_rows(values)
    return (
        band_join(values, bands)
        .select("ha_range_name", VALUE, "total_events_ha")
        .withColumn("percentage", F.col("total_events_ha") * F.lit(100.0) / n)
    )


def accuracy_distribution(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """The share report plus a running share within each band, values ascending (NaN last).

    The running sum adds integer counts and divides once. It works on one row per
    distinct value of a band, not one per ping, and runs in parallel over buckets of
    values (see :mod:`pingstats.operators.ordered`) rather than one task per band.
    """
    values = value_counts(df)
    n = _total_rows(values)
    banded = band_join(values, bands).select("ha_range_name", VALUE, "total_events_ha")
    running = running_total(
        banded, ["ha_range_name"], VALUE, "total_events_ha", double_bucket(F.col(VALUE)), "__running"
    )
    return running.select(
        "ha_range_name",
        VALUE,
        "total_events_ha",
        (F.col("total_events_ha") * F.lit(100.0) / n).alias("percentage"),
        (F.col("__running") * F.lit(100.0) / n).alias("cumulative"),
    )


def accuracy_band_totals(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Rows per band, empty bands included, plus a null-named row for rows in no band."""
    values = value_counts(df)
    n = _total_rows(values)
    per_band = (
        band_join(values, bands, "left")
        .groupBy(F.col("ha_range_name").alias("band"))
        .agg(F.sum("total_events_ha").alias("events"))
    )
    names = _band_columns(bands if bands is not None else standard_bands(df.sparkSession)).select("ha_range_name").distinct().unionByName(
        values.sparkSession.range(1).select(F.lit(None).cast("string").alias("ha_range_name"))
    )
    events = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    return names.join(per_band, F.col("ha_range_name").eqNullSafe(F.col("band")), "left").select(
        "ha_range_name",
        events.alias("events"),
        (events * F.lit(100.0) / n).alias("percentage"),
    )


def unbanded_accuracy_values(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Distinct values (null included) that fall in no band, with their row counts."""
    return band_join(value_counts(df), bands, "left_anti").select(VALUE, F.col("total_events_ha").alias("rows"))


def accuracy_bands_by_source(df: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Rows per (supplier, band); rows in no band are left out."""
    per_value = df.groupBy("source_id", VALUE).agg(F.count(F.lit(1)).alias("n"))
    return (
        band_join(per_value, bands)
        .groupBy("source_id", "ha_range_name")
        .agg(F.sum("n").cast("bigint").alias("events"))
    )


def _day_values(df: DataFrame) -> DataFrame:
    v = F.col(VALUE)
    return df.select(up_day("timestamp").alias("day"), v).where(
        F.col("day").isNotNull() & v.isNotNull() & ~F.isnan(v)
    )


def accuracy_percentiles_by_day(df: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per up day, exact nearest-rank percentiles of accuracy (nulls and NaN left out).

    The p-th percentile is the smallest value v with at least p% of the day's n values
    <= v. Values are first counted per (day, value); a running count over each day's
    distinct values, computed in parallel over value buckets, then locates every
    percentile with integer arithmetic.
    """
    counted = _day_values(df).groupBy("day", VALUE).agg(F.count(F.lit(1)).alias("c"))
    totals = counted.groupBy("day").agg(F.sum("c").alias("n"))
    ranked = running_total(counted, ["day"], VALUE, "c", double_bucket(F.col(VALUE)), "cum").join(totals, "day")
    return ranked.groupBy("day").agg(
        F.max("n").cast("bigint").alias("n"),
        *[
            F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col(VALUE))).alias(f"p{p}")
            for p in percents
        ],
    )


def approx_accuracy_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per up day, approximate median, 90th and 99th percentile with rank error about n / accuracy.

    Uses Spark's mergeable quantile summaries (``percentile_approx``), whose memory
    per day is bounded by ``accuracy`` rather than by the number of pings.
    """
    q = F.percentile_approx(F.col(VALUE), [0.5, 0.9, 0.99], accuracy)
    return (
        _day_values(df)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
