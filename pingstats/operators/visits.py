"""Visits to places on a list, and trips between areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingstats.functions.places import EARTH_KM, distance_km, geohash
from pingstats.functions.time import up_day
from pingstats.operators.movement import placed

_HOUR_MS = 3_600_000


def _unsigned(c: Column) -> Column:  # -0.0 is 0.0
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def _dated(df: DataFrame) -> DataFrame:
    """Pings with a device, an up day and a real position, with the day."""
    return placed(df).where(F.col("device_id").isNotNull()).withColumn("day", up_day("timestamp")).where(F.col("day").isNotNull())


def _columns_in(band: Column, height: float) -> Column:
    """How many cells a band of latitude has, each at least as wide as the band is high."""
    farthest = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.floor(F.cos(F.radians(F.least(farthest, F.lit(90.0)))) * 360 / height), F.lit(1))


def _column(lon: Column, columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * columns)


def site_visits(df: DataFrame, sites: DataFrame, radius_m: float = 250.0) -> DataFrame:
    """Per site (latitude, longitude) and up day, the distinct devices and the pings at most ``radius_m`` from it.

    Pings lie in cells of a grid at least one radius high and wide, also near the poles. A site is looked up in the
    cells that its circle touches, and distances decide among the pings found there. Repeated positions of a device
    are counted before they meet the sites."""
    km = radius_m / 1000
    height = math.degrees(km / EARTH_KM) * 1.001 + 1e-9
    lat, lon = F.col("latitude"), F.col("longitude")
    band = F.floor((lat + 90) / height)
    seen = _dated(df).groupBy("day", "device_id", _unsigned(lat).alias("latitude"), _unsigned(lon).alias("longitude")).agg(F.count(F.lit(1)).alias("n"))
    seen = seen.withColumn("band", band).withColumn("column", F.pmod(_column(lon, _columns_in(F.col("band"), height)), _columns_in(F.col("band"), height)))

    places = placed(sites).select(_unsigned(lat).alias("latitude"), _unsigned(lon).alias("longitude")).distinct()
    # How far east and west the circle reaches; all the way round if a pole lies in it.
    sine = math.sin(km / EARTH_KM) / F.cos(F.radians(lat))
    reach = F.when(F.abs(lat) + height >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))) + 1e-9)
    rows = places.select("latitude", "longitude", reach.alias("reach"), F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    rows = rows.withColumn("columns", _columns_in(F.col("band"), height))
    touched = F.sequence(_column(lon - F.col("reach"), F.col("columns")), _column(lon + F.col("reach"), F.col("columns")))
    touched = F.array_distinct(F.transform(touched, lambda c: F.pmod(c, F.col("columns"))))
    cells = rows.select(lat.alias("site_latitude"), lon.alias("site_longitude"), "band", F.explode(touched).alias("column"))

    near = distance_km(F.col("site_latitude"), F.col("site_longitude"), lat, lon) <= km
    return (
        seen.join(cells, ["band", "column"])
        .where(near)
        .groupBy("site_latitude", "site_longitude", "day", "device_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("site_latitude", "site_longitude", "day")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("n").alias("pings"))
    )


def trip_flows(df: DataFrame, length: int = 5, shared_ids: tuple[str, ...] = ("00000000-0000-0000-0000-000000000000",)) -> DataFrame:
    """Trips from one geohash cell to another by the same device within an up day, and the devices that made them.

    A device's rows are put in order of time within each hour; hours are then joined by their last and first cells.
    Ids that many devices share are left out. Repeated rows change nothing."""
    points = (
        _dated(df)
        .where(~F.col("device_id").isin(*shared_ids))
        .select(
            "device_id", "day", F.floor(F.col("timestamp") / _HOUR_MS).alias("hour"),
            F.struct("timestamp", geohash(F.col("latitude"), F.col("longitude"), length).alias("cell")).alias("point"),
        )
        .distinct()
    )
    within = Window.partitionBy("device_id", "day", "hour").orderBy("point")
    moves = points.select("device_id", F.lag("point.cell").over(within).alias("from_cell"), F.col("point.cell").alias("to_cell"))
    hours = points.groupBy("device_id", "day", "hour").agg(F.min("point").alias("first"), F.max("point").alias("last"))
    between = Window.partitionBy("device_id", "day").orderBy("hour")
    moves = moves.unionByName(hours.select("device_id", F.lag("last.cell").over(between).alias("from_cell"), F.col("first.cell").alias("to_cell")))
    return (
        moves.where("from_cell <> to_cell")
        .groupBy("from_cell", "to_cell", "device_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .groupBy("from_cell", "to_cell")
        .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("devices"))
    )
