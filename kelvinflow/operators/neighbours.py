"""Readings compared with those of nearby places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.functions.names import normalize_city
from kelvinflow.functions.timebuckets import MICROS_PER_SECOND, SECONDS_PER_HOUR, epoch_micros
from kelvinflow.operators.joins import broadcast_if_small

EARTH_RADIUS_KM = 6371.0
# Neighbours that a reading needs before it can be called suspect.
LEAST_NEIGHBOURS = 3


def nearby_places(locations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (city, neighbour) of different places at most ``radius_km`` apart by great circle.

    Places are points in space, dealt to cubes as wide as the straight line that spans the radius, so that a place is
    only compared with those in its own and the adjoining cubes; poles and the date line need no special care.  A name
    listed twice lies where its smallest location_id does.  Places without coordinates have no neighbours.
    """
    where = F.min(F.struct("location_id", "latitude", "longitude"))
    places = locations.groupBy(normalize_city(F.col("city")).alias("city")).agg(where.alias("at"))
    lat, lon = F.radians("at.latitude"), F.radians("at.longitude")
    points = places.select("city", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                           F.sin(lat).alias("z")).where("city is not null and x + y + z is not null")
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(chord, 1e-6) * (1 + 1e-9)

    def cubes(axis: str) -> Column:
        own = F.floor(F.col(axis) / width)
        return F.explode(F.sequence(own - 1, own + 1))

    near = points.select("*", cubes("x").alias("i")).select("*", cubes("y").alias("j")).select("*", cubes("z").alias("k"))
    own = points.select(F.col("city").alias("neighbour"), *[F.col(a).alias(f"{a}2") for a in "xyz"],
                        *[F.floor(F.col(a) / width).alias(c) for a, c in zip("xyz", "ijk")])
    apart = sum(((F.col(a) - F.col(f"{a}2")) ** 2 for a in "xyz"), F.lit(0.0))
    return near.join(own, ["i", "j", "k"]).where((F.col("city") != F.col("neighbour")) & (F.sqrt(apart) <= chord)).select(
        "city", "neighbour")


def neighbour_consistency_check(readings: DataFrame, locations: DataFrame, radius_km: float = 300.0,
                                max_diff: float = 10.0, hours: int = 1) -> DataFrame:
    """Every reading beside the median of what places within ``radius_km`` measured at that time.

    Each neighbour gives its reading nearest in time, at most ``hours`` before or after; of two equally near, the
    earlier.  A reading is suspect if three neighbours or more gave one and it lies further than ``max_diff`` degrees
    from their median.  A place's readings are dealt to stretches of ``hours``, each seen by its own stretch and both
    beside it, so no task holds all of a busy place.
    """
    span = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    rows = readings.select("city", "timestamp", "temperature", epoch_micros(F.col("timestamp")).alias("at"))
    stretch = F.floor(F.col("at") / F.lit(span))
    asks = rows.join(broadcast_if_small(nearby_places(locations, radius_km)), "city", "left").select(
        "neighbour", stretch.alias("stretch"), "at", F.lit(1).alias("kind"), "city", "timestamp", "temperature")
    given = rows.select(F.col("city").alias("neighbour"), F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"),
                        "at", F.lit(0).alias("kind"), F.struct("at", "temperature").alias("reading"))
    both = given.unionByName(asks, allowMissingColumns=True)
    # later readings are looked up in falling order: a frame to the end of a stretch would be read anew for every row
    before, after = (F.last("reading", True).over(Window.partitionBy("neighbour", "stretch").orderBy(*order)
                                                  .rowsBetween(Window.unboundedPreceding, 0))
                     for order in (("at", "kind"), (F.col("at").desc(), F.col("kind").desc())))
    found = both.select("*", before.alias("before"), after.alias("after")).where("kind = 1")
    back, ahead = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    nearest = (F.when((back <= span) & (ahead.isNull() | (back <= ahead)), F.col("before.temperature"))
               .when(ahead <= span, F.col("after.temperature")))
    beside = found.groupBy("city", "timestamp", "temperature").agg(F.array_sort(F.collect_list(nearest)).alias("near"))
    size = F.size("near")
    middle = (F.get("near", F.floor((size - 1) / 2).cast("int")) + F.get("near", F.floor(size / 2).cast("int"))) / 2
    diff = F.round(F.col("temperature") - F.col("expected_c"), 3)
    return (beside.select("city", "timestamp", "temperature", size.alias("n_neighbours"),
                          F.when(size > 0, middle).alias("expected_c"))
            .withColumn("diff_c", diff)
            .withColumn("suspect", F.coalesce((F.col("n_neighbours") >= LEAST_NEIGHBOURS)
                                              & (F.abs("diff_c") > max_diff), F.lit(False))))
