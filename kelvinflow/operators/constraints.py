"""Curated-table constraints, partition placement and row ids.

The curated table requires a place, a feed type and a time on every row, and a
listed place (one with its own partition) accepts only the two feed types it
has partitions for; other places share the ``other`` partition and accept any
type.  Parquet tables do not enforce such constraints, so rows are labelled
with the first reason that applies and split into valid and rejected outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.functions.labels import ALLOWED_TYPES, city_part, partition_label
from kelvinflow.operators.joins import broadcast_if_small

# Reasons, in the order they are checked.
NULL_CITY = "null_city"
NULL_TYPE = "null_type"
NULL_TIMESTAMP = "null_timestamp"
TYPE_NOT_ALLOWED = "type_not_allowed"


def listed_places(locations: DataFrame) -> DataFrame:
    """Distinct names of places that have their own partition."""
    return (locations.where(F.col("listed"))
            .select(F.col("city").alias("listed_city")).distinct())


def list_places(locations: DataFrame, places: DataFrame) -> DataFrame:
    """``locations`` with the given places (city) listed too, so that loads give them partitions of their own."""
    added = broadcast_if_small(places.select(F.col("city").alias("_added")).distinct())
    return locations.join(added, locations["city"] == added["_added"], "left").withColumn(
        "listed", F.col("listed") | F.col("_added").isNotNull()).drop("_added")


def with_listed_flag(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``listed``: the row's city equals, exactly, a listed place's name.

    The listed places are a small configuration list; they are broadcast after
    a size check, so the observation side is never shuffled for this join.
    """
    places = broadcast_if_small(listed_places(locations))
    joined = df.join(places, df["city"] == places["listed_city"], "left")
    return joined.withColumn("listed", F.col("listed_city").isNotNull()).drop("listed_city")


def label_constraints(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``listed`` and ``reject_reason``: the first failed constraint, or null."""
    flagged = with_listed_flag(df, locations)
    reason = (F.when(F.col("city").isNull(), F.lit(NULL_CITY))
              .when(F.col("type").isNull(), F.lit(NULL_TYPE))
              .when(F.col("timestamp").isNull(), F.lit(NULL_TIMESTAMP))
              .when(F.col("listed") & ~F.col("type").isin(*ALLOWED_TYPES), F.lit(TYPE_NOT_ALLOWED)))
    return flagged.withColumn("reject_reason", reason)


def split_valid(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into (valid, rejected)."""
    return (labelled.where(F.col("reject_reason").isNull()),
            labelled.where(F.col("reject_reason").isNotNull()))


def add_city_part(df: DataFrame) -> DataFrame:
    """Add the partition value ``city_part`` from ``city`` and ``listed``."""
    return df.withColumn("city_part", city_part(F.col("city"), F.col("listed")))


def add_partition_label(df: DataFrame) -> DataFrame:
    """Add ``label``, the name of the curated partition leaf a row belongs to."""
    return df.withColumn("label", partition_label(F.col("city"), F.col("type"), F.col("listed")))


def number_rows(placed: DataFrame, place: str, base: int) -> tuple[DataFrame, int]:
    """Replace the column ``place`` by ``id``, counting on from ``base`` without gaps; also returns the last id.

    ``place`` holds ``monotonically_increasing_id`` of persisted rows: the partition's number above 33 bits of the
    row's place in it.  Adding up the partitions' row counts gives every partition its first id, so no row moves.
    """
    part, within = F.shiftright(place, 33), F.col(place).bitwiseAND((1 << 33) - 1)
    starts, last = [], base
    for row in placed.groupBy(part.alias("_part")).count().orderBy("_part").collect():
        starts.append((row["_part"], last))
        last += row["count"]
    first = placed.sparkSession.createDataFrame(starts, "_part long, _start long")
    numbered = placed.withColumn("_part", part).join(F.broadcast(first), "_part")
    return numbered.withColumn("id", F.col("_start") + within + 1).drop("_part", "_start", place), last
