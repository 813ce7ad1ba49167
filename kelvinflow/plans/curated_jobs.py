"""Jobs that write the curated table and query it, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.labels import CURRENT_TYPE, OTHER_PARTITION
from kelvinflow.operators.cleaning import OBSERVATION_COLUMNS
from kelvinflow.plans.observations import CURATED_TABLE, landed_observations
from kelvinflow.session import new_work_dir, use_utc
from kelvinflow.sinks import curated_table
from kelvinflow.sources import tables

# Query run by ``run_parameterized_sql`` when none is given: daily counts and means of one feed.
DEFAULT_SQL = ("SELECT city, CAST(timestamp AS DATE) AS day, count(*) AS n, avg(temperature) AS avg_temp_c "
               "FROM observations WHERE type = :type AND timestamp >= :t_from "
               "GROUP BY city, CAST(timestamp AS DATE)")


def build_curated_table(spark: SparkSession, data_dir: str) -> str:
    """Write all landed rows, loaded as one round, into a new partitioned curated table; return its name."""
    work = new_work_dir(spark, "curated")
    name = curated_table.create_curated_table(spark, f"{work}/table")
    curated_table.append_rows(landed_observations(spark, data_dir), name, 0)
    return name


def stored_table(spark: SparkSession, data_dir: str) -> str:
    """The curated table that the session names (``CURATED_TABLE``), else a new one made of all landed rows."""
    return spark.conf.get(CURATED_TABLE, None) or build_curated_table(spark, data_dir)


def partition_of(spark: SparkSession, data_dir: str, city: str) -> str:
    """The curated partition value of a place: its lower-cased name if listed, else ``other``."""
    listed = (tables.locations(spark, data_dir).where(F.col("listed") & (F.col("city") == F.lit(city)))
              .limit(1).count() > 0)
    return city.lower() if listed else OTHER_PARTITION


def scan_city_type(spark: SparkSession, table: str, city: str, city_part: str, type_: str,
                   t_from: dt.datetime | None, t_to: dt.datetime | None) -> DataFrame:
    """One place's rows of one feed in [t_from, t_to); partition columns and time are literal filters."""
    cond = (F.col("city_part") == F.lit(city_part)) & (F.col("type") == F.lit(type_)) & (F.col("city") == F.lit(city))
    if t_from is not None:
        cond = cond & (F.col("timestamp") >= F.lit(t_from))
    if t_to is not None:
        cond = cond & (F.col("timestamp") < F.lit(t_to))
    return curated_table.read_curated(spark, table).where(cond).select(*OBSERVATION_COLUMNS)


def pruned_city_type_scan(spark: SparkSession, data_dir: str, city: str | None = None, type_: str = CURRENT_TYPE,
                          t_from: dt.datetime | None = None, t_to: dt.datetime | None = None) -> DataFrame:
    """One place's observations of one feed in a time range, reading only that place's and feed's partition.

    With no place given, the listed place with the lowest location id is used.
    """
    use_utc(spark)
    if city is None:
        first = (tables.locations(spark, data_dir).where("listed").orderBy("location_id")
                 .select("city").limit(1).collect())
        city = first[0]["city"]
    table = stored_table(spark, data_dir)
    return scan_city_type(spark, table, city, partition_of(spark, data_dir, city), type_, t_from, t_to)


def run_sql(spark: SparkSession, table: str, query: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL with bound parameters over the curated table, visible as ``observations``.

    Queries return their rows; statements (INSERT, CREATE, ...) run and
    return Spark's empty result.
    """
    curated_table.read_curated(spark, table).createOrReplaceTempView("observations")
    return spark.sql(query, args=args or {})


def run_parameterized_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_SQL,
                          args: dict[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied SQL with bound parameters over the curated table."""
    use_utc(spark)
    table = stored_table(spark, data_dir)
    args = args if args is not None else {"type": CURRENT_TYPE, "t_from": dt.datetime(1970, 1, 1)}
    return run_sql(spark, table, query, args)


def give_places_own_partitions(spark: SparkSession, data_dir: str, places: DataFrame | None = None) -> DataFrame:
    """Give more places partitions of their own in the curated table: all known ones, if none are named."""
    use_utc(spark)
    table = stored_table(spark, data_dir)
    if places is None:
        places = tables.locations(spark, data_dir).where(~F.col("listed")).select("city")
    table = curated_table.give_own_partitions(spark, table, places, new_work_dir(spark, "own-partitions"))
    return curated_table.read_curated(spark, table).select(*OBSERVATION_COLUMNS, "id", "city_part")
