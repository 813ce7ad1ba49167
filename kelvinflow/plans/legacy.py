"""Jobs over the legacy observation table, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.operators import constraints, keys, legacy
from kelvinflow.operators.cleaning import OBSERVATION_COLUMNS
from kelvinflow.plans.observations import observations
from kelvinflow.session import new_work_dir, use_utc
from kelvinflow.sinks import curated_table
from kelvinflow.sources import tables

# Load time used when none is given, as a fixed UTC instant.
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 1, 0, 0, 0)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy row labelled with its first failed constraint, written as valid and rejected outputs.

    The labelled rows are split into two Parquet outputs; the result reads both back.
    """
    labelled = legacy.check_table_constraints(tables.legacy_observations(spark, data_dir),
                                              tables.locations(spark, data_dir)).cache()
    work = new_work_dir(spark, "constraints")
    valid, rejected = constraints.split_valid(labelled)
    valid.write.parquet(f"{work}/valid")
    rejected.write.parquet(f"{work}/rejected")
    labelled.unpersist()
    return spark.read.parquet(f"{work}/valid").unionByName(spark.read.parquet(f"{work}/rejected"))


def migrate_into(spark: SparkSession, legacy_rows: DataFrame, locations: DataFrame, table: str,
                 rejects_dir: str | None = None) -> int:
    """Copy legacy rows into the curated table once; skip entirely when it holds rows. Returns rows copied."""
    if not curated_table.read_curated(spark, table).isEmpty():
        return 0
    rows, rejected = legacy.migration_rows(legacy_rows, locations)
    if rejects_dir is not None:
        rejected.drop("listed").write.mode("append").parquet(rejects_dir)
    return curated_table.append_rows(rows, table, curated_table.max_id(spark, table))


def migrate_legacy_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table into a new, empty curated table; run twice to show it copies once."""
    use_utc(spark)
    work = new_work_dir(spark, "migrate")
    table = curated_table.create_curated_table(spark, f"{work}/curated")
    src = tables.legacy_observations(spark, data_dir)
    locs = tables.locations(spark, data_dir)
    migrate_into(spark, src, locs, table, f"{work}/rejects")
    migrate_into(spark, src, locs, table, f"{work}/rejects")
    return curated_table.read_curated(spark, table).select(*OBSERVATION_COLUMNS, "id", "city_part")


def default_observation_time(spark: SparkSession, data_dir: str,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Insert time-less legacy rows twice into a table whose time defaults to ``load_time``.

    Once with the time column omitted (it takes the default) and once with an
    explicit null (it stays null); ``source`` tells the two apart.
    """
    use_utc(spark)
    work = new_work_dir(spark, "default_time")
    name = "obs_" + work.rsplit("-", 1)[-1]
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(dt.timezone.utc)
    stamp = load_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    spark.sql(f"CREATE TABLE {name} (type STRING, city STRING, description STRING, temperature DOUBLE, "
              f"feels_like DOUBLE, humidity INT, wind DOUBLE, pressure INT, "
              f"timestamp TIMESTAMP DEFAULT TIMESTAMP'{stamp}', source STRING) USING parquet LOCATION '{work}/t'")
    timeless = tables.legacy_observations(spark, data_dir).where(F.col("timestamp").isNull())
    spark.sql(f"INSERT INTO {name} (type, city, description, temperature, feels_like, humidity, wind, pressure, "
              f"source) SELECT type, city, description, temperature, feels_like, humidity, wind, pressure, "
              f"'omitted' FROM {{src}}", src=timeless)
    spark.sql(f"INSERT INTO {name} SELECT type, city, description, temperature, feels_like, humidity, wind, "
              f"pressure, CAST(NULL AS TIMESTAMP), 'given' FROM {{src}}", src=timeless)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append curated observations whose key is not in the legacy target; a replay appends nothing.

    The target starts as a copy of the legacy rows with complete keys.  The
    new rows are computed and written first, then appended to the target, so
    the result does not change when the target grows.
    """
    use_utc(spark)
    work = new_work_dir(spark, "insert")
    legacy_rows = tables.legacy_observations(spark, data_dir)
    complete = legacy_rows.where(F.col("city").isNotNull() & F.col("type").isNotNull()
                                 & F.col("timestamp").isNotNull())
    complete.write.parquet(f"{work}/target")
    batch = observations(spark, data_dir).select(*OBSERVATION_COLUMNS)
    fresh = keys.insert_if_absent(batch, spark.read.parquet(f"{work}/target"))
    fresh.write.parquet(f"{work}/appended")
    appended = spark.read.parquet(f"{work}/appended")
    appended.write.mode("append").parquet(f"{work}/target")
    replay = keys.insert_if_absent(batch, spark.read.parquet(f"{work}/target"))
    if not replay.isEmpty():
        raise RuntimeError("replaying the insert would append rows")
    return appended
