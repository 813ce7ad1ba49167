"""Readers for the tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select only the columns a job needs, so the Parquet scan prunes the
rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kelvinflow.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A Parquet file with one row group is read by a single task, which would
    then do all per-row parsing alone; such a scan is hash-partitioned on the
    rows' identity columns first (unique, so the spread is even, and
    deterministic without the sort a round-robin split needs).  Scans of
    large tables already have many partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *identity)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None, identity: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping only ``columns`` if given.

    With ``identity`` (columns that identify a row), a scan with too few
    partitions for the per-row work that follows is spread (see ``spread``).
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return spread(df, identity) if identity else df


LANDED_COLUMNS = ("file_path", "line_no", "type", "city", "description", "temperature",
                  "feels_like", "humidity", "wind", "pressure", "timestamp", "extra")


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV rows as landed by the consumer, every field as text."""
    return read_table(spark, data_dir, "landed_rows", LANDED_COLUMNS, identity=("file_path", "line_no"))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured list of polled places."""
    return read_table(spark, data_dir, "locations")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records in the columns a topic reader gives."""
    return read_table(spark, data_dir, "feed_messages",
                      ("topic", "partition", "offset", "timestamp", "key", "value"),
                      identity=("topic", "partition", "offset"))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poller's transport log: one row per HTTP attempt."""
    return read_table(spark, data_dir, "feed_responses", identity=("response_id",))


def legacy_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older flat observation table, in Celsius."""
    return read_table(spark, data_dir, "legacy_observations")


def storage_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of objects in the object-store buckets."""
    return read_table(spark, data_dir, "storage_objects")
