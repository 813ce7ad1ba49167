"""The curated observation table.

A Parquet table partitioned by ``city_part`` (the lower-cased name of a listed
place, or ``other``) and ``type``, so that a query for one place and feed
reads only that partition.  Within partitions, files are sorted by place and
time and written with microsecond timestamps, whose min/max statistics let
time-range filters skip files.  The table is created if absent and only ever
appended to; keys already stored are skipped by the writer's caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.labels import ALLOWED_TYPES, OTHER_PARTITION, city_part
from kelvinflow.operators.cleaning import OBSERVATION_COLUMNS
from kelvinflow.operators.constraints import TYPE_NOT_ALLOWED, number_rows
from kelvinflow.operators.joins import broadcast_if_small

CURATED_DDL = ("type STRING, city STRING, description STRING, temperature DOUBLE, feels_like DOUBLE, "
               "humidity INT, wind DOUBLE, pressure INT, timestamp TIMESTAMP, id BIGINT, city_part STRING")
TABLE_COLUMNS = ("id",) + OBSERVATION_COLUMNS + ("city_part",)
SORT_COLUMNS = ("city_part", "type", "city", "timestamp")
# Rows of one loading round that a task writes.
ROWS_PER_TASK = 1_000_000

# A partition cannot be named by an empty text, so an empty type is stored as "~" and a leading "~" is doubled.
_STORED_TYPE = "CASE WHEN type = '' OR type LIKE '~%' THEN concat('~', type) ELSE type END AS type"
_TYPE = "CASE WHEN type LIKE '~%' THEN substring(type, 2) ELSE type END AS type"


def _with_type(columns: list[str], type_sql: str) -> list[str]:
    """``columns`` as SQL, with ``type_sql`` in place of the type."""
    return [type_sql if c == "type" else f"`{c}`" for c in columns]


def create_curated_table(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create the partitioned curated table at ``location`` if absent; return its catalog name."""
    name = name or f"curated_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CURATED_DDL}) USING parquet "
              f"PARTITIONED BY (city_part, type) LOCATION '{location}'")
    return name


def _stored_rows(spark: SparkSession, name: str) -> DataFrame:
    """The table as it is stored, refreshed so rows appended by other writers are seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_curated(spark: SparkSession, name: str) -> DataFrame:
    """The curated table, refreshed; filters on ``city_part`` and ``type`` read only matching partitions."""
    rows = _stored_rows(spark, name)
    return rows.selectExpr(*_with_type(rows.columns, _TYPE))


def max_id(spark: SparkSession, name: str) -> int:
    """Largest id stored, or 0 for an empty table."""
    got = read_curated(spark, name).agg(F.max("id")).first()[0]
    return int(got) if got is not None else 0


def append_rows(rows: DataFrame, name: str, base_id: int, partitions: int | None = None) -> int:
    """Append rows (nine columns and ``city_part``) with ids above ``base_id``; return rows written."""
    return append_rows_with_ids(rows, name, base_id, partitions)[0]


def append_rows_with_ids(rows: DataFrame, name: str, base_id: int,
                         partitions: int | None = None) -> tuple[int, int]:
    """Append rows with ids counting on from ``base_id``; return (rows written, largest id now stored).

    Rows are range-partitioned on the sort columns before the write, so
    neither a busy place nor the shared ``other`` partition ends up in a
    single task, and each task writes sorted files.  The rows are persisted
    once so that counting them and writing them share one computation (and
    ids, which depend on partitioning, are the same in both).  An empty
    batch writes nothing.
    """
    spark = rows.sparkSession
    ordered = (rows.select(*OBSERVATION_COLUMNS, "city_part")
               .repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *SORT_COLUMNS)
               .sortWithinPartitions(*SORT_COLUMNS))
    staged = ordered.withColumn("_place", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    numbered, top = number_rows(staged, "_place", base_id)
    if top > base_id:
        with _exact_times(spark):
            numbered.selectExpr(*_with_type(spark.table(name).columns, _STORED_TYPE)).write.insertInto(name)
        spark.catalog.refreshTable(name)
    staged.unpersist()
    return top - base_id, top


def append_rounds(rows: DataFrame, name: str, base_id: int) -> tuple[dict[str, int], int]:
    """Append the rows of several rounds in one write; return (rows written by round, largest id now stored).

    ``rows`` have a text column ``round``; ids count on from ``base_id`` in its order.  Every round gets files of its
    own, sorted by place and time, from one task or, if it is large, from several.
    """
    spark = rows.sparkSession
    found = rows.select("round", *OBSERVATION_COLUMNS, "city_part").persist(StorageLevel.MEMORY_AND_DISK)
    written = {r["round"]: r["count"] for r in found.groupBy("round").count().orderBy("round").collect()}
    top = base_id
    if written:
        tasks, shares = 0, []
        for label, n in written.items():
            shares.append((label, tasks, -(-n // ROWS_PER_TASK)))
            tasks += shares[-1][2]
        dealt = found.join(F.broadcast(spark.createDataFrame(shares, "round string, _first int, _tasks int")), "round")
        task = F.col("_first") + F.pmod(F.xxhash64("city", F.to_date("timestamp")), F.col("_tasks"))
        staged = (dealt.repartitionById(tasks, task.cast("int")).drop("round", "_first", "_tasks")
                  .sortWithinPartitions(*SORT_COLUMNS)
                  .withColumn("_place", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK))
        numbered, top = number_rows(staged, "_place", base_id)
        with _exact_times(spark):
            numbered.selectExpr(*_with_type(spark.table(name).columns, _STORED_TYPE)).write.insertInto(name)
        spark.catalog.refreshTable(name)
        staged.unpersist()
    found.unpersist()
    return written, top


@contextmanager
def _exact_times(spark: SparkSession) -> Iterator[None]:
    """Write timestamps in microseconds, whose statistics let scans skip files."""
    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def table_files(spark: SparkSession, name: str) -> DataFrame:
    """Files and bytes of every partition of the curated table, by the type that names its folder."""
    files = _stored_rows(spark, name).select("city_part", "type", "_metadata.file_path", "_metadata.file_size")
    return files.distinct().groupBy("city_part", "type").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def _literal(value: str | None) -> str:
    """A text as an SQL literal."""
    return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compact(spark: SparkSession, name: str, folder: str, target_bytes: int = 512 << 20) -> DataFrame:
    """Rewrite partitions of many files into few in a new ``folder``; report each one's files before and after.

    A partition gets no more files than its bytes need at ``target_bytes``, each sorted by place and time; partitions
    that have no more already stay as they are.  Rows, ids included, do not change.  Every partition moves to its new
    files in one step once all are written, so a failure part way leaves each row readable exactly once.  The old files
    are not deleted, so running queries can finish.
    """
    needed = F.ceil(F.col("bytes") / target_bytes)
    many = {(r["city_part"], r["type"]): r for r in
            table_files(spark, name).withColumn("needed", needed).where("files > needed").collect()}
    schema = "city_part string, type string, files_before long, files_after long"
    if not many:
        return spark.createDataFrame([], schema)
    wanted = spark.createDataFrame([(*k, r["needed"]) for k, r in many.items()], "_c string, _t string, _n long")
    rows = _stored_rows(spark, name)
    spread = rows.join(F.broadcast(wanted), F.col("city_part").eqNullSafe(F.col("_c"))
                       & F.col("type").eqNullSafe(F.col("_t")))
    share = F.pmod(F.xxhash64("city", F.to_date("timestamp")), F.col("_n"))
    with _exact_times(spark):
        (spread.withColumn("_share", share).repartition("city_part", "type", "_share")
         .sortWithinPartitions(*SORT_COLUMNS).select(*rows.columns)
         .write.partitionBy("city_part", "type").parquet(folder))
    made = (spark.read.schema(rows.schema).parquet(folder).select("city_part", "type", "_metadata.file_path").distinct()
            .groupBy("city_part", "type").agg(F.count("*").alias("files"), F.min("file_path").alias("one")).collect())
    for r in made:
        place = _literal(unquote(r["one"].rpartition("/")[0]))
        spark.sql(f"ALTER TABLE {name} PARTITION (city_part = {_literal(r['city_part'])}, type = {_literal(r['type'])}) "
                  f"SET LOCATION {place}")
    spark.catalog.refreshTable(name)
    return spark.createDataFrame(
        [(r["city_part"], r["type"], many[r["city_part"], r["type"]]["files"], r["files"]) for r in made],
        schema).selectExpr("city_part", _TYPE, "files_before", "files_after")


def _partition_folders(files: DataFrame) -> list[str]:
    """The partitions that rows lie in, each as the SQL that adds it where its files are."""
    found = (files.select("city_part", "type", "_metadata.file_path").groupBy("city_part", "type")
             .agg(F.min("file_path").alias("one")).collect())
    return [f"PARTITION (city_part = {_literal(r['city_part'])}, type = {_literal(r['type'])}) "
            f"LOCATION {_literal(unquote(r['one'].rpartition('/')[0]))}" for r in found]


def give_own_partitions(spark: SparkSession, name: str, places: DataFrame, folder: str, view: str | None = None) -> str:
    """Move the stored rows of ``places`` (city) from the shared partition to partitions of their own.

    The result is a new table, whose name is returned, under the new ``folder``.  Only the partitions that rows leave or
    join are written anew; all others are shared with the old table.  That one stays whole and readable, so a failure
    part way loses nothing; readers go over to the new table at once if they read ``view``.  Rows keep their ids.
    Those whose type a listed place may not have are written to ``folder``/set_aside with their reason.  If no row has
    to move, the old table's name is returned.  Later loads need the places listed (``constraints.list_places``).
    """
    rows = _stored_rows(spark, name)
    added = broadcast_if_small(places.select(F.col("city").alias("_added")).distinct())
    moves = (F.col("city_part") == OTHER_PARTITION) & F.col("_added").isNotNull()
    dealt = (rows.join(added, rows["city"] == added["_added"], "left").withColumn("_moves", moves)
             .withColumn("city_part", F.when(F.col("_moves"), city_part(F.col("city"), F.lit(True))).otherwise(F.col("city_part"))))
    moved = dealt.where("_moves")
    joined = moved.select("city_part", "type").distinct().collect()
    if not joined:
        return name
    touched = {(r["city_part"], r["type"]) for r in joined} | {(OTHER_PARTITION, r["type"]) for r in joined}
    listed = F.broadcast(spark.createDataFrame(list(touched), "_part string, _type string"))
    same = F.col("city_part").eqNullSafe(F.col("_part")) & F.col("type").eqNullSafe(F.col("_type"))
    allowed = F.col("type").isin(*ALLOWED_TYPES)

    (moved.where(~F.coalesce(allowed, F.lit(False)))
     .selectExpr(*_with_type(rows.columns, _TYPE), f"'{TYPE_NOT_ALLOWED}' AS reject_reason").write.parquet(f"{folder}/set_aside"))
    with _exact_times(spark):
        (dealt.join(listed, same, "left_semi").where(~F.col("_moves") | allowed).select(*rows.columns)
         .repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(*SORT_COLUMNS)
         .write.partitionBy("city_part", "type").parquet(f"{folder}/moved"))
    made = spark.read.schema(rows.schema).parquet(f"{folder}/moved")
    partitions = _partition_folders(made) + _partition_folders(rows.join(listed, same, "left_anti"))
    table = create_curated_table(spark, f"{folder}/table")
    spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
    if view is not None:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(_with_type(rows.columns, _TYPE))} FROM {table}")
    return table
