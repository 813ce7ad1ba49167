"""Object-store mirror job, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.operators.joins import broadcast_if_small
from kelvinflow.operators.mirror import MIRROR_FOLDER, mirror_plan
from kelvinflow.plans.messages import DEFAULT_LIMIT_GIB
from kelvinflow.session import new_work_dir, use_utc
from kelvinflow.sinks.csv_landing import CSV_WRITE_OPTIONS
from kelvinflow.sources import tables


def mirror_raw_to_object_store(spark: SparkSession, data_dir: str, limit_gib: float = DEFAULT_LIMIT_GIB,
                               target_root: str | None = None) -> DataFrame:
    """Copy each landed raw file to ``<target>/raw_weather_data/<file>/`` while usage is within quota.

    Returns one row per landed file: rows, bytes, usage before it and
    whether it was mirrored, with the folder it went to.
    """
    use_utc(spark)
    target = (target_root or f"{new_work_dir(spark, 'mirror')}/object_store").rstrip("/")
    landed = tables.landed_rows(spark, data_dir)
    plan = mirror_plan(landed, tables.storage_objects(spark, data_dir), limit_gib).cache()
    chosen = plan.where("mirrored").select("file_path")
    batch = F.regexp_replace(F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1), r"\.[^.]*$", "")
    rows = (landed.join(broadcast_if_small(chosen), "file_path", "left_semi")
            .withColumn("batch", batch).repartition("batch").sortWithinPartitions("batch", "line_no"))
    (rows.select(*RAW_COLUMNS, "batch").write.mode("append").partitionBy("batch")
     .options(**CSV_WRITE_OPTIONS).csv(f"{target}/{MIRROR_FOLDER}"))
    return plan.withColumn("target", F.when(F.col("mirrored"), F.concat(
        F.lit(f"{target}/{MIRROR_FOLDER}/batch="), batch)))
