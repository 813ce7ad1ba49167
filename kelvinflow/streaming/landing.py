"""The landing stream: topic records to raw CSV files, with rejects and an object-store mirror.

Each micro-batch decodes and routes every message by its payload's ``type``,
flattens current readings and forecast step 0 to the nine raw columns, and
lands them as CSV named by processing date and batch.  Messages that are not
JSON objects or lack their first reading are written aside with the reason;
messages of other types are skipped.  A landing log (Parquet, one folder per
batch, overwritten on replay) records which message became which row, so a
restarted stream neither loses nor repeats rows.  The mirror copies each
landed batch to object storage when usage is within quota; its failure is
logged and never stops landing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinflow.functions.payload import LANDED, MALFORMED, NOT_JSON, RAW_COLUMNS, flatten_columns
from kelvinflow.operators.messages import MESSAGE_ID, with_payload
from kelvinflow.sinks.csv_landing import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, batch_day, write_raw_batch
from kelvinflow.streaming.topics import read_topic_stream

log = logging.getLogger(__name__)

LANDED_LOG_COLUMNS = MESSAGE_ID + RAW_COLUMNS


@dataclass
class Mirror:
    """Where and when to mirror landed batches.

    ``within_quota`` is asked once per batch; it returns True when the stored
    bytes are within the quota (the pending upload is not counted).
    """
    target_root: str
    within_quota: Callable[[], bool]
    folder: str = "raw_weather_data"


@dataclass
class LandingPaths:
    """Folders of one landing deployment."""
    landing_dir: str
    staging_dir: str
    rejects_dir: str
    log_dir: str
    checkpoint_dir: str


def land_batch(batch: DataFrame, batch_id: int, paths: LandingPaths, mirror: Mirror | None,
               clock: Callable[[], dt.datetime]) -> None:
    """Land one micro-batch: CSV rows, rejects, landing log and mirror."""
    spark = batch.sparkSession
    # only what is written is cached: whole messages and their payloads take many times the memory
    row = F.when(F.col("reason") == LANDED, F.struct(*flatten_columns(F.col("payload"))))
    parsed = with_payload(batch).select(*MESSAGE_ID, F.col("timestamp").alias("append_time"), "reason",
                                        row.alias("row")).cache()
    flat = (parsed.where(F.col("reason") == LANDED).select(*MESSAGE_ID, "append_time", "row.*")
            .withColumn("_order", F.struct(F.col("append_time"), F.col("partition"), F.col("offset"))))
    (parsed.where(F.col("reason").isin(NOT_JSON, MALFORMED))
        .select(*MESSAGE_ID, F.col("append_time").alias("timestamp"), "reason", F.lit(batch_id).alias("batch"))
        .write.mode("overwrite").parquet(f"{paths.rejects_dir}/batch={batch_id}"))
    day = batch_day(spark, paths.staging_dir, batch_id, clock().strftime("%Y%m%d"))
    landed_files = write_raw_batch(flat.drop("topic", "partition", "offset", "append_time"),
                                   paths.landing_dir, day, batch_id, paths.staging_dir)
    flat.select(*LANDED_LOG_COLUMNS).write.mode("overwrite").parquet(f"{paths.log_dir}/batch={batch_id}")
    parsed.unpersist()
    if mirror is not None and landed_files:
        try:
            if mirror.within_quota():
                (spark.read.options(**CSV_READ_OPTIONS).csv(landed_files).write.mode("overwrite")
                 .options(**CSV_WRITE_OPTIONS)
                 .csv(f"{mirror.target_root.rstrip('/')}/{mirror.folder}/{day}/batch={batch_id:08d}"))
            else:
                log.warning("object storage over quota; batch %s not mirrored", batch_id)
        except Exception:  # a failed mirror must never stop landing
            log.exception("mirroring batch %s failed", batch_id)


def start_landing(spark: SparkSession, source: str, paths: LandingPaths, mirror: Mirror | None = None,
                  clock: Callable[[], dt.datetime] | None = None, kafka_servers: str | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the landing stream from the earliest offset, checkpointed in ``paths.checkpoint_dir``."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    stream = read_topic_stream(spark, source, kafka_servers)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, paths, mirror, clock))
              .option("checkpointLocation", paths.checkpoint_dir))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def landed_log(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Every row the landing stream has landed, keyed by (topic, partition, offset)."""
    return spark.read.parquet(paths.log_dir).select(*LANDED_LOG_COLUMNS)


def landing_paths(work: str) -> LandingPaths:
    """Standard folder layout under one work folder."""
    return LandingPaths(landing_dir=f"{work}/weather_raw_data", staging_dir=f"{work}/landing_staging",
                        rejects_dir=f"{work}/message_rejects", log_dir=f"{work}/landed_log",
                        checkpoint_dir=f"{work}/checkpoints/landing")
