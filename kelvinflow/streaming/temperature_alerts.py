"""Alerts for sharp falls of temperature, kept by a stream over the topics.

A late reading can raise an alert for readings after it, and an earlier delivery of a reading can take alerts back.
So each batch keeps first deliveries, looks again at the days its readings can change, and replaces their alerts.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinflow.operators.sequences import with_recent_peak
from kelvinflow.streaming.monitors import current_readings_table, current_temperatures
from kelvinflow.streaming.state_tables import Replaced

ALERT_COLUMNS = ("city", "timestamp", "temperature_k", "peak_time", "peak_k", "drop_k")


def alerts_table(folder: str) -> Replaced:
    """The alerts, by day."""
    return Replaced(f"{folder}/alerts", "city string, timestamp timestamp, temperature_k double, peak_time timestamp, "
                    "peak_k double, drop_k double", "day", "date", ("city", "timestamp"))


def temperature_drops(readings: DataFrame, hours: int = 3, least_drop: float = 5.0) -> DataFrame:
    """Readings at least ``least_drop`` kelvin below their place's peak of the last ``hours``."""
    drop = F.round(F.col("peak") - F.col("temperature"), 2)
    return with_recent_peak(readings, hours).withColumn("drop_k", drop).where(F.col("drop_k") >= least_drop).select(
        "day", "city", "timestamp", F.col("temperature").alias("temperature_k"), "peak_time",
        F.col("peak").alias("peak_k"), "drop_k")


def start_temperature_alerts(stream: DataFrame, folder: str, checkpoint: str, hours: int = 3, least_drop: float = 5.0,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep the alerts in ``folder`` up to date with the topics' current readings."""
    readings, alerts, reach = current_readings_table(folder), alerts_table(folder), ceil(hours / 24)

    def batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        changed = readings.keep(rows, batch_id)
        judged = {d + timedelta(days=n) for d in changed for n in range(reach + 1)}
        needed = {d - timedelta(days=n) for d in judged for n in range(reach + 1)}
        drops = temperature_drops(readings.firsts(spark, sorted(needed)), hours, least_drop)
        alerts.replace(drops.where(F.col("day").isin(sorted(judged))), sorted(judged), batch_id)

    writer = current_temperatures(stream).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts as they stand."""
    return alerts_table(folder).rows(spark).select(*ALERT_COLUMNS)
