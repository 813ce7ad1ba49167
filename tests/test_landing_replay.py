"""Replays of a landing batch: after midnight, and after a stop halfway through the moves."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.sinks.csv_landing import CSV_READ_OPTIONS, batch_day, write_raw_batch
from kelvinflow.sources import filesystem
from kelvinflow.streaming import landing


def _rows(spark, n):
    text = F.concat(F.lit('say "hi", ok\nline '), F.col("id").cast("string"))
    return spark.range(n).select(*[text.alias(c) for c in RAW_COLUMNS], F.col("id").alias("_order"))


def test_a_replay_keeps_the_first_day_and_every_row_once(spark, tmp_path):
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    day = batch_day(spark, staging, 0, "20260101")
    files = write_raw_batch(_rows(spark, 5000), landing, day, 0, staging)
    assert batch_day(spark, staging, 0, "20260102") == day == "20260101"
    # a stop halfway: one file is still in the staging folder
    name = filesystem.file_name(files[0])
    filesystem.move(spark, files[0], f"{staging}/batch=00000000", f"part-{name[-9:-4]}-x.csv")
    assert write_raw_batch(_rows(spark, 5000), landing, day, 0, staging) == files
    back = spark.read.options(**CSV_READ_OPTIONS).csv(files)
    assert back.count() == 5000 == back.distinct().count()
    assert back.where(F.col("city").startswith('say "hi", ok\nline ')).count() == 5000


def test_a_batch_does_not_hold_whole_messages_in_memory(spark, tmp_path):
    # made up for the test: readings with a long field that no landed row needs
    reading = {"type": "weather_current", "name": "Oslo", "dt": 1767225600, "weather": [{"description": "snow"}],
               "main": {"temp": 270.0}, "wind": {"speed": 1}, "note": ""}
    value = F.encode(F.concat(F.lit(json.dumps(reading)[:-2]), F.repeat(F.sha2(F.col("id").cast("string"), 256), 500), F.lit('"}')), "UTF-8")
    batch = spark.range(200).select(F.lit("weather_current").alias("topic"), F.lit(0).alias("partition"),
                                    F.col("id").alias("offset"), F.lit(dt.datetime(2026, 1, 1)).alias("timestamp"),
                                    F.lit(None).cast("binary").alias("key"), value.alias("value"))

    def held():
        return sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    before, during = held(), []

    def clock():
        during.append(held())
        return dt.datetime(2026, 1, 1)

    paths = landing.landing_paths(str(tmp_path))
    landing.land_batch(batch, 0, paths, None, clock)
    assert landing.landed_log(spark, paths).count() == 200
    assert 0 < during[0] - before < 1_000_000
