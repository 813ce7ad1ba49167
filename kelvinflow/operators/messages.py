"""Batch operators over topic messages.

Each message's bytes are parsed once into a VARIANT payload; routing,
flattening and reject reasons are then plain column expressions.
Redeliveries are recognised by a SHA-256 digest of the bytes plus their
length, so grouping shuffles a fixed-size key instead of whole payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.functions.labels import CURRENT_TYPE
from kelvinflow.functions.names import normalize_city
from kelvinflow.functions.payload import (LANDED, RAW_COLUMNS, flatten_columns, parse_payload, reject_reason,
                                          value_text)
from kelvinflow.functions.timebuckets import MICROS_PER_SECOND, epoch_micros
from kelvinflow.functions.timeparse import parse_observation_time

MESSAGE_ID = ("topic", "partition", "offset")
INVALID_FIELD = "_invalid_"


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (VARIANT, null unless the value is a JSON object) and ``reason``."""
    parsed = messages.withColumn("payload", parse_payload(value_text(F.col("value"))))
    return parsed.withColumn("reason", reject_reason(F.col("payload")))


def payload_digest(value) -> F.Column:
    """Fixed-size identity of a payload's bytes: SHA-256 and length."""
    return F.concat(F.sha2(value, 256), F.lit(":"), F.length(value).cast("string"))


def landed_rows_of(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_ID) -> DataFrame:
    """Route and flatten in one pass: each landed message gives one raw row, any other gives none.

    The row is produced by ``inline`` over a zero- or one-element array
    rather than by a filter: a filter on the parsed payload would be pushed
    below the parsing and re-parse every message once per condition.
    """
    parsed = messages.select(*keep, parse_payload(value_text(F.col("value"))).alias("payload"))
    payload = F.col("payload")
    row = F.when(reject_reason(payload) == LANDED, F.array(F.struct(*flatten_columns(payload))))
    return parsed.select(*keep, F.inline(row))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """One raw nine-column row per landed message, keyed by (topic, partition, offset).

    Messages that are not JSON objects, not routable, or lack the first
    ``weather`` entry (or forecast step) give no row.
    """
    return landed_rows_of(messages)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that land no row, with their reason; unrouted ones are not rejects."""
    parsed = with_payload(messages)
    return parsed.where(F.col("reason").isin("not_json", "malformed")).select(
        *MESSAGE_ID, "timestamp", "reason")


def reject_counts(messages: DataFrame) -> DataFrame:
    """Messages per (topic, reason): not_json, unrouted, malformed or landed."""
    return with_payload(messages).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


def flattened_readings(messages: DataFrame) -> DataFrame:
    """Flattened rows with normalised place names, parsed times and the delivery's append time."""
    flat = landed_rows_of(messages.withColumnRenamed("timestamp", "append_time"), MESSAGE_ID + ("append_time",))
    return (flat.withColumn("city", normalize_city(F.col("city")))
                .withColumn("timestamp", parse_observation_time(F.col("timestamp"))))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Per topic and top-level field: messages having it and messages where it is JSON null.

    Messages that are not JSON objects count only under ``_invalid_``.
    """
    parsed = messages.select("topic", parse_payload(value_text(F.col("value"))).alias("payload"))
    spark = messages.sparkSession
    fields = spark.sql(
        "SELECT topic, f.key AS field, is_variant_null(f.value) AS is_null "
        "FROM {m} LEFT JOIN LATERAL variant_explode_outer(payload) AS f "
        "WHERE payload IS NOT NULL", m=parsed)
    valid = (fields.where(F.col("field").isNotNull()).groupBy("topic", "field")
             .agg(F.count(F.lit(1)).alias("present"),
                  F.count(F.when(F.col("is_null"), F.lit(1))).alias("nulls")))
    invalid = (parsed.where(F.col("payload").isNull()).groupBy("topic")
               .agg(F.count(F.lit(1)).alias("present"))
               .select("topic", F.lit(INVALID_FIELD).alias("field"), "present", F.lit(0).cast("bigint").alias("nulls")))
    return valid.unionByName(invalid)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once to a topic: first delivery, copies and last time."""
    keyed = messages.select("topic", payload_digest(F.col("value")).alias("digest"), "timestamp", "partition", "offset")
    grouped = keyed.groupBy("topic", "digest").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_time"))
    return grouped.where(F.col("copies") >= 2).select(
        "topic", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("first.timestamp").alias("first_time"), "copies", "last_time")


def late_arrival_report(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per place, delay from observation to topic append for current readings, and how many were late."""
    rows = flattened_readings(messages).where(
        (F.col("type") == CURRENT_TYPE) & F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    lag = (epoch_micros(F.col("append_time")) - epoch_micros(F.col("timestamp"))) / F.lit(float(MICROS_PER_SECOND))
    lagged = rows.select("city", lag.alias("lag_s"))
    return lagged.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("lag_s") > late_seconds, F.lit(1))).alias("n_late"),
        F.max("lag_s").alias("max_lag_s"), F.avg("lag_s").alias("avg_lag_s"))


def raw_rows(flat: DataFrame) -> DataFrame:
    """Only the nine raw observation columns, in CSV header order."""
    return flat.select(*RAW_COLUMNS)
