"""Jobs over topic messages and the poller's transport log, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvinflow.operators import feeds, messages, mirror, storage
from kelvinflow.sources import tables

# Default topic names of the two feeds.
CURRENT_TOPIC = "weather_current"
FORECAST_TOPIC = "weather_forecast"
# Default object-store quota of the raw mirror, in GiB.
DEFAULT_LIMIT_GIB = 5.0
# Default base URL of the weather API (no trailing slash).
DEFAULT_API_BASE = "https://weather-api.example.com/data/2.5"


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level payload field occurs, and is null, per topic."""
    return messages.payload_field_profile(tables.feed_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, with first delivery and copies."""
    return messages.redelivery_report(tables.feed_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, delay from observation to topic and late arrivals."""
    return messages.late_arrival_report(tables.feed_messages(spark, data_dir))


def flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message flattened to a raw nine-column row (batch form of the landing stream)."""
    return messages.flatten_messages(tables.feed_messages(spark, data_dir))


def message_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and landing outcome (batch form of the streaming count)."""
    return messages.reject_counts(tables.feed_messages(spark, data_dir))


def request_fanout(spark: SparkSession, data_dir: str, base: str = DEFAULT_API_BASE) -> DataFrame:
    """One request URL per location and feed."""
    return feeds.request_fanout(tables.locations(spark, data_dir), base)


def fetch_outcome_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts used and outcome of every poll round."""
    return feeds.fetch_outcome_per_request(tables.feed_responses(spark, data_dir))


def feed_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of poll rounds per place, feed and day that ended with a usable answer."""
    return feeds.feed_availability_daily(tables.feed_responses(spark, data_dir))


def poll_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed request of both feeds, and every place given up for a round."""
    return feeds.poll_failure_log(tables.feed_responses(spark, data_dir))


def retry_exhaustion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful and failed poll rounds per place and feed."""
    return feeds.retry_exhaustion_report(tables.feed_responses(spark, data_dir))


def storage_quota_check(spark: SparkSession, data_dir: str, limit_gib: float = DEFAULT_LIMIT_GIB) -> DataFrame:
    """Total object-store usage and whether the mirror quota is exceeded."""
    return storage.storage_quota_check(tables.storage_objects(spark, data_dir), limit_gib)


def storage_usage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-store usage per bucket and top-level folder."""
    return storage.storage_usage_by_prefix(tables.storage_objects(spark, data_dir))


def free_mirror_space(spark: SparkSession, data_dir: str, limit_gib: float | None = None) -> DataFrame:
    """The oldest mirrored files to delete to bring usage within a limit."""
    return mirror.free_mirror_space(tables.storage_objects(spark, data_dir), limit_gib)
