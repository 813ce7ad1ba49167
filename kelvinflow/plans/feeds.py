"""Feed polling jobs: replay the transport log under the retry rules and publish tagged payloads.

The live poller (``kelvinflow.sources.http_feed``) fetches over HTTP inside
executor tasks; here the answers come from the recorded transport log in
``feed_responses``, replayed as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvinflow.operators import feeds
from kelvinflow.plans.messages import CURRENT_TOPIC, FORECAST_TOPIC
from kelvinflow.session import new_work_dir, use_utc
from kelvinflow.sources import tables
from kelvinflow.streaming.topics import publish


def poll_feed(spark: SparkSession, data_dir: str, feed: str, topic: str, topic_log: str | None = None) -> DataFrame:
    """Replay one feed's rounds, publish each successful round's tagged payload, return the messages."""
    use_utc(spark)
    msgs = feeds.published_messages(tables.feed_responses(spark, data_dir), feed, topic).cache()
    target = topic_log or f"{new_work_dir(spark, 'topics')}/log"
    publish(msgs, target)
    return msgs


def poll_current_feed(spark: SparkSession, data_dir: str, topic: str = CURRENT_TOPIC) -> DataFrame:
    """Current readings: up to five attempts a round, 10 s apart; successful rounds published."""
    return poll_feed(spark, data_dir, feeds.CURRENT_FEED, topic)


def poll_forecast_feed(spark: SparkSession, data_dir: str, topic: str = FORECAST_TOPIC) -> DataFrame:
    """Forecasts: one attempt a round; successful rounds published."""
    return poll_feed(spark, data_dir, feeds.FORECAST_FEED, topic).drop("attempts")
