"""A streaming source that polls the weather API: one micro-batch per poll round.

Each offset is a round number; a round starts every ``period_seconds`` after
``start`` (epoch seconds), so a query with ``trigger(processingTime=...)``
polls current readings every 5 minutes or forecasts every 12 hours, and a
restarted query resumes from its checkpointed round.  A round's places are
spread over input partitions and fetched on the executors, each with the
feed's attempt limit and a fixed wait between attempts; a failed round is a
row with its error, never a task error.

The API key is read on the executors from the environment variable named by
the ``api_key_env`` option, so it never appears in options, plans or rows.
For offline runs, ``transport=replay:<path>`` answers from a recorded
transport log (the poller's ``feed_responses`` table) instead of HTTP.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.parse
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

ROUND_SCHEMA = ("city string, feed string, round_start timestamp, attempts int, status int, body string, "
                "error string, failures array<struct<attempt int, requested_at timestamp, status int, reason string>>")
# Attempts allowed per round for each feed, and the fixed wait between attempts in seconds.
ATTEMPTS = {"weather": 5, "forecast": 1}
# Seconds between the rounds of each feed.
PERIOD_SECONDS = {"weather": 300, "forecast": 12 * 3600}
WAIT_SECONDS = 10.0


class RoundPartition(InputPartition):
    """One round's share of places."""

    def __init__(self, round_no: int, round_start: float, cities: list[str]):
        self.round_no = round_no
        self.round_start = round_start
        self.cities = cities


def _is_object(body: str | None) -> bool:
    try:
        return body is not None and isinstance(json.loads(body), dict)
    except ValueError:
        return False


class _Replay:
    """Answers from a recorded transport log: (city, feed, round_start, attempt) -> (status, body)."""

    def __init__(self, path: str, feed: str, cities: list[str], round_start: dt.datetime):
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        table = ds.dataset(path).to_table(
            columns=["city", "feed", "round_start", "attempt", "status", "body"],
            filter=(pc.field("feed") == feed) & pc.field("city").isin(cities))
        self.answers = {}
        for r in table.to_pylist():
            started = r["round_start"]
            if started is not None and started.tzinfo is not None:
                started = started.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if started == round_start:
                self.answers[(r["city"], r["attempt"])] = (r["status"], r["body"])

    def fetch(self, city: str, attempt: int) -> tuple[int | None, str | None]:
        return self.answers.get((city, attempt), (None, None))


class PollStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.feed = options.get("feed", "weather")
        self.base = options.get("base", "").rstrip("/")
        self.cities = [c for c in options.get("cities", "").split("|") if c]
        self.period = float(options.get("period_seconds", str(PERIOD_SECONDS.get(self.feed, 300))))
        self.start = float(options.get("start", str(time.time())))
        self.until = float(options["until"]) if "until" in options else None
        self.per_partition = int(options.get("places_per_partition", "8"))
        self.transport = options.get("transport", "http")
        self.api_key_env = options.get("api_key_env", "WEATHER_API_KEY")
        self.wait = float(options.get("wait_seconds", str(WAIT_SECONDS)))
        self.timeout = float(options.get("timeout_seconds", "10"))

    def initialOffset(self) -> dict:
        return {"round": 0}

    def latestOffset(self) -> dict:
        now = time.time() if self.until is None else min(time.time(), self.until)
        return {"round": max(0, int((now - self.start) // self.period) + 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        parts = []
        for r in range(start["round"], end["round"]):
            for i in range(0, len(self.cities), self.per_partition):
                parts.append(RoundPartition(r, self.start + r * self.period, self.cities[i:i + self.per_partition]))
        return parts

    def _http(self, city: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.request
        key = os.environ.get(self.api_key_env, "")
        url = f"{self.base}/{self.feed}?q={urllib.parse.quote_plus(city)}&APPID={key}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    def read(self, partition: RoundPartition) -> Iterator[tuple]:
        started = dt.datetime.fromtimestamp(partition.round_start, dt.timezone.utc).replace(tzinfo=None)
        replay = None
        if self.transport.startswith("replay:"):
            replay = _Replay(self.transport[len("replay:"):], self.feed, partition.cities, started)
        limit = ATTEMPTS.get(self.feed, 1)
        for city in partition.cities:
            status = body = None
            error = "no attempt"
            n, failures = 0, []
            for n in range(1, limit + 1):
                asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = replay.fetch(city, n) if replay else self._http(city)
                if status == 200 and _is_object(body):
                    error = None
                    break
                error = "transport_error" if status is None else ("http_error" if status != 200 else "bad_body")
                failures.append((n, asked, status, error))
                if n < limit and replay is None:
                    time.sleep(self.wait)
            yield (city, self.feed, started, n, status, body if error is None else None, error, failures)

    def commit(self, end: dict) -> None:
        pass


class WeatherPollSource(DataSource):
    """``spark.readStream.format("weather_poll")``: poll rounds of one feed as a stream."""

    @classmethod
    def name(cls) -> str:
        return "weather_poll"

    def schema(self) -> str:
        return ROUND_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollStreamReader(self.options)


def register(spark) -> None:
    """Make ``format("weather_poll")`` available in this session.

    The source's classes are shipped to the Python workers by value, so the
    executors need only PySpark and PyArrow, not this package.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(WeatherPollSource)


def _kept_start(spark, checkpoint: str, start: float | None) -> float:
    """Time of round 0: as given, or as kept beside the checkpoint since the first run."""
    if start is not None:
        return start
    kept = f"{checkpoint.rstrip('/')}-start"
    spark.createDataFrame([(time.time(),)], "start double").coalesce(1).write.mode("ignore").parquet(kept)
    return spark.read.parquet(kept).first()["start"]


def start_polling(spark, locations, feed: str, topic: str, topic_log: str, checkpoint: str,
                  base: str = "", period_seconds: float | None = None, transport: str = "http",
                  start: float | None = None, until: float | None = None, kafka_servers: str | None = None,
                  processing_time: str | None = None, failure_log: str | None = None):
    """Poll one feed for every location as a stream and publish each successful round's tagged payload.

    ``processing_time`` (such as ``"5 minutes"`` or ``"12 hours"``) keeps
    polling; without it the query runs the rounds due so far and stops.
    Rounds are ``period_seconds`` apart (by default 5 minutes for current readings, 12 hours for forecasts) from
    ``start`` on, by default the time of the first run on this ``checkpoint``; a restart goes on with the next round.
    Failed attempts are appended to ``failure_log``, by default beside the topic log: one folder for each
    micro-batch, which a replay of that batch writes anew.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from kelvinflow.functions.payload import tag_with_topic
    from kelvinflow.session import use_utc
    from kelvinflow.streaming.topics import publish

    register(spark)
    use_utc(spark)
    failure_log = failure_log or f"{topic_log.rstrip('/')}-failures"
    cities = [r["city"] for r in locations.select("city").distinct().orderBy("city").collect()]
    reader = (spark.readStream.format("weather_poll").option("feed", feed).option("base", base)
              .option("cities", "|".join(cities))
              .option("period_seconds", str(period_seconds or PERIOD_SECONDS[feed]))
              .option("transport", transport).option("start", str(_kept_start(spark, checkpoint, start))))
    if until is not None:
        reader = reader.option("until", str(until))
    rounds = reader.load()

    def keep(batch, batch_id: int) -> None:
        batch = batch.persist()  # a second read would ask again
        failed = batch.select("city", "feed", "round_start", "error", F.inline("failures")).withColumn(
            "skipped", F.col("error").isNotNull() & (F.col("attempt") == F.max("attempt").over(
                Window.partitionBy("city", "feed", "round_start")))).drop("error")
        failed.write.mode("overwrite").parquet(f"{failure_log}/batch={batch_id}")
        publish(batch.where(F.col("error").isNull()).select(
            F.lit(topic).alias("topic"), F.encode(tag_with_topic(F.col("body"), F.lit(topic)), "UTF-8").alias("value")),
            topic_log, kafka_servers)
        batch.unpersist()

    writer = (rounds.writeStream.foreachBatch(keep)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
