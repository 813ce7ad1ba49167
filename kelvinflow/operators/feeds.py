"""Feed polling: request fan-out and the outcome of every poll round.

The poller's transport log (one row per HTTP attempt) is replayed under the
retry limits of each feed: current readings get up to five attempts a round,
forecasts one.  An attempt succeeds on status 200 with a body that is a JSON
object; the first success ends the round and later rows were never requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.functions.payload import parse_payload, tag_with_topic

# Feed names of the two endpoints and their attempt limits per round.
CURRENT_FEED = "weather"
FORECAST_FEED = "forecast"
FEEDS = (CURRENT_FEED, FORECAST_FEED)
MAX_ATTEMPTS = {CURRENT_FEED: 5, FORECAST_FEED: 1}
# Fixed wait between attempts of one round, in seconds.
RETRY_WAIT_SECONDS = 10

OK = "ok"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"
BAD_BODY = "bad_body"


def form_encode(text: F.Column) -> F.Column:
    """UTF-8 form encoding: space as +, letters, digits and - . _ * kept, other bytes as %XX."""
    return F.url_encode(text)


def request_fanout(locations: DataFrame, base: str) -> DataFrame:
    """One request per location and feed: ``base/feed?q=<encoded place>``; no API key in rows."""
    requests = locations.select("location_id", "city", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    url = F.concat(F.lit(base.rstrip("/") + "/"), F.col("feed"), F.lit("?q="), form_encode(F.col("city")))
    return requests.select("location_id", "city", "feed", url.alias("url"))


def attempt_limit(feed: F.Column) -> F.Column:
    """Attempts allowed per round for a feed."""
    return (F.when(feed == CURRENT_FEED, F.lit(MAX_ATTEMPTS[CURRENT_FEED]))
            .when(feed == FORECAST_FEED, F.lit(MAX_ATTEMPTS[FORECAST_FEED])))


def attempt_outcome(status: F.Column, body: F.Column) -> F.Column:
    """ok, http_error, transport_error or bad_body for one attempt."""
    return (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
            .when(status != 200, F.lit(HTTP_ERROR))
            .when(parse_payload(body).isNull(), F.lit(BAD_BODY))
            .otherwise(F.lit(OK)))


def used_attempts(responses: DataFrame) -> DataFrame:
    """Attempts a correct poller makes: within the limit, up to and including the first success.

    Rows beyond the feed's limit are dropped first, so each round's window
    holds at most that many rows; within it, rows after the first success
    were never requested and drop out too.
    """
    tried = (responses.where(F.col("attempt") <= attempt_limit(F.col("feed")))
             .withColumn("outcome", attempt_outcome(F.col("status"), F.col("body"))))
    w = Window.partitionBy("city", "feed", "round_start")
    ok_at = F.min(F.when(F.col("outcome") == OK, F.col("attempt"))).over(w)
    marked = tried.withColumn("ok_at", ok_at)
    return marked.where(F.col("ok_at").isNull() | (F.col("attempt") <= F.col("ok_at"))).drop("ok_at")


def poll_failure_log(responses: DataFrame) -> DataFrame:
    """Every attempt made that failed, with its reason, and whether the place was then given up for the round."""
    made = Window.partitionBy("city", "feed", "round_start")
    # a success ends its round, so a failed attempt is the last one only in a round without success
    used = used_attempts(responses).withColumn("skipped", F.col("attempt") == F.max("attempt").over(made))
    return used.where(F.col("outcome") != OK).select(
        "city", "feed", "round_start", "attempt", "requested_at", "status", F.col("outcome").alias("reason"), "skipped")


def fetch_outcome_per_request(responses: DataFrame) -> DataFrame:
    """Per poll round: attempts used and how the last used attempt ended."""
    used = used_attempts(responses)
    rounds = used.groupBy("city", "feed", "round_start").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct("outcome", "status"), "attempt").alias("last"))
    return rounds.select("city", "feed", "round_start", "attempts", F.col("last.outcome").alias("outcome"),
                         F.col("last.status").alias("last_status"))


def retry_exhaustion_report(responses: DataFrame) -> DataFrame:
    """Per place and feed: rounds, successful and failed rounds, and mean attempts used."""
    rounds = fetch_outcome_per_request(responses)
    return rounds.groupBy("city", "feed").agg(
        F.count(F.lit(1)).alias("rounds"), F.count(F.when(F.col("outcome") == OK, F.lit(1))).alias("ok_rounds"),
        F.count(F.when(F.col("outcome") != OK, F.lit(1))).alias("failed_rounds"),
        F.avg("attempts").alias("avg_attempts"))


def published_messages(responses: DataFrame, feed: str, topic: str) -> DataFrame:
    """Successful rounds of one feed as messages: the body tagged with ``type = topic``.

    Columns: city, round_start, attempts, topic, value (UTF-8 JSON bytes).
    """
    used = used_attempts(responses.where(F.col("feed") == feed))
    ok = used.where(F.col("outcome") == OK)
    return ok.select("city", "round_start", F.col("attempt").cast("int").alias("attempts"),
                     F.lit(topic).alias("topic"),
                     F.encode(tag_with_topic(F.col("body"), F.lit(topic)), "UTF-8").alias("value"))


def feed_availability_daily(responses: DataFrame) -> DataFrame:
    """Per place, feed and UTC day of the round: rounds, successful rounds and their share.

    Built on the per-round outcomes, so the retry limits of each feed apply.
    """
    rounds = fetch_outcome_per_request(responses)
    daily = rounds.groupBy("city", "feed", F.to_date("round_start").alias("day")).agg(
        F.count(F.lit(1)).alias("rounds"), F.count(F.when(F.col("outcome") == OK, F.lit(1))).alias("ok_rounds"))
    return daily.withColumn("availability", F.col("ok_rounds") / F.col("rounds"))
