"""Live polling of the weather API inside Spark tasks.

Requests (one per place and feed) are spread over partitions and fetched by
``mapInPandas``, so polling many places runs in parallel on the executors.
Each round tries at most the feed's attempt limit, waiting a fixed interval
between attempts; a failed round is a row with its outcome, never a task
error.  The API key is added to the URL inside the task only: it never
appears in a column, a plan or a log line.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("location_id bigint, city string, feed string, attempts int, status int, body string, "
                "error string")

Fetch = Callable[[str], tuple[int | None, str | None]]


def http_fetch(api_key: str, timeout: float = 10.0) -> Fetch:
    """A fetch function for the real API: GET ``url&APPID=key``; (status, body), or (None, None) on transport errors."""
    def fetch(url: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(f"{url}&APPID={api_key}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return fetch


def _is_json_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body), dict) if body is not None else False
    except ValueError:
        return False


def poll_requests(requests: DataFrame, fetch: Fetch, limits: dict[str, int], wait_seconds: float = 10.0,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request (``location_id, city, feed, url``) with retries; one row per request.

    ``attempts`` is how many were made; ``status``/``body`` are the last
    answer's.  ``error`` names why the round failed (null on success).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                limit = limits.get(r.feed, 1)
                status = body = None
                error = "no attempt"
                n = 0
                for n in range(1, limit + 1):
                    status, body = fetch(r.url)
                    if status == 200 and _is_json_object(body):
                        error = None
                        break
                    error = "transport_error" if status is None else ("http_error" if status != 200 else "bad_body")
                    if n < limit:
                        sleep(wait_seconds)
                out.append((r.location_id, r.city, r.feed, n, status, body, error))
            yield pd.DataFrame(out, columns=["location_id", "city", "feed", "attempts", "status", "body", "error"])
    return requests.select("location_id", "city", "feed", "url").mapInPandas(run, FETCH_SCHEMA)
