"""Landing, loading, polling and storage jobs on small inputs built by the tests.

Payloads, responses and file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile


from pyspark.sql import functions as F

from kelvinflow.operators import feeds, storage
from kelvinflow.operators.messages import flatten_messages
from kelvinflow.plans.loading import load_curated_incremental
from kelvinflow.sinks import curated_table
from kelvinflow.sinks.csv_landing import landed_files
from kelvinflow.sources import tables
from kelvinflow.sources.csv_union import read_csv_by_name
from kelvinflow.sources.http_feed import poll_requests
from kelvinflow.streaming import landing

HEADER = "type,city,description,temperature,feels_like,humidity,wind,pressure,timestamp\n"


def _messages(spark):
    cur = {"name": "  oulu", "dt": 1767225600, "weather": [{"description": "snow"}],
           "main": {"temp": "270.15", "feels_like": 265.0, "humidity": 80.0, "pressure": 1000}, "wind": {"speed": 3.5},
           "type": "weather_current", "extra": None}
    fc = {"city": {"name": "Kemi"}, "type": "weather_forecast", "cnt": 2,
          "list": [{"dt": 1767236400, "weather": [{"description": "rain"}], "main": {"temp": 275.0}},
                   {"dt": 1767247200, "weather": [{"description": "mist"}], "main": {"temp": 276.0}}]}
    values = [json.dumps(cur), json.dumps(fc), "{broken", json.dumps({**cur, "type": "weather_alerts"}),
              json.dumps({**cur, "weather": []}), json.dumps({k: v for k, v in cur.items() if k != "type"}),
              json.dumps(cur)]
    rows = [("weather_current", 0, i, dt.datetime(2026, 1, 1, 0, i), None, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def test_batch_flatten_rules(spark):
    got = {r.offset: r for r in flatten_messages(_messages(spark)).collect()}
    assert sorted(got) == [0, 1, 6]
    assert got[0].city == "  oulu" and got[0].temperature == 270.15 and got[0].humidity == 80
    assert got[0].timestamp == "1767225600" and got[0].description == "snow"
    assert got[1].city == "Kemi" and got[1].temperature == 275.0 and got[1].timestamp == "1767236400"


def _stage(df, topic, prefix):
    staging = tempfile.mkdtemp(prefix="stage-")
    df.write.mode("overwrite").parquet(staging + "/out")
    os.makedirs(topic, exist_ok=True)
    for f in os.listdir(staging + "/out"):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, "out", f), os.path.join(topic, prefix + f))


def test_landing_stream_lands_once_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="land-")
    topic = os.path.join(work, "topic")
    _stage(_messages(spark).where("offset < 4"), topic, "a-")
    paths = landing.landing_paths(work)
    def clock():
        return dt.datetime(2026, 1, 2, 12, 0)
    landing.start_landing(spark, topic, paths, clock=clock).awaitTermination()
    first = landing.landed_log(spark, paths).count()
    assert first == 2
    _stage(_messages(spark).where("offset >= 4"), topic, "b-")
    landing.start_landing(spark, topic, paths, clock=clock).awaitTermination()
    log = landing.landed_log(spark, paths)
    assert sorted(r.offset for r in log.collect()) == [0, 1, 6]
    assert sorted(os.listdir(f"{paths.landing_dir}/ingest_date=20260102")) == ["batch=00000000", "batch=00000001"]
    files = [f.path.removeprefix("file:") for f in landed_files(spark, paths.landing_dir)]
    assert files and all(os.path.basename(f).startswith("weather_raw_data_20260102_") for f in files)
    first_lines = {open(f).readline() for f in files}
    assert first_lines == {HEADER}
    rejects = spark.read.parquet(paths.rejects_dir)
    assert sorted((r.offset, r.reason) for r in rejects.collect()) == [(2, "not_json"), (4, "malformed")]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_incremental_load_rounds_archive_and_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="load-")
    land = os.path.join(work, "landing")
    _write(f"{land}/weather_raw_data_20260101_a.csv", HEADER +
           "weather_current,  kaarnavesi,snow,270.15,268,80.0,3,1000,1767225600\n"
           "weather_current,Kaarnavesi,snow,280.15,268,80,3,1000,2026-01-01 00:00:00\n"
           "weather_alerts,Kaarnavesi,snow,270.15,268,80,3,1000,1767225700\n"
           "weather_alerts,Jäälampi,snow,270.15,268,80,3,1000,1767225700\n")
    _write(f"{land}/weather_raw_data_20260102_b.csv", HEADER +
           "weather_current,Kaarnavesi,mist,271.15,268,80,3,1000,1767225600\n"
           "weather_current,Routasalmi,mist,271.15,,80,3,1000,1767312000\n")
    _write(f"{land}/weather_raw_data_20260102_c.csv", HEADER +
           "weather_current,Oulu,mist,271.15,268,80,3,1000,1767312001,overflow\n")
    _write(f"{land}/weather_raw_data_20260102_d.txt", HEADER + "weather_current,Oulu,x,271,1,1,1,1,1767312002\n")
    _write(f"{land}/processed/weather_raw_data_20260102_e.csv", HEADER + "weather_current,Oulu,x,271,1,1,1,1,1767312003\n")
    table = curated_table.create_curated_table(spark, f"{work}/curated")
    locs = tables.locations(spark, sf001)
    reports = load_curated_incremental(spark, land, f"{work}/archive", table, locs, f"{work}/rejects")
    assert [(r.day, r.written) for r in reports] == [("20260101", 2), ("20260102", 1)]
    rows = curated_table.read_curated(spark, table).orderBy("id").collect()
    assert {(r.city, r.type, r.temperature, r.city_part) for r in rows[:2]} == {
        ("Kaarnavesi", "weather_current", -3.0, "kaarnavesi"), ("Jäälampi", "weather_alerts", -3.0, "other")}
    assert (rows[2].city, rows[2].temperature, rows[2].feels_like) == ("Routasalmi", -2.0, None)
    assert sorted(os.listdir(f"{work}/archive")) == ["weather_raw_data_20260101_a.csv", "weather_raw_data_20260102_b.csv"]
    assert os.path.exists(f"{land}/weather_raw_data_20260102_c.csv")
    rejected = spark.read.parquet(f"{work}/rejects").collect()
    assert [(r.city, r.reject_reason) for r in rejected] == [("Kaarnavesi", "type_not_allowed")]
    # Replaying the same files adds nothing; the archive keeps both copies.
    for name in os.listdir(f"{work}/archive"):
        if not name.startswith("."):
            shutil.copy(f"{work}/archive/{name}", f"{land}/{name}")
    load_curated_incremental(spark, land, f"{work}/archive", table, locs)
    assert curated_table.read_curated(spark, table).count() == 3
    assert "weather_raw_data_20260101_a.csv.1" in os.listdir(f"{work}/archive")


def test_poller_retries_and_tags(spark):
    calls, sleeps = [], []

    def fetch(url):
        calls.append(url)
        if "Oulu" in url:
            return 503, "busy"
        if "Kemi" in url and sum("Kemi" in c for c in calls) < 3:
            return None, None
        return 200, '{"name": "X", "type": "old", "v": null}'

    req = spark.createDataFrame([(1, "Oulu", "weather", "http://h/weather?q=Oulu"),
                                 (2, "Kemi", "weather", "http://h/weather?q=Kemi"),
                                 (3, "Oulu", "forecast", "http://h/forecast?q=Oulu")],
                                "location_id long, city string, feed string, url string").coalesce(1)
    got = {(r.city, r.feed): r for r in poll_requests(req, fetch, feeds.MAX_ATTEMPTS, 10.0, sleeps.append).collect()}
    assert got[("Oulu", "weather")].attempts == 5 and got[("Oulu", "weather")].error == "http_error"
    assert got[("Kemi", "weather")].attempts == 3 and got[("Kemi", "weather")].error is None
    assert got[("Oulu", "forecast")].attempts == 1

    responses = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "Oulu", "weather", a, dt.datetime(2026, 1, 1), s, b)
         for a, s, b in [(1, 500, "x"), (2, 200, "<html>"), (3, 200, '{"name": "O", "type": "t", "n": null}'),
                         (4, 200, '{"name": "late"}')]],
        "response_id long, round_start timestamp, city string, feed string, attempt int, requested_at timestamp, "
        "status int, body string")
    msgs = feeds.published_messages(responses, "weather", "weather_current").collect()
    assert len(msgs) == 1 and msgs[0].attempts == 3
    assert json.loads(msgs[0].value) == {"name": "O", "type": "weather_current", "n": None}


def test_quota_edges(spark):
    objs = spark.createDataFrame([("b", "a/1", "10"), ("b", "a/2", None), ("b", "c", "x"), ("b", "d", " 5 "),
                                  ("b", "e", "1.5"), ("b", "e", "1.5")], "bucket string, path string, size string")
    row = storage.storage_quota_check(objs, 15 / 1073741824).first()
    assert (row.total_bytes, row.counted, row.skipped, row.over_quota) == (15, 2, 3, False)
    empty = spark.createDataFrame([], "bucket string, path string, size string")
    assert storage.storage_quota_check(empty, 0.0).first().total_bytes == 0
    by = {(r.bucket, r.prefix): (r.objects, r.counted, r.bytes) for r in storage.storage_usage_by_prefix(objs).collect()}
    assert by[("b", "a")] == (2, 1, 10)


def test_csv_union_by_name(spark):
    work = tempfile.mkdtemp(prefix="union-")
    _write(f"{work}/a.csv", "b,a\n2,1\n")
    _write(f"{work}/b.csv", "a,b,c\n3,,5\n")
    got = sorted(tuple(r) for r in read_csv_by_name(spark, [f"{work}/a.csv", f"{work}/b.csv"], ("a", "b", "c"))
                 .select("line_no", "a", "b", "c").collect())
    assert got == [(2, "1", "2", None), (2, "3", None, "5")]


def test_running_total_before_matches_python(spark):
    from kelvinflow.operators.mirror import running_total_before
    rows = [(f"f{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "file_path string, bytes long")
    got = {r.file_path: r.before for r in running_total_before(df, "file_path", "bytes", "before", 7).collect()}
    acc, want = 0, {}
    for name, b in sorted(rows):
        want[name] = acc
        acc += b
    assert got == want


def test_poll_stream_rounds_and_restart(spark):
    """Poll rounds as a stream, answered from a made-up transport log; a restart polls only new rounds."""
    from kelvinflow.streaming.poll_source import register
    register(spark)
    work = tempfile.mkdtemp(prefix="poll-")
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    ok = '{"name": "A", "main": {"temp": 270.0}}'
    log = [("Oulu", "weather", t0, 1, 200, ok),
           ("Kemi", "weather", t0, 1, 503, "busy"), ("Kemi", "weather", t0, 2, 200, "<html>"),
           ("Kemi", "weather", t0, 3, 200, ok),
           ("Oulu", "weather", t0 + dt.timedelta(minutes=5), 1, None, None),
           ("Oulu", "weather", t0 + dt.timedelta(minutes=10), 1, 200, ok)]
    spark.createDataFrame(log, "city string, feed string, round_start timestamp, attempt int, status int, "
                               "body string").write.parquet(f"{work}/log")
    start = t0.replace(tzinfo=dt.timezone.utc).timestamp()

    def run(until):
        stream = (spark.readStream.format("weather_poll").option("feed", "weather").option("cities", "Oulu|Kemi")
                  .option("start", str(start)).option("until", str(until)).option("period_seconds", "300")
                  .option("transport", f"replay:{work}/log").load())
        (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start().awaitTermination())

    run(start + 299)
    first = {(r.city, r.round_start): (r.attempts, r.error) for r in spark.read.parquet(f"{work}/out").collect()}
    assert first == {("Oulu", t0): (1, None), ("Kemi", t0): (3, None)}
    run(start + 3 * 300 - 1)
    rows = spark.read.parquet(f"{work}/out").collect()
    got = {(r.city, r.round_start): (r.attempts, r.error) for r in rows}
    assert len(rows) == 6
    assert got[("Oulu", t0 + dt.timedelta(minutes=5))] == (5, "transport_error")
    assert got[("Oulu", t0 + dt.timedelta(minutes=10))] == (1, None)


def test_polling_publishes_tagged_rounds(spark, sf001):
    """A made-up transport log answers one round; only its successful polls are published, tagged."""
    from kelvinflow.streaming.poll_source import start_polling
    work = tempfile.mkdtemp(prefix="pollpub-")
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    log = [("Kaarnavesi", "weather", t0, 1, 200, '{"name": "Kaarnavesi", "type": "old"}'),
           ("Routasalmi", "weather", t0, 1, 500, "err")]
    spark.createDataFrame(log, "city string, feed string, round_start timestamp, attempt int, status int, "
                               "body string").write.parquet(f"{work}/log")
    locs = tables.locations(spark, sf001).where(F.col("city").isin("Kaarnavesi", "Routasalmi"))
    start = t0.replace(tzinfo=dt.timezone.utc).timestamp()
    start_polling(spark, locs, "weather", "weather_current", f"{work}/topic", f"{work}/ckpt",
                  transport=f"replay:{work}/log", start=start, until=start + 299).awaitTermination()
    got = spark.read.parquet(f"{work}/topic").collect()
    assert len(got) == 1 and json.loads(got[0].value) == {"name": "Kaarnavesi", "type": "weather_current"}


def test_polling_keeps_failures_start_and_offsets_over_restarts(spark, sf001):
    """A made-up transport log: the first place fails twice and then answers, the second is given up."""
    from kelvinflow.streaming import poll_source
    work = tempfile.mkdtemp(prefix="pollfail-")
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    log = [("Kaarnavesi", "weather", t0 + dt.timedelta(minutes=5 * r), a, 200 if a == 3 else 503,
            '{"name": "Kaarnavesi"}') for r in range(2) for a in (1, 2, 3)]
    spark.createDataFrame(log, "city string, feed string, round_start timestamp, attempt int, status int, "
                               "body string").write.parquet(f"{work}/log")
    locs = tables.locations(spark, sf001).where(F.col("city").isin("Kaarnavesi", "Routasalmi"))
    start = t0.replace(tzinfo=dt.timezone.utc).timestamp()
    for rounds in (1, 2, 2):
        poll_source.start_polling(spark, locs, "weather", "weather_current", f"{work}/topic", f"{work}/ckpt",
                                  transport=f"replay:{work}/log", start=start,
                                  until=start + 300 * rounds - 1).awaitTermination()
    failed = spark.read.parquet(f"{work}/topic-failures")
    assert failed.count() == 14 and failed.where("skipped").select("city", "attempt").distinct().collect() == [
        ("Routasalmi", 5)]
    assert failed.where("reason = 'http_error'").count() == 4
    offsets = [r["offset"] for r in spark.read.parquet(f"{work}/topic").collect()]
    assert len(offsets) == len(set(offsets)) == 2
    first = poll_source._kept_start(spark, f"{work}/other", None)
    assert poll_source._kept_start(spark, f"{work}/other", None) == first


def test_compaction_keeps_rows_and_ids_count_on(spark, sf001):
    work = tempfile.mkdtemp(prefix="compact-")
    table = curated_table.create_curated_table(spark, f"{work}/curated")
    day = dt.datetime(2026, 1, 1)
    top = 0
    for r in range(3):
        rows = [("weather_current", c, None, 1.0, 1.0, 80, 1.0, 1000, day + dt.timedelta(days=r, hours=h), p)
                for h in range(20) for c, p in (("Oulu", "other"), ("Väli d'Or", "väli d'or"))]
        made = spark.createDataFrame(rows, "type string, city string, description string, temperature double, "
                                           "feels_like double, humidity int, wind double, pressure int, "
                                           "timestamp timestamp, city_part string")
        written, top = curated_table.append_rows_with_ids(made, table, top)
        assert written == 40 and top == curated_table.max_id(spark, table) == 40 * (r + 1)
    before = sorted(map(tuple, curated_table.read_curated(spark, table).collect()), key=repr)
    report = curated_table.compact(spark, table, f"{work}/compacted").collect()
    assert len(report) == 2 and all(r["files_before"] >= 3 and r["files_after"] == 1 for r in report)
    assert sorted(map(tuple, curated_table.read_curated(spark, table).collect()), key=repr) == before
    assert curated_table.compact(spark, table, f"{work}/again").count() == 0
    assert curated_table.append_rows_with_ids(made.limit(0), table, top) == (0, top)
    assert curated_table.append_rows_with_ids(made, table, top) == (40, top + 40)
    assert curated_table.read_curated(spark, table).count() == 160


def test_streaming_load_loads_each_file_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="sload-")
    land = os.path.join(work, "landing")
    _write(f"{land}/weather_raw_data_20260101_a.csv", HEADER +
           "weather_current,Kaarnavesi,snow,270.15,268,80,3,1000,1767225600\n"
           "weather_current,kaarnavesi ,snow,280.15,268,80,3,1000,1767225600\n")
    _write(f"{land}/weather_raw_data_20260101_b.csv", HEADER +
           "weather_current,Oulu,mist,271.15,268,80,3,1000,1767312001,overflow\n")
    table = curated_table.create_curated_table(spark, f"{work}/curated")
    locs = tables.locations(spark, sf001)
    from kelvinflow.plans.loading import start_incremental_load
    start_incremental_load(spark, land, f"{work}/archive", table, locs, f"{work}/ckpt").awaitTermination()
    rows = curated_table.read_curated(spark, table).collect()
    assert [(r.city, r.temperature) for r in rows] == [("Kaarnavesi", -3.0)]
    _write(f"{land}/weather_raw_data_20260102_c.csv", HEADER +
           "weather_current,Kaarnavesi,snow,275.15,268,80,3,1000,1767225600\n"
           "weather_current,Routasalmi,mist,271.15,268,80,3,1000,1767312000\n")
    start_incremental_load(spark, land, f"{work}/archive", table, locs, f"{work}/ckpt").awaitTermination()
    rows = curated_table.read_curated(spark, table).collect()
    assert sorted((r.city, r.temperature) for r in rows) == [("Kaarnavesi", -3.0), ("Routasalmi", -2.0)]


def test_payload_with_leading_whitespace_is_an_object(spark):
    rows = [("weather_current", 0, 0, dt.datetime(2026, 1, 1), None,
             b'\n  {"type": "weather_current", "name": "Oulu", "dt": 1, "weather": [{"description": "x"}]}'),
            ("weather_current", 0, 1, dt.datetime(2026, 1, 1), None, b'["not", "an", "object"]')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                     "key binary, value binary")
    assert [r.offset for r in flatten_messages(df).collect()] == [0]


def test_replayed_landing_batch_lands_nothing_twice(spark):
    from kelvinflow.sinks.csv_landing import write_raw_batch
    work = tempfile.mkdtemp(prefix="replay-")
    rows = spark.createDataFrame(
        [("weather_current", "Oulu", "x", 270.0, 268.0, 80, 1.0, 1000, "1767225600", i) for i in range(5)],
        "type string, city string, description string, temperature double, feels_like double, humidity int, "
        "wind double, pressure int, timestamp string, _order long")
    first = write_raw_batch(rows, f"{work}/landing", "20260101", 7, f"{work}/staging")
    again = write_raw_batch(rows, f"{work}/landing", "20260101", 7, f"{work}/staging")
    assert first == again
    visible = [f for f in os.listdir(f"{work}/landing/ingest_date=20260101/batch=00000007") if not f.startswith(".")]
    assert sorted(visible) == sorted(os.path.basename(p) for p in first)
    lines = sum(len(open(p.replace("file:", "")).read().splitlines()) - 1 for p in first)
    assert lines == 5
