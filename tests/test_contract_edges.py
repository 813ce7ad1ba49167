"""Edges of single rules: payload text, ranks of equal ranges, default times, undated files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kelvinflow.functions.payload import field, parse_payload
from kelvinflow.plans.loading import UNDATED, rounds_of
from kelvinflow.session import use_utc
from kelvinflow.sinks import curated_table


def test_only_one_whole_object_is_a_payload(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1},{"a":2}', '{"a":1}]', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(field(parse_payload(F.col("t")), "$.a"))
    assert [r[0] for r in rows.collect()] == ["1", "1", None, None, None, None, None, None]


def test_undated_files_are_loaded_last():
    assert list(rounds_of(["x/notes.csv", "x/raw_20260102.csv", "x/raw_20260101.csv", "x/raw_20260101.txt"])) == [
        "20260101", "20260102", UNDATED]


def test_the_last_of_repeated_keys_counts(spark):
    use_utc(spark)
    row = spark.sql("""select '{"type": "a", "type": "b", "x": {"y": 1, "y": 2}}' as v""")
    payload = parse_payload(F.col("v"))
    assert tuple(row.select(field(payload, "$.type"), field(payload, "$.x.y")).first()) == ("b", "2")


def test_times_keep_the_digits_they_were_sent_with(spark):
    # made-up payloads
    sent = ['{"dt":1769904000.0}', '{"dt" : 1.7699e9 , "a": 1}', '{"dt":1769904000}', '{"dt":"x 1.0"}', '{"dt":null}',
            r'{"s":"\"dt\":1.50,","dt":-0.50}', '{"dt":1.5.2}', '{"dt":01.5}']
    rows = spark.createDataFrame([(t,) for t in sent], "t string").select(parse_payload(F.col("t")).alias("p"))
    assert [r[0] for r in rows.select(field(F.col("p"), "$.dt")).collect()] == [
        "1769904000.0", "1.7699e9", "1769904000", "x 1.0", None, "-0.50", None, None]
    assert rows.select(field(F.col("p"), "$.s")).collect()[5][0] == '"dt":1.50,'


def test_empty_types_are_stored_and_partitions_pruned(spark, tmp_path):
    rows = [(kind, "Pori", None, 1.0, None, 80, 1.0, 1000, dt.datetime(2026, 1, 1, h), "other")
            for h in range(3) for kind in ("", "~", "~x", "weather_current")]
    made = spark.createDataFrame(rows, "type string, city string, description string, temperature double, feels_like double, "
                                       "humidity int, wind double, pressure int, timestamp timestamp, city_part string")
    table = curated_table.create_curated_table(spark, str(tmp_path / "table"))
    for part in (made.where("hour(timestamp) = 0"), made.where("hour(timestamp) > 0")):
        curated_table.append_rows(part, table, curated_table.max_id(spark, table))
    report = curated_table.compact(spark, table, str(tmp_path / "compacted"))
    assert {r["type"] for r in report.collect()} == {"", "~", "~x", "weather_current"}
    stored = curated_table.read_curated(spark, table)
    assert {(r["type"], r["n"]) for r in stored.groupBy("type").agg(F.count("*").alias("n")).collect()} == {
        ("", 3), ("~", 3), ("~x", 3), ("weather_current", 3)}
    for kind in ("", "weather_current"):
        files = stored.where((F.col("type") == kind) & (F.col("city_part") == "other"))
        assert "PartitionFilters: []" not in files._jdf.queryExecution().toString() and files.count() == 3
