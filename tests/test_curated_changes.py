"""Repaired landed files, and places that get partitions of their own.  All observations are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kelvinflow.operators.constraints import list_places
from kelvinflow.plans import loading
from kelvinflow.sinks import curated_table

HEADER = "type,city,description,temperature,feels_like,humidity,wind,pressure,timestamp\n"


def write(path, *lines, header=HEADER):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "".join(line + "\n" for line in lines))


@pytest.fixture
def places(spark):
    return spark.createDataFrame([("Oulu", True), ("Turku", False), ("Pori", False)], "city string, listed boolean")


@pytest.mark.parametrize("by_day", [True, False])
def test_unreadable_files_wait_in_place_until_repaired(spark, tmp_path, places, by_day):
    land, archive = str(tmp_path / "landing"), str(tmp_path / "archive")
    write(f"{land}/raw_20260101_a.csv", "weather_current,Oulu,snow,270.15,,80,3,1000,1767225600")
    write(f"{land}/raw_20260101_b c.csv", "weather_current,Oulu,late,280.15,,80,3,1000,1767225600",
          'weather_current,Turku,"light\nsnow",271.15,,80,3,1000,1767225600', "weather_current,Oulu,x,1,1,1,1,1,1,over")
    table = curated_table.create_curated_table(spark, str(tmp_path / "table"))

    def load():
        return loading.load_curated_incremental(spark, land, archive, table, places, str(tmp_path / "rejects"),
                                                str(tmp_path / "ledger"), by_day)

    assert [(r.files, r.skipped_files, r.written) for r in load()] == [(2, 1, 1)]
    assert os.listdir(archive) != [] and os.path.exists(f"{land}/raw_20260101_b c.csv")
    noted = spark.read.schema(loading.LEDGER).parquet(str(tmp_path / "ledger")).collect()
    assert [(r["file_name"], r["reason"]) for r in noted] == [("raw_20260101_b c.csv", loading.OVERLONG_ROW)]
    assert load() == []
    write(f"{land}/raw_20260101_b c.csv", "weather_current,Oulu,late,280.15,,80,3,1000,1767225600",
          'weather_current,Turku,"light\nsnow",271.15,,80,3,1000,1767225600')
    assert [(r.files, r.skipped_files, r.written) for r in load()] == [(1, 0, 1)]
    rows = {r["city"]: (r["id"], r["description"]) for r in curated_table.read_curated(spark, table).collect()}
    assert rows == {"Oulu": (1, "snow"), "Turku": (2, "light\nsnow")}
    assert load() == [] and not [f for f in os.listdir(land) if f.endswith(".csv")]


@pytest.fixture
def stored(spark, tmp_path):
    table = curated_table.create_curated_table(spark, str(tmp_path / "table"))
    rows = [(kind, city, None, 1.0, None, 80, 1.0, 1000, dt.datetime(2026, 1, 1, h), "oulu" if city == "Oulu" else "other")
            for city in ("Oulu", "OULU", "Turku", "Pori", "Väli d'Or") for h in range(5)
            for kind in ("weather_current", "weather_forecast", "weather_alerts")
            if city != "Oulu" or kind != "weather_alerts"]
    made = spark.createDataFrame(rows, "type string, city string, description string, temperature double, feels_like double, "
                                       "humidity int, wind double, pressure int, timestamp timestamp, city_part string")
    curated_table.append_rows(made, table, 0)
    return table


def contents(spark, table):
    return sorted(map(tuple, curated_table.read_curated(spark, table).select(
        "id", "city", "type", "timestamp", "city_part").collect()))


def test_places_move_to_their_own_partitions(spark, tmp_path, stored, places):
    before = contents(spark, stored)
    added = spark.createDataFrame([("Turku",), ("Väli d'Or",), ("OULU",), ("Nowhere",), ("Turku",)], "city string")
    table = curated_table.give_own_partitions(spark, stored, added, str(tmp_path / "moved"), view="all_weather")
    moving = {"Turku", "Väli d'Or", "OULU"}
    want = [(i, c, t, at, c.lower() if c in moving else p) for i, c, t, at, p in before
            if c not in moving or t != "weather_alerts"]
    assert contents(spark, table) == want == contents(spark, "all_weather") and contents(spark, stored) == before
    aside = spark.read.parquet(str(tmp_path / "moved/set_aside")).collect()
    assert len(aside) == len(before) - len(want) == 15 and {r["reject_reason"] for r in aside} == {"type_not_allowed"}
    kept = {r["type"] for r in curated_table.read_curated(spark, table).where("city_part = 'oulu'").where(
        "_metadata.file_path not like '%/moved/%'").select("type").distinct().collect()}
    assert kept == set()  # OULU joined both of Oulu's partitions
    # again: nothing changes; later loads treat the places as listed
    assert curated_table.give_own_partitions(spark, table, added, str(tmp_path / "again")) == table
    write(str(tmp_path / "landing/raw_20260102.csv"), "weather_current,Turku,new,270.15,,80,3,1000,1767312000",
          "weather_current,Turku,old,270.15,,80,3,1000,1767225600", "weather_alerts,Turku,new,270.15,,80,3,1000,1767312000")
    loading.load_curated_incremental(spark, str(tmp_path / "landing"), str(tmp_path / "archive"), table, list_places(places, added))
    new = curated_table.read_curated(spark, table).where("city = 'Turku' and description is not null").collect()
    assert [(r["description"], r["city_part"]) for r in new] == [("new", "turku")]
    assert curated_table.read_curated(spark, table).count() == len(want) + 1


def test_a_failed_move_leaves_every_row_readable_once(spark, tmp_path, stored, monkeypatch):
    before = contents(spark, stored)
    added = spark.createDataFrame([("Turku",)], "city string")

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(curated_table, "create_curated_table", fail)
    with pytest.raises(OSError):
        curated_table.give_own_partitions(spark, stored, added, str(tmp_path / "first"))
    assert contents(spark, stored) == before
    monkeypatch.undo()
    table = curated_table.give_own_partitions(spark, stored, added, str(tmp_path / "second"))
    assert len(contents(spark, table)) == len(before) - 5
