"""Neighbouring places, forecast bias, and reports over a stored table.  Places and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

import pytest

from kelvinflow.operators import neighbours
from kelvinflow.plans import curated_jobs, observations

PLACES = "location_id long, city string, latitude double, longitude double"
T0 = dt.datetime(2026, 1, 10)


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("radius", [300.0, 2500.0, 30000.0])
def test_nearby_places_at_poles_and_date_line(spark, radius):
    rnd = random.Random(4)
    spots = {f"P{i:03}".replace("0", "o"): (rnd.choice([-89.5, 89, 0, 60]) + rnd.random(), rnd.choice([-180, 179, 0, 24]) + rnd.random())
             for i in range(60)}
    rows = [(i, c, *at) for i, (c, at) in enumerate(spots.items())]
    rows += [(99, rows[0][1], 0.0, 100.0), (100, "Nowhere", None, 1.0), (101, None, 0.0, 0.0)]
    got = [tuple(r) for r in neighbours.nearby_places(spark.createDataFrame(rows, PLACES), radius).collect()]
    named = {c.capitalize(): at for c, at in spots.items()}
    assert len(got) == len(set(got))
    assert {(a.lower(), b.lower()) for a, b in got} == {
        (a.lower(), b.lower()) for a in named for b in named if a != b and distance(named[a], named[b]) <= radius}


def test_readings_beside_their_neighbours(spark):
    rnd = random.Random(5)
    places = [(i, c, 60.0 + i / 10, 25.0) for i, c in enumerate(["Aa", "Bb", "Cc", "Dd", "Ee"])] + [(9, "Far", -60.0, 25.0)]
    rows = {(c, T0 + dt.timedelta(minutes=rnd.randrange(0, 1500, 5))): float(rnd.choice([-30, 0, 0.25, 1, 2.5]))
            for c in ("Aa", "Bb", "Cc", "Dd", "Ee", "Far", "Unknown") for _ in range(40)}
    made = spark.createDataFrame([(*k, v) for k, v in rows.items()], "city string, timestamp timestamp, temperature double")
    got = {(r["city"], r["timestamp"]): tuple(r)[2:] for r in neighbours.neighbour_consistency_check(
        made, spark.createDataFrame(places, PLACES)).collect()}
    near = {"Aa", "Bb", "Cc", "Dd", "Ee"}
    for (city, at), value in rows.items():
        beside = []
        for other in near - {city} if city in near else ():
            seen = [(abs(t - at), t, v) for (c, t), v in rows.items() if c == other and abs(t - at) <= dt.timedelta(hours=1)]
            beside += [min(seen)[2]] if seen else []
        middle = statistics.median(beside) if beside else None
        diff = None if middle is None else round(value - middle, 3)
        assert got.pop((city, at)) == (value, len(beside), middle, diff, len(beside) >= 3 and abs(diff) > 10)
    assert not got


def test_reports_read_the_stored_table(spark, sf001):
    reports = (observations.daily_temperature_trend, observations.partition_row_counts, observations.poll_gap_report,
               curated_jobs.pruned_city_type_scan)
    cleaned = [sorted(map(str, report(spark, sf001).collect())) for report in reports]
    spark.conf.set(observations.CURATED_TABLE, curated_jobs.build_curated_table(spark, sf001))
    try:
        stored = [report(spark, sf001) for report in reports]
        assert [sorted(map(str, rows.collect())) for rows in stored] == cleaned
        assert not any("landed_rows" in f for rows in stored for f in rows.inputFiles())
    finally:
        spark.conf.unset(observations.CURATED_TABLE)
