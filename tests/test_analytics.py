"""Analytical operators against brute-force versions on small generated observations.

The observations are made up for the test: a few places, readings at irregular times over several days
(with gaps longer than a day, equal temperatures and repeated descriptions), plus forecasts.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from kelvinflow.operators import  neighbours, sequences

T0 = dt.datetime(2026, 1, 1)


def make_obs(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for city in ["Alpha", "Beta", "Gamma-Ö"]:
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 50))
        for _ in range(n if city != "Gamma-Ö" else 5):
            t += dt.timedelta(minutes=rnd.choice([5, 10, 30, 45, 61, 70, 180, 1500, 3000]), seconds=rnd.randint(0, 59))
            temp = round(rnd.choice([-12.5, -7.25, -3.0, 0.0, 1.5, 1.5, 4.2]) + rnd.randint(-3, 3), 2)
            desc = rnd.choice(["snow", "snow", "mist", None, "light rain"])
            rows.append(("weather_current", city, desc, temp, temp - 2, rnd.randint(60, 100), round(rnd.random() * 9, 2),
                         rnd.randint(980, 1030), t))
        for k in range(20):
            ft = T0 + dt.timedelta(hours=3 * rnd.randint(0, 200))
            rows.append(("weather_forecast", city, "snow", float(rnd.randint(-10, 5)), 0.0, 80, 1.0, 1000, ft))
    return rows


SCHEMA = ("type string, city string, description string, temperature double, feels_like double, humidity int, "
          "wind double, pressure int, timestamp timestamp")


@pytest.fixture(scope="module")
def obs(spark):
    rows = make_obs()
    # keep keys unique, as the curated table does
    seen, uniq = set(), []
    for r in rows:
        if (r[1], r[0], r[8]) not in seen:
            seen.add((r[1], r[0], r[8]))
            uniq.append(r)
    return spark.createDataFrame(uniq, SCHEMA), uniq


def current_rows(rows):
    return sorted([r for r in rows if r[0] == "weather_current"], key=lambda r: (r[1], r[8]))


def test_rolling_24h(obs):
    df, rows = obs
    got = {(r.city, r.timestamp): (r.n_window, r.avg_24h)
           for r in sequences.rolling_24h_temperature(df.where("type = 'weather_current'")).collect()}
    cur = current_rows(rows)
    for r in cur:
        win = [x[3] for x in cur if x[1] == r[1] and r[8] - dt.timedelta(hours=24) < x[8] <= r[8]]
        n, avg = got[(r[1], r[8])]
        assert n == len(win) and abs(avg - sum(win) / len(win)) < 1e-9


def test_gaps_and_runs(obs):
    df, rows = obs
    cur = current_rows(rows)
    gaps = {(r.city, r.gap_start): r.gap_minutes
            for r in sequences.poll_gap_report(df.where("type = 'weather_current'"), 30.0).collect()}
    want = {}
    for a, b in zip(cur, cur[1:]):
        if a[1] == b[1] and (b[8] - a[8]).total_seconds() / 60 > 30:
            want[(a[1], a[8])] = (b[8] - a[8]).total_seconds() / 60
    assert gaps.keys() == want.keys()
    assert all(abs(gaps[k] - want[k]) < 1e-9 for k in want)

    runs = sorted((r.city, r.run_start, r.run_end, r.description, r.n)
                  for r in sequences.weather_description_runs(df.where("type = 'weather_current'")).collect())
    desc = [r for r in cur if r[2] is not None]
    want_runs, start = [], None
    for i, r in enumerate(desc):
        prev = desc[i - 1] if i else None
        brk = prev is None or prev[1] != r[1] or prev[2] != r[2] or (r[8] - prev[8]) > dt.timedelta(hours=1)
        if brk:
            if start is not None:
                want_runs.append(start)
            start = [r[1], r[8], r[8], r[2], 1]
        else:
            start[2] = r[8]
            start[4] += 1
    want_runs.append(start)
    assert runs == sorted(tuple(x) for x in want_runs)


def test_gap_fill(obs):
    df, rows = obs
    cur = current_rows(rows)
    got = {(r.city, r.hour): (r.temperature, r.interpolated)
           for r in sequences.gap_fill_interpolation(df.where("type = 'weather_current'")).collect()}
    for city in {r[1] for r in cur}:
        pts = [r for r in cur if r[1] == city]
        h = pts[0][8].replace(minute=0, second=0)
        if h < pts[0][8]:
            h += dt.timedelta(hours=1)
        while h <= pts[-1][8]:
            before = [p for p in pts if p[8] <= h][-1]
            after = [p for p in pts if p[8] >= h][0]
            if before[8] == h:
                want = (before[3], False)
            else:
                frac = (h - before[8]) / (after[8] - before[8])
                want = (before[3] + (after[3] - before[3]) * frac, True)
            t, flag = got.pop((city, h))
            assert flag == want[1] and abs(t - want[0]) < 1e-9
            h += dt.timedelta(hours=1)
    assert not got


def test_asof(obs):
    df, rows = obs
    got = {(r.city, r.forecast_time): r.actual_time for r in sequences.forecast_vs_actual_asof(df).collect()}
    cur = current_rows(rows)
    for r in rows:
        if r[0] != "weather_forecast":
            continue
        cands = [c for c in cur if c[1] == r[1] and r[8] - dt.timedelta(hours=3) <= c[8] <= r[8]]
        assert got[(r[1], r[8])] == (max(c[8] for c in cands) if cands else None)


def test_cold_spells(obs):
    df, rows = obs
    cur = current_rows(rows)
    got = sorted((r.city, r.start_day, r.end_day, r.days) for r in
                 sequences.cold_spell_detection(df.where("type = 'weather_current'"), 2.0, 2).collect())
    want = []
    for city in {r[1] for r in cur}:
        daily = {}
        for r in cur:
            if r[1] == city:
                d = r[8].date()
                daily[d] = max(daily.get(d, -1e9), r[3])
        run = []
        for d in sorted(daily):
            if daily[d] < 2.0 and run and (d - run[-1]).days == 1:
                run.append(d)
            else:
                if len(run) >= 2:
                    want.append((city, run[0], run[-1], len(run)))
                run = [d] if daily[d] < 2.0 else []
        if len(run) >= 2:
            want.append((city, run[0], run[-1], len(run)))
    assert got == sorted(want)


def test_runs_continue_across_midnight(spark):
    rows = [("weather_current", "Alpha", "snow", 1.0, 0.0, 80, 1.0, 1000, dt.datetime(2026, 1, 1, 23, 40)),
            ("weather_current", "Alpha", "snow", 1.0, 0.0, 80, 1.0, 1000, dt.datetime(2026, 1, 2, 0, 10)),
            ("weather_current", "Alpha", "mist", 1.0, 0.0, 80, 1.0, 1000, dt.datetime(2026, 1, 2, 0, 20))]
    df = spark.createDataFrame(rows, SCHEMA)
    runs = sorted((r.description, r.n) for r in sequences.weather_description_runs(df).collect())
    assert runs == [("mist", 1), ("snow", 2)]


@pytest.mark.parametrize("job", ["rolling", "gaps", "neighbours"])
def test_window_frames_grow_with_the_rows_and_are_never_read_anew(spark, job):
    # a frame whose start moves, or that ends at its partition's end, costs the square of a busy place's readings
    rows = spark.createDataFrame([("A", dt.datetime(2026, 1, 1), 1.0)], "city string, timestamp timestamp, temperature double")
    places = spark.createDataFrame([("A", 1, 0.0, 0.0)], "city string, location_id int, latitude double, longitude double")
    made = {"rolling": sequences.rolling_24h_temperature, "gaps": sequences.gap_fill_interpolation,
            "neighbours": lambda df: neighbours.neighbour_consistency_check(df, places)}[job](rows)
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+), ([^)]+)\)", made._jdf.queryExecution().analyzed().toString())
    assert frames and all(low.startswith("unboundedpreceding") and "unbounded" not in high for low, high in frames)
