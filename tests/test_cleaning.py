"""Cleaning rules, on hand-built landed rows and against a brute-force version over real tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from kelvinflow.operators.cleaning import clean_observations, dedup_first_per_key
from kelvinflow.operators.curated import curated_observations, reject_reason_report
from kelvinflow.sources import tables

COLS = ["file_path", "line_no", "type", "city", "description", "temperature", "feels_like", "humidity",
        "wind", "pressure", "timestamp", "extra"]


def landed(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in COLS))


def row(path, line, city, ts, temp, feels="280", type_="weather_current", extra=None):
    return (path, line, type_, city, "clear", temp, feels, "80.0", "3.5", "1012", ts, extra)


def test_one_observation_in_many_spellings_is_stored_once(spark):
    f = "weather_raw_data/weather_raw_data_20260110_0.csv"
    spellings = [("\tylä-MYLLY", "2026-01-10T08:30:00+02:00"), ("Ylä-Mylly ", "1768026600"), ("ylä-mylly", "1768026600.0"),
                 ("YLÄ-MYLLY", "2026-01-10 06:30")]
    rows = [row(f, 2 + i, city, at, str(260 + i), "251.4") for i, (city, at) in enumerate(spellings)]
    rows.append(row(f, 9, "o'hara", "2026-01-10 06:30:01", "273.149", None))
    got = sorted(clean_observations(landed(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.city, r.timestamp, r.temperature, r.feels_like, r.humidity) for r in got] == [
        (2, "Ylä-Mylly", dt.datetime(2026, 1, 10, 6, 30), -13.15, -21.75, 80),
        (9, "O'Hara", dt.datetime(2026, 1, 10, 6, 30, 1), 0.0, None, 80)]


def test_first_row_wins_and_missing_first_loses_key(spark):
    f, g = "weather_raw_data/a_20240101.csv", "weather_raw_data/b_20240101.csv"
    rows = [row(g, 2, "Oulu", "100", "280"), row(f, 9, "oulu", "100", "290"),   # f sorts first: 290 wins
            row(f, 2, "Tampere", "200", None), row(f, 3, "Tampere", "200", "280"),  # first lacks temperature
            row(f, 4, None, "300", "280"), row(f, 5, "Kemi", "400", "280", feels=None),
            row(f, 6, "Kemi", "500", "NaN")]
    got = {(r.city, r.temperature, r.feels_like) for r in clean_observations(landed(spark, rows)).collect()}
    assert got == {("Oulu", 16.85, 6.85), ("Kemi", 6.85, None)}


def test_unreadable_and_misplaced_files_are_skipped(spark):
    rows = [row("weather_raw_data/x_20240101.csv", 2, "Oulu", "100", "280"),
            row("weather_raw_data/x_20240101.csv", 3, "Oulu", "101", "280", extra="junk"),
            row("weather_raw_data/y_20240101.txt", 2, "Oulu", "102", "280"),
            row("weather_raw_data/processed/z_20240101.csv", 2, "Oulu", "103", "280"),
            row("weather_raw_data/w_20240101.csv", 2, "Oulu", "104", "280")]
    got = [r.file_path for r in clean_observations(landed(spark, rows)).collect()]
    assert got == ["weather_raw_data/w_20240101.csv"]


def _brute_clean(pdf: pd.DataFrame) -> pd.DataFrame:
    """Straightforward row-by-row version of the cleaning rules, for comparison."""
    def readable(p):
        parent = p.rsplit("/", 1)[0] if "/" in p else ""
        return p.endswith(".csv") and not parent.endswith("processed")
    bad = set(pdf.loc[pdf["extra"].notna(), "file_path"])
    pdf = pdf[pdf["file_path"].map(readable) & ~pdf["file_path"].isin(bad)]
    pdf = pdf.sort_values(["file_path", "line_no"])

    def ts(x):
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return None
        t = str(x).strip()
        if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
            v = float(t)
            return None if abs(v) > 9223372036 else pd.Timestamp(round(v * 1e6), unit="us")
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?", t)
        if not m:
            return None
        try:
            stamp = pd.Timestamp(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        return stamp.tz_convert("UTC").tz_localize(None) if stamp.tzinfo else stamp

    def city(c):
        if c is None:
            return None
        out = re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), c)
        return out.strip()

    def num(x):
        try:
            return float(x)
        except (TypeError, ValueError):
            return None

    seen, out = set(), []
    for r in pdf.itertuples(index=False):
        t, c = ts(r.timestamp), city(r.city)
        key = (c, r.type, t)
        if key in seen:
            continue
        seen.add(key)
        temp = num(r.temperature)
        if t is None or c is None or temp is None or math.isnan(temp):
            continue
        out.append((r.file_path, r.line_no, c, t, round(temp - 273.15, 2)))
    return pd.DataFrame(out, columns=["file_path", "line_no", "city", "timestamp", "temperature"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(path, "landed_rows.parquet"))
    pdf = pdf.astype(object).where(pdf.notna(), None)
    want = _brute_clean(pdf)
    got = clean_observations(tables.landed_rows(spark, path)).select(
        "file_path", "line_no", "city", "timestamp", "temperature").toPandas()
    key = ["file_path", "line_no"]
    merged = want.merge(got, on=key, how="outer", suffixes=("_w", "_g"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    assert (merged["city_w"] == merged["city_g"]).all()
    assert (pd.to_datetime(merged["timestamp_w"]) == pd.to_datetime(merged["timestamp_g"])).all()
    assert ((merged["temperature_w"] - merged["temperature_g"]).abs() < 1e-9).all()


def test_reject_reasons_account_for_every_row(spark, sf001):
    landed_df = tables.landed_rows(spark, sf001)
    report = {r.reason: r.n for r in reject_reason_report(landed_df, tables.locations(spark, sf001)).collect()}
    assert sum(report.values()) == landed_df.count()
    stored = curated_observations(landed_df, tables.locations(spark, sf001)).count()
    assert report["loaded"] == stored


def test_dedup_repeats_sum(spark, sf001):
    landed_df = tables.landed_rows(spark, sf001)
    d = dedup_first_per_key(landed_df)
    total = d.agg({"repeats": "sum"}).first()[0] + d.count()
    from kelvinflow.operators.cleaning import readable_rows
    assert total == readable_rows(landed_df).count()
