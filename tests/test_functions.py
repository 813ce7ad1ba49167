"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kelvinflow.functions.names import normalize_city
from kelvinflow.functions.numbers import kelvin_to_celsius, parse_double, parse_rounded_int
from kelvinflow.functions.timeparse import parse_observation_time


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_time_epochs_and_dates(spark):
    got = _one(spark, ["1713203987", " 1713203987.5 ", "-1", "20240101", "1713203988000", "NaN", "junk", None,
                       "2024-01-01 12:00", "2024-01-01T12:00:00+02:00", "2024-01-01 12:00:00Z",
                       "2024-01-01T12:00:00.123456789", "04/21/2025 10:00", "1770888141.0", "2024-02-30 10:00"],
               parse_observation_time)
    assert got == [
        dt.datetime(2024, 4, 15, 17, 59, 47), dt.datetime(2024, 4, 15, 17, 59, 47, 500000),
        dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 8, 23, 6, 15, 1), None, None, None, None,
        dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 12, 0),
        dt.datetime(2024, 1, 1, 12, 0, 0, 123456), None, dt.datetime(2026, 2, 12, 9, 22, 21), None]


def test_normalize_city(spark):
    raw = ["ylä-malmi", "o'fallon", "3rd lake", "\toulu ", "  helsinki", "TAMPERE  ", "nan", "   ", None,
           "ÖSTRA VIKHAMN", "o'marrow bay"]
    got = _one(spark, raw, normalize_city)
    assert got == ["Ylä-Malmi", "O'Fallon", "3Rd Lake", "Oulu", "Helsinki", "Tampere", "Nan", "", None,
                   "Östra Vikhamn", "O'Marrow Bay"]
    again = _one(spark, [g for g in got if g is not None], normalize_city)
    assert again == [g for g in got if g is not None]


def test_kelvin_rounding(spark):
    got = _one(spark, [285.0, 273.275, 273.149, 295.0, None], kelvin_to_celsius, "double")
    assert got == [11.85, 0.12, 0.0, 21.85, None]
    assert str(got[2]) == "0.0"


def test_number_parsing(spark):
    assert _one(spark, ["80.0", "80.6", "n/a", None, "  81 ", "1e3"], parse_rounded_int) == [80, 81, None, None, 81, 1000]
    d = _one(spark, ["274.1", "n/a", "NaN", ""], parse_double)
    assert d[0] == 274.1 and d[1] is None and d[2] != d[2] and d[3] is None
