"""Numeric parsing and unit conversion for raw observation fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the Kelvin and Celsius scales.
KELVIN_OFFSET = 273.15


def parse_double(text: Column) -> Column:
    """Text to double; unparseable text gives null, ``NaN`` stays NaN."""
    return F.trim(text.cast("string")).try_cast("double")


def parse_rounded_int(text: Column) -> Column:
    """Text to the nearest integer (``80.0`` gives 80); unparseable or out of range gives null."""
    value = parse_double(text)
    return F.when(~F.isnan(value), F.round(value, 0).try_cast("int"))


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Kelvin to Celsius, rounded half-even to 2 decimals; -0.0 comes out as 0.0.

    The rounding scales by 100, rounds to the nearest even integer and scales
    back, which is what array libraries do for ``round(x, 2)`` on doubles.
    """
    return F.rint((kelvin - F.lit(KELVIN_OFFSET)) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def is_missing(value: Column) -> Column:
    """True for null or NaN."""
    return value.isNull() | F.isnan(value)
