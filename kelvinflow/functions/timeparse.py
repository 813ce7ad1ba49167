"""Observation-time parsing.

Raw observation times mix epoch seconds (as numbers or numeric text) with date
strings.  Numeric text is always read as epoch seconds, so ``20240101`` lies in
1970, as the feed's own consumer treats it.  Anything else must be an ISO-like
``yyyy-MM-dd[ T]HH:mm[:ss[.fff]]`` with an optional ``Z`` or ``+HH:MM`` offset;
times without an offset are UTC.  Unparseable text gives null.

All of it is built from native column expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch value (in seconds) that still fits a microsecond timestamp;
# anything larger, such as an epoch in milliseconds, is out of range.
MAX_EPOCH_SECONDS = 9223372036

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})"
              r"(:([0-9]{2})(\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Numeric text as epoch seconds, fraction kept to the microsecond; null when out of range."""
    seconds = text.try_cast("decimal(38,6)")
    in_range = F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS)
    micros = (seconds * F.lit(1000000)).try_cast("bigint")
    return F.when(in_range, F.timestamp_micros(micros))


def date_text_to_timestamp(text: Column) -> Column:
    """ISO-like date-time text to a UTC timestamp; null when it does not match."""
    day = F.regexp_extract(text, _DATE_TIME, 1)
    hm = F.regexp_extract(text, _DATE_TIME, 2)
    ss = F.regexp_extract(text, _DATE_TIME, 4)
    frac = F.regexp_extract(text, _DATE_TIME, 6)
    zone = F.regexp_extract(text, _DATE_TIME, 7)
    seconds = F.when(ss == "", F.lit("00")).otherwise(ss)
    micros = F.rpad(F.substring(frac, 1, 6), 6, "0")
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    iso = F.concat(day, F.lit("T"), hm, F.lit(":"), seconds, F.lit("."), micros, offset)
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(_DATE_TIME), parsed)


def parse_observation_time(raw: Column) -> Column:
    """Raw observation-time text (or number) to a UTC timestamp, or null."""
    text = F.trim(raw.cast("string"))
    return (F.when(text.rlike(_NUMBER), epoch_seconds_to_timestamp(text))
            .otherwise(date_text_to_timestamp(text)))
