"""Cleaning of landed raw observation rows.

Landed rows arrive as text, exactly as the consumer wrote them to CSV.  A round
of cleaning takes the readable files, parses every field, normalises place
names, keeps only the first row per observation key and converts temperatures
from Kelvin to Celsius, in this order:

1. parse the observation time and normalise the place name;
2. keep the first row per ``(city, type, timestamp)`` in file then line order,
   even when readings differ (null key parts count as equal);
3. drop rows whose time, place or temperature is null or NaN - so a key whose
   first row lacks a temperature is lost, as in the original loader;
4. convert ``temperature`` and ``feels_like`` to Celsius.

Deduplication is a grouped aggregate, ``min(struct(file_path, line_no, ...))``
per key, rather than a ranking window: partial aggregation then combines
repeats of one key before the shuffle, so a key that holds a large share of
the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinflow.functions.names import normalize_city
from kelvinflow.functions.numbers import is_missing, kelvin_to_celsius, parse_double, parse_rounded_int
from kelvinflow.functions.timeparse import parse_observation_time
from kelvinflow.operators.joins import broadcast_if_small

# Name of the archive subfolder of the landing folder; files there were already loaded.
ARCHIVE_FOLDER = "processed"
# Suffix of the files the loader reads.
LANDED_SUFFIX = ".csv"

KEY = ("city", "type", "timestamp")
READINGS = ("description", "temperature", "feels_like", "humidity", "wind", "pressure")
OBSERVATION_COLUMNS = ("type", "city", "description", "temperature", "feels_like", "humidity",
                       "wind", "pressure", "timestamp")


def parent_name(path: Column) -> Column:
    """Name of the folder a file lies in (plain string functions, no regular expression)."""
    return F.when(path.contains("/"), F.substring_index(F.substring_index(path, "/", -2), "/", 1))


def readable_path(path: Column, landing_dir: str | None = None) -> Column:
    """True for a ``.csv`` file lying directly in the landing folder, not in its archive."""
    ok = path.endswith(LANDED_SUFFIX) & ~F.coalesce(parent_name(path) == ARCHIVE_FOLDER, F.lit(False))
    if landing_dir is not None:
        prefix = landing_dir.rstrip("/") + "/"
        rest = F.substring(path, len(prefix) + 1, 1 << 30)
        ok = ok & path.startswith(prefix) & (F.instr(rest, "/") == 0)
    return ok


def unreadable_files(landed: DataFrame) -> DataFrame:
    """Distinct files that hold a row with text after the ninth field; such a file is skipped whole."""
    return landed.where(F.col("extra").isNotNull()).select("file_path").distinct()


def readable_rows(landed: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """Rows of the files a load would read: right place and suffix, and no over-long row."""
    in_place = landed.where(readable_path(F.col("file_path"), landing_dir))
    bad = broadcast_if_small(unreadable_files(in_place))
    return in_place.join(bad, "file_path", "left_anti")


def parse_fields(rows: DataFrame) -> DataFrame:
    """Parse landed text fields: times, normalised names and numbers (still Kelvin)."""
    return rows.select(
        "file_path", "line_no",
        F.col("type"),
        normalize_city(F.col("city")).alias("city"),
        F.col("description"),
        parse_double(F.col("temperature")).alias("temperature"),
        parse_double(F.col("feels_like")).alias("feels_like"),
        parse_rounded_int(F.col("humidity")).alias("humidity"),
        parse_double(F.col("wind")).alias("wind"),
        parse_rounded_int(F.col("pressure")).alias("pressure"),
        parse_observation_time(F.col("timestamp")).alias("timestamp"),
    )


def first_per_key(parsed: DataFrame, payload: tuple[str, ...] = READINGS, within: tuple[str, ...] = ()) -> DataFrame:
    """The winning row per observation key (first in file then line order) and the key's row count.

    Returns the ``within`` columns, each of whose values has winners of its own, the winner's ``file_path``,
    ``line_no``, key columns and ``payload`` columns, plus ``rows`` (lines with that key).  The winner's
    columns come out of the aggregate, so later filters on them stay above it
    and the parsing below is evaluated once per row.
    """
    first = F.min(F.struct(F.col("file_path"), F.col("line_no"), *[F.col(c) for c in KEY + tuple(payload)]))
    grouped = parsed.groupBy(*within, *KEY).agg(first.alias("first"), F.count(F.lit(1)).alias("rows"))
    return grouped.select(*within, "first.*", "rows")


def to_celsius(df: DataFrame) -> DataFrame:
    """Convert ``temperature`` and ``feels_like`` from Kelvin to Celsius."""
    return (df.withColumn("temperature", kelvin_to_celsius(F.col("temperature")))
              .withColumn("feels_like", kelvin_to_celsius(F.col("feels_like"))))


def clean_parsed(parsed: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Clean parsed rows of one round, or of each value of ``within``: first row per key, complete rows only, Celsius.

    Completeness is checked after deduplication, as the rules require; it
    also keeps the parsing expressions out of any filter Catalyst would push
    below a repartition, so each row is parsed once, in parallel.
    """
    firsts = first_per_key(parsed, within=within).where(
        F.col("timestamp").isNotNull() & F.col("city").isNotNull() & ~is_missing(F.col("temperature")))
    return to_celsius(firsts).select(*within, *OBSERVATION_COLUMNS, "file_path", "line_no")


def clean_observations(landed: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """Clean all readable landed rows as one round.

    Output: the nine observation columns (Celsius, UTC) with ``file_path`` and
    ``line_no`` of the row that was kept.
    """
    return clean_parsed(parse_fields(readable_rows(landed, landing_dir)))


def dedup_first_per_key(landed: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """For each observation key, the landed line that wins as first arrival and how many it beat."""
    firsts = first_per_key(parse_fields(readable_rows(landed, landing_dir)), payload=())
    return firsts.select(*KEY, "file_path", "line_no", (F.col("rows") - 1).alias("repeats"))


def parse_observation_times(landed: DataFrame) -> DataFrame:
    """Every landed row's raw time text and its parsed UTC timestamp."""
    return landed.select("file_path", "line_no", F.col("timestamp").alias("raw"),
                         parse_observation_time(F.col("timestamp")).alias("ts"))


def normalize_city_names(landed: DataFrame) -> DataFrame:
    """Each distinct raw place spelling, its normalised name and its row count."""
    counts = landed.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("raw")).count()
    return counts.select("raw", normalize_city(F.col("raw")).alias("city"), F.col("count").alias("n"))
