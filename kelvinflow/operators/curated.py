"""Curated observations: one loading round from landed rows to table rows.

``curated_round`` is the pure DataFrame part of a load: clean the round,
check constraints, skip keys already stored, place rows in partitions.  The
file-based incremental loader (``kelvinflow.plans.loading``) wraps it with
reading, archiving and the table write; analytical jobs use it directly over
all landed rows as one round into an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.functions.numbers import is_missing
from kelvinflow.operators.cleaning import (KEY, OBSERVATION_COLUMNS, clean_observations, first_per_key, parse_fields,
                                           readable_path, unreadable_files)
from kelvinflow.operators.constraints import add_city_part, label_constraints, split_valid
from kelvinflow.operators.joins import broadcast_if_small, shared

CURATED_COLUMNS = OBSERVATION_COLUMNS + ("id", "city_part")


def skip_stored_keys(batch: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Drop batch rows whose ``(city, type, timestamp)`` is already stored; never update.

    Keys compare exactly: case-sensitive text and the same instant.  Stored
    rows never have null key parts, so a plain equi anti-join is exact.
    """
    if stored_keys is None:
        return batch
    return batch.join(stored_keys.select(*KEY), list(KEY), "left_anti").select(*batch.columns)


def curated_round(cleaned: DataFrame, locations: DataFrame,
                  stored_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Turn one cleaned round into (rows to store, rejected rows with a reason).

    Rows to store carry the nine observation columns, ``listed`` and
    ``city_part``; ids are assigned by the writer.
    """
    labelled = label_constraints(cleaned, locations)
    valid, rejected = split_valid(labelled)
    fresh = skip_stored_keys(valid, stored_keys)
    return add_city_part(fresh).drop("reject_reason"), rejected


def curated_observations(landed: DataFrame, locations: DataFrame,
                         landing_dir: str | None = None) -> DataFrame:
    """Observations stored when all readable landed files load as one round into an empty table.

    Nine observation columns (Celsius, UTC) plus ``listed`` and ``city_part``.
    """
    rows, _ = curated_round(clean_observations(landed, landing_dir), locations)
    return rows.drop("file_path", "line_no")


def current_readings(observations: DataFrame) -> DataFrame:
    """Only current readings (feed type ``weather_current``)."""
    return observations.where(F.col("type") == F.lit("weather_current"))


def reject_reason_report(landed: DataFrame, locations: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """Account for every landed row of one load round: loaded, or the first reason it was not.

    Reasons, in order: skipped_path, unreadable_file, duplicate_key,
    missing_field, constraint, else loaded.  Counts come from one grouped
    pass per stage; no row is joined back to its key.
    """
    landed = shared(landed)
    in_place = readable_path(F.col("file_path"), landing_dir)
    path_counts = landed.groupBy(F.when(in_place, F.lit("in_place")).otherwise(F.lit("skipped_path")).alias("reason")) \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("reason") == "skipped_path")
    rows = landed.where(in_place)
    bad = broadcast_if_small(unreadable_files(rows))
    unreadable = rows.join(bad, "file_path", "left_semi").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("unreadable_file").alias("reason"), "n")
    firsts = first_per_key(parse_fields(rows.join(bad, "file_path", "left_anti")), payload=("temperature",))
    labelled = label_constraints(firsts, locations)
    missing = is_missing(F.col("temperature")) | F.col("city").isNull() | F.col("timestamp").isNull()
    outcome = (F.when(missing, F.lit("missing_field"))
               .when(F.col("reject_reason").isNotNull(), F.lit("constraint"))
               .otherwise(F.lit("loaded")))
    per_key = labelled.select(outcome.alias("reason"), (F.col("rows") - 1).alias("dups"))
    winners = per_key.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    dups = per_key.agg(F.sum("dups").alias("n")).select(F.lit("duplicate_key").alias("reason"), "n")
    out = path_counts.unionByName(unreadable).unionByName(winners).unionByName(dups)
    return out.where(F.col("n") > 0).select("reason", F.col("n").cast("bigint").alias("n"))
