"""The legacy observation table: constraint labels and one-time migration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kelvinflow.operators.cleaning import KEY, OBSERVATION_COLUMNS
from kelvinflow.operators.constraints import add_city_part, label_constraints, split_valid


def check_table_constraints(legacy: DataFrame, locations: DataFrame) -> DataFrame:
    """Every legacy row, unchanged, with the first curated-table constraint it fails (or null)."""
    return label_constraints(legacy, locations).select(*OBSERVATION_COLUMNS, "reject_reason")


def migration_rows(legacy: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to copy, constraint failures) for a migration into an empty curated table.

    No cleaning or unit conversion: values, NaN included, are copied as they
    are; one row is kept per (city, type, timestamp), and which one is open.
    Returned rows carry ``listed`` and ``city_part``; ids are assigned by the writer.
    """
    valid, rejected = split_valid(label_constraints(legacy, locations))
    distinct = valid.dropDuplicates(list(KEY))
    return add_city_part(distinct).drop("reject_reason"), rejected
