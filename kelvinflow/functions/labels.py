"""Curated-table partition values and labels.

Listed places have a partition of their own, split by feed; every other place
shares the ``other`` partition and keeps its own ``city`` value in the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_PARTITION = "other"
# The two feeds a listed place accepts: the topic names of current readings and forecasts.
CURRENT_TYPE = "weather_current"
FORECAST_TYPE = "weather_forecast"
ALLOWED_TYPES = (CURRENT_TYPE, FORECAST_TYPE)
# Prefix of partition labels.
LABEL_PREFIX = "weather_data_"


def city_part(city: Column, listed: Column) -> Column:
    """Partition value: lower-cased city for a listed place, else ``other``."""
    return F.when(listed, F.lower(city)).otherwise(F.lit(OTHER_PARTITION))


def partition_label(city: Column, type_: Column, listed: Column) -> Column:
    """Leaf label: prefix + lower-cased city + ``_`` + the feed token of the type, or the shared label."""
    own = F.concat(F.lit(LABEL_PREFIX), F.lower(city), F.lit("_"), F.split_part(type_, F.lit("_"), F.lit(2)))
    return F.when(listed, own).otherwise(F.lit(LABEL_PREFIX + OTHER_PARTITION))
