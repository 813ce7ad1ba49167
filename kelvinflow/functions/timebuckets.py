"""Time bucketing for bounded per-place windows.

Ordered computations per place (lags, running counts, rolling windows) would
put every reading of a busy place into one task if partitioned by place alone.
Partitioning by place and UTC day bounds each window partition to one day of
one place; what crosses a day boundary is stitched from small per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(ts, "month")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.date_trunc("hour", ts)


def epoch_micros(ts: Column) -> Column:
    """Timestamp as microseconds since the epoch."""
    return F.unix_micros(ts)


def ceil_hour(ts: Column) -> Column:
    """Timestamp rounded up to a whole UTC hour."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))
