"""Join helpers with checked broadcast sides.

A side is broadcast only after its row count has been checked against a bound;
beyond the bound the join falls back to a shuffled join, so a side that grows
with the data never has to fit in one executor's memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The side is cached before it is counted so the count and the join share
    one computation.  Larger sides are returned unmarked and joined by shuffle.
    """
    df = df.cache()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shared(df: DataFrame) -> DataFrame:
    """Persist a DataFrame that one plan reads more than once (memory first, spilling to disk).

    Without it, every branch that reads ``df`` recomputes its whole lineage
    (for observations: the scan, parsing and deduplication).  A lost cached
    block is recomputed from lineage, so results survive executor loss.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)
