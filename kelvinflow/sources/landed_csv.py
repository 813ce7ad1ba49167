"""Reading landed CSV files back, with their row order and readability.

Rows are read as text (every field a string) so that one bad number never
condemns a file, and by record, so that a quoted field may hold line breaks.
Each row carries its file and its position: the file's split offset and a
per-split increasing id, which together give file order.
A row with more fields than the header marks its whole file unreadable;
shorter rows are padded with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.sinks.csv_landing import CSV_READ_OPTIONS

EXTRA_FIELD = "extra"


def read_landed_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rows of the given CSV files with the fixed nine-column header.

    Columns: ``file_path``, ``line_no`` (a struct that orders rows within a file),
    the nine raw columns as text and ``extra``, the tenth field, non-null only
    for a row with more fields than the header.  Fields bind by position, as
    the header is fixed; files with other headers go through the union reader.
    """
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS + (EXTRA_FIELD,))
    df = (spark.read.schema(schema)
          .options(**CSV_READ_OPTIONS, mode="PERMISSIVE")
          .csv(list(paths)))
    # Rows of one file split stay together and in order within a task, so (split offset, id) orders a file.
    line = F.struct(F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("seq"))
    return df.select(F.col("_metadata.file_path").alias("file_path"), line.alias("line_no"),
                     *RAW_COLUMNS, EXTRA_FIELD)
