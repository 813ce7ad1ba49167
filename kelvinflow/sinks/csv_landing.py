"""Landing raw observation rows as dated CSV files.

Files carry the fixed nine-column header and lie in one folder for each
processing date and batch, ``ingest_date=<yyyyMMdd>/batch=<batch>``.  Their names,
``<prefix>_<yyyyMMdd>_<batch>_<part>.csv``, hold both too, so a loader can group
them into rounds by date and read them in name order.  A batch is first written by Spark's CSV writer to a staging folder
and then moved into place, so a half-written batch is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.sources import filesystem

# File-name prefix of landed files.
LANDED_PREFIX = "weather_raw_data"

# Starts of the names of folders by processing date and, within those, by batch.
DATE_FOLDER, BATCH_FOLDER = "ingest_date=", "batch="

# CSV options that keep every value as written: no trimming, quotes escaped by doubling,
# null as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Options that read such files back as they were written, line breaks in quotes included.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def batch_day(spark: SparkSession, staging_dir: str, batch_id: int, today: str) -> str:
    """Landing date of a batch: the day of its first attempt, so that a replay after midnight keeps it."""
    folder = f"{staging_dir.rstrip('/')}/days/batch={batch_id:08d}"
    if not filesystem.list_folders(spark, folder):
        filesystem.make_dirs(spark, f"{folder}/{today}")
    return filesystem.list_folders(spark, folder)[0]


def landed_files(spark: SparkSession, landing_dir: str) -> list[filesystem.StoredFile]:
    """Files waiting in ``landing_dir``: directly in it, or in a folder of a processing date and batch."""
    root = landing_dir.rstrip("/")
    folders = [root] + [f"{root}/{day}/{batch}" for day in filesystem.list_folders(spark, root)
                        if day.startswith(DATE_FOLDER)
                        for batch in filesystem.list_folders(spark, f"{root}/{day}") if batch.startswith(BATCH_FOLDER)]
    return [f for folder in folders for f in filesystem.stored_files(spark, folder)]


def write_raw_batch(rows: DataFrame, landing_dir: str, day: str, batch_id: int,
                    staging_dir: str) -> list[str]:
    """Write raw rows as CSV files for one batch and move them into its folder in ``landing_dir``.

    ``rows`` must hold the nine raw columns (numbers are written as text) and
    an ordering column ``_order``; rows are written in that order, one file
    per Spark partition.  Replaying a batch id lands nothing twice: once a
    batch is staged as a whole, a replay only moves the files that have not
    been moved yet.  Returns the batch's landed files.
    """
    out = rows.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS], "_order")
    staged = f"{staging_dir.rstrip('/')}/batch={batch_id:08d}"
    spark = out.sparkSession
    if not filesystem.exists(spark, f"{staged}/_SUCCESS"):
        (out.repartitionByRange("_order").sortWithinPartitions("_order").drop("_order")
            .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staged))
    folder = f"{landing_dir.rstrip('/')}/{DATE_FOLDER}{day}/{BATCH_FOLDER}{batch_id:08d}"
    for part in filesystem.list_files(spark, staged):
        name = filesystem.file_name(part)
        if name.startswith("part-"):
            filesystem.move(spark, part, folder, f"{LANDED_PREFIX}_{day}_{batch_id:08d}_{name.split('-')[1]}.csv")
    return filesystem.list_files(spark, folder)
