"""Incremental load of landed CSV files into the curated table.

Rounds are the landed files grouped by the processing date in their names,
oldest first.  All pending rounds are loaded together, so a backlog of many days
takes as many jobs as one day: read the files as text, skip files with an
over-long row, clean every round by itself, check constraints, skip keys that
are stored or in an earlier round, assign ids round by round above all earlier
ones and append to the partitioned table.  Rejected rows are written aside with
their reason.  Only after the rounds commit are their files moved to the sibling
archive folder, so a failed load is simply retried and a replayed file adds
nothing.

Unreadable files stay in the landing folder.  A ledger keeps their size, time
and reason, so later loads pass over them until they have been repaired.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.operators.cleaning import KEY, LANDED_SUFFIX, clean_parsed, parse_fields, unreadable_files
from kelvinflow.operators.curated import curated_round
from kelvinflow.operators.joins import broadcast_if_small
from kelvinflow.sinks import curated_table
from kelvinflow.sinks.csv_landing import CSV_READ_OPTIONS, landed_files
from kelvinflow.sources import filesystem
from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.sources.landed_csv import EXTRA_FIELD, read_landed_csv

_DAY = re.compile(r"(\d{8})")


UNDATED = "undated"
ONE_ROUND = "all"
OVERLONG_ROW = "a row has more fields than the header"
LEDGER = "file_name string, bytes long, modified_ms long, reason string"


@dataclass
class RoundReport:
    """What one loading round did."""
    day: str
    files: int
    skipped_files: int
    written: int
    rejected: int


def unread_before(spark: SparkSession, files: list[filesystem.StoredFile], ledger: str | None) -> list[filesystem.StoredFile]:
    """``files`` without those that the ledger has as unreadable in their present form."""
    if ledger is None or not filesystem.exists(spark, ledger):
        return files
    known = {(r["file_name"], r["bytes"], r["modified_ms"]) for r in spark.read.schema(LEDGER).parquet(ledger).join(
        F.broadcast(spark.createDataFrame([(filesystem.file_name(f.path),) for f in files], "file_name string")),
        "file_name").distinct().collect()} if files else set()
    return [f for f in files if (filesystem.file_name(f.path), f.size, f.modified_ms) not in known]


def rounds_of(paths: list[str]) -> dict[str, list[str]]:
    """Landed ``.csv`` paths grouped by the yyyyMMdd in their file name, oldest round first; undated files come last."""
    groups: dict[str, list[str]] = {}
    for p in paths:
        name = filesystem.file_name(p)
        m = _DAY.search(name)
        if name.endswith(LANDED_SUFFIX):
            groups.setdefault(m.group(1) if m else UNDATED, []).append(p)
    return {d: sorted(groups[d]) for d in sorted(groups)}


def stored_keys_in_range(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored keys cut to the batch's time range, so the Parquet scan skips other files."""
    lo, hi = batch.agg(F.min("timestamp"), F.max("timestamp")).first()
    keys = table.select(*KEY)
    if lo is None:
        return keys.where(F.lit(False))
    return keys.where(F.col("timestamp").between(F.lit(lo), F.lit(hi)))


def round_of(path: Column) -> Column:
    """Round of a file by its path, as ``rounds_of`` names it; digits come before ``undated``."""
    day = F.regexp_extract(F.url_decode(F.substring_index(path, "/", -1)), _DAY.pattern, 1)
    return F.when(day == "", F.lit(UNDATED)).otherwise(day)


def load_rows(spark: SparkSession, rows: DataFrame, table: str, locations: DataFrame, rejects_dir: str | None,
              base_id: int, by_day: bool = True) -> tuple[dict[str, int], dict[str, int], list[str]]:
    """Load landed rows (``file_path``, ``line_no``, nine raw columns, ``extra``) in rounds by day, or as one round.

    Returns (rows written by round, rows rejected by round, names of unreadable files).
    """
    bad = broadcast_if_small(unreadable_files(rows))
    skipped = [unquote(filesystem.file_name(r["file_path"])) for r in bad.collect()]
    parsed = parse_fields(rows.join(bad, "file_path", "left_anti"))
    parsed = parsed.withColumn("round", round_of(F.col("file_path")) if by_day else F.lit(ONE_ROUND))
    cleaned = clean_parsed(parsed, within=("round",)).drop("file_path", "line_no").cache()
    stored = stored_keys_in_range(curated_table.read_curated(spark, table), cleaned)
    to_store, rejected = curated_round(cleaned, locations, stored)
    # of the rounds that hold a key, the first one stores it
    rest = [c for c in to_store.columns if c not in ("round", *KEY)]
    to_store = (to_store.groupBy(*KEY).agg(F.min(F.struct("round", *rest)).alias("_first"))
                .select(*KEY, "_first.*"))
    written, _ = curated_table.append_rounds(to_store, table, base_id)
    n_rejected = {}
    if rejects_dir is not None:
        rej = rejected.drop("listed").cache()
        n_rejected = {r["round"]: r["count"] for r in rej.groupBy("round").count().collect()}
        if n_rejected:
            rej.drop("round").write.mode("append").parquet(rejects_dir)
        rej.unpersist()
    for df in (cleaned, bad):
        df.unpersist()
    return written, n_rejected, skipped


def archive_files(spark: SparkSession, paths: Iterable[str], archive_dir: str) -> None:
    """Move loaded files into the archive, keeping earlier archived files of the same name."""
    filesystem.move_all(spark, [(p, archive_dir, filesystem.file_name(p)) for p in paths], number_taken=True)


def load_curated_incremental(spark: SparkSession, landing_dir: str, archive_dir: str, table: str,
                             locations: DataFrame, rejects_dir: str | None = None, ledger: str | None = None,
                             by_day: bool = True) -> list[RoundReport]:
    """Load every pending landed file, round by round; return a report per round.

    Files ending in ``.csv`` are read if they lie directly in ``landing_dir`` or in a folder that the landing stream made
    there for a processing date and batch; other subfolders (such as an archive) are not.
    A round is a day's files or, without ``by_day``, all of them; one with no rows writes nothing.  Unreadable files
    stay where they are and are noted in ``ledger``, if given; once repaired there, the next load takes them.
    """
    pending = {f.path: f for f in unread_before(spark, landed_files(spark, landing_dir), ledger)
               if f.path.endswith(LANDED_SUFFIX)}
    if not pending:
        return []
    rounds = rounds_of(list(pending)) if by_day else {ONE_ROUND: sorted(pending)}
    written, rejected, skipped = load_rows(spark, read_landed_csv(spark, sorted(pending)), table, locations, rejects_dir,
                                           curated_table.max_id(spark, table), by_day)
    names = set(skipped)
    unreadable = {p: f for p, f in pending.items() if filesystem.file_name(p) in names}
    if unreadable and ledger is not None:
        spark.createDataFrame([(filesystem.file_name(f.path), f.size, f.modified_ms, OVERLONG_ROW) for f in unreadable.values()],
                              LEDGER).coalesce(1).write.mode("append").parquet(ledger)
    archive_files(spark, sorted(pending.keys() - unreadable.keys()), archive_dir)
    return [RoundReport(day, len(files), sum(f in unreadable for f in files), written.get(day, 0), rejected.get(day, 0))
            for day, files in rounds.items()]


def report_frame(spark: SparkSession, reports: list[RoundReport]) -> DataFrame:
    """Round reports as a DataFrame."""
    return spark.createDataFrame([(r.day, r.files, r.skipped_files, r.written, r.rejected) for r in reports],
                                 "day string, files int, skipped_files int, written bigint, rejected bigint")


def start_incremental_load(spark: SparkSession, landing_dir: str, archive_dir: str, table: str,
                           locations: DataFrame, checkpoint: str, rejects_dir: str | None = None,
                           processing_time: str | None = None):
    """Load landed files as a Structured Streaming query; the file source's log makes each file load once.

    New ``.csv`` files in ``landing_dir``, directly or by processing date and
    batch, are picked up by the file source and moved to ``archive_dir`` (a sibling folder) once their rows are
    stored.  Unreadable files stay; as a stream looks at each path once, a
    repaired file is taken by ``load_curated_incremental``.  Within a
    micro-batch, files are loaded in rounds by the date in their names, oldest
    first, as in the batch loader.
    """
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS + (EXTRA_FIELD,))
    stream = (spark.readStream.schema(schema)
              .options(**CSV_READ_OPTIONS, pathGlobFilter="*" + LANDED_SUFFIX, ignoreMissingFiles="true")
              .csv(landing_dir)
              .select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("_block"), *RAW_COLUMNS, EXTRA_FIELD))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("line_no", F.struct(F.col("_block").alias("block"),
                                                     F.monotonically_increasing_id().alias("seq")))
                .drop("_block").cache())
        files = {unquote(filesystem.file_name(r["file_path"])) for r in rows.select("file_path").distinct().collect()}
        if files:
            files -= set(load_rows(spark, rows, table, locations, rejects_dir, curated_table.max_id(spark, table))[2])
        rows.unpersist()
        # a replayed batch passes over files that are archived already: their rows are stored
        archive_files(spark, [f.path for f in landed_files(spark, landing_dir) if filesystem.file_name(f.path) in files],
                      archive_dir)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
