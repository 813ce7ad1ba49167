"""Stacking CSV files whose headers differ, by column name.

Each file's header is read once (the first line of its first split); files
are then grouped by header, each group is read in one multi-file scan with
its own column names, and the groups are stacked with
``unionByName(allowMissingColumns=True)``: a column a file lacks is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Distinct headers and the files that carry each (file listing metadata, not data)."""
    lines = (spark.read.text(list(paths))
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file_path"), "value",
                     F.monotonically_increasing_id().alias("seq")))
    firsts = lines.groupBy("file_path").agg(F.min_by("value", "seq").alias("header"))
    grouped = firsts.groupBy("header").agg(F.collect_list("file_path").alias("files"))
    return {tuple(h.split(",")): sorted(fs) for h, fs in grouped.collect()}


def read_csv_by_name(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of all files aligned by header name to ``columns`` (text), with ``file_path`` and ``line_no``.

    ``line_no`` is the line in the file, the header being line 1.
    """
    parts = []
    for header, files in file_headers(spark, paths).items():
        schema = ", ".join(f"`{c}` string" for c in header)
        df = (spark.read.schema(schema).options(header="true", quote='"', escape='"').csv(files)
              .select(F.col("_metadata.file_path").alias("file_path"),
                      F.struct(F.col("_metadata.file_block_start").alias("b"),
                               F.monotonically_increasing_id().alias("s")).alias("_pos"),
                      *[F.col(f"`{c}`") for c in header if c in columns]))
        parts.append(df)
    if not parts:
        raise ValueError("no files to read")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    for c in columns:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast("string"))
    w = Window.partitionBy("file_path").orderBy("_pos")
    return stacked.select("file_path", (F.row_number().over(w) + 1).cast("bigint").alias("line_no"), *columns)
