"""Object-store usage and the mirror's quota gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_PER_GIB = 1073741824
_INTEGER = r"^[+-]?[0-9]+$"


def counted_size(size: F.Column) -> F.Column:
    """Object size in bytes when its trimmed text is a base-10 integer; else null (skipped)."""
    text = F.trim(size)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per (bucket, path); a listing that repeats an object counts it once."""
    return objects.dropDuplicates(["bucket", "path"])


def storage_quota_check(objects: DataFrame, limit_gib: float) -> DataFrame:
    """Total counted bytes over all buckets, usage in GiB, and whether usage is strictly over the limit."""
    sized = distinct_objects(objects).select(counted_size(F.col("size")).alias("b"))
    totals = sized.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("total_bytes"),
                       F.count("b").alias("counted"), F.count(F.lit(1)).alias("n"))
    usage = F.col("total_bytes") / F.lit(float(BYTES_PER_GIB))
    return totals.select("total_bytes", usage.alias("usage_gib"), F.lit(float(limit_gib)).alias("limit_gib"),
                         (usage > F.lit(float(limit_gib))).alias("over_quota"), "counted",
                         (F.col("n") - F.col("counted")).alias("skipped"))


def storage_usage_by_prefix(objects: DataFrame) -> DataFrame:
    """Objects, counted objects and bytes per bucket and top-level folder."""
    prefix = F.substring_index(F.col("path"), "/", 1)
    sized = distinct_objects(objects).select("bucket", prefix.alias("prefix"), counted_size(F.col("size")).alias("b"))
    return sized.groupBy("bucket", "prefix").agg(
        F.count(F.lit(1)).alias("objects"), F.count("b").alias("counted"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"))
