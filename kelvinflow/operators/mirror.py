"""Mirroring landed raw batches to object storage under a storage quota.

The quota check sums the sizes of everything stored (over all buckets) and
blocks an upload only when usage is strictly above the limit; the pending
upload itself is not counted.  Mirrored batches count towards later checks,
so with batches taken in landing order, the mirrored ones are the prefix
whose running total, started from current usage, stays within the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.operators.storage import BYTES_PER_GIB, counted_size, distinct_objects

MIRROR_FOLDER = "raw_weather_data"


def stored_bytes(objects: DataFrame) -> DataFrame:
    """One row: total counted bytes of an object listing."""
    return distinct_objects(objects).agg(F.coalesce(F.sum(counted_size(F.col("size"))), F.lit(0)).alias("used"))


def listing_of(spark, root: str) -> DataFrame:
    """Object listing (bucket, path, size as text) of every file under ``root``, contents unread."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.lit(root).alias("bucket"), "path", F.col("length").cast("string").alias("size")))
    return files


def batch_sizes(landed: DataFrame) -> DataFrame:
    """Per landed file: rows and approximate CSV bytes (header plus comma-joined fields and newlines)."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_COLUMNS])
    header = len(",".join(RAW_COLUMNS)) + 1
    return landed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), (F.sum(F.octet_length(text) + 1) + F.lit(header)).alias("bytes"))


def running_total_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows earlier in ``order_col`` order.

    A distributed prefix sum: rows are range-partitioned on the order, each
    partition's total is computed (one row per partition), those few totals
    are accumulated, and each row adds its partition's offset to the running
    sum within its own partition.  No step holds all rows in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
    ranged = ranged.persist()
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_part_total"))
    offsets = totals.select("_part", F.coalesce(F.sum("_part_total").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_part", "_offset", "_local"))


def mirror_plan(landed: DataFrame, objects: DataFrame, limit_gib: float) -> DataFrame:
    """Per landed file, in landing order: bytes, usage before it, and whether it is mirrored."""
    sizes = batch_sizes(landed)
    used = stored_bytes(objects)
    ordered = running_total_before(sizes, "file_path", "bytes", "before")
    joined = ordered.withColumn("_one", F.lit(1)).join(F.broadcast(used.withColumn("_one", F.lit(1))), "_one")
    usage = (F.col("used") + F.col("before")) / F.lit(float(BYTES_PER_GIB))
    return joined.select("file_path", "rows", "bytes", usage.alias("usage_gib_before"),
                         (usage <= F.lit(float(limit_gib))).alias("mirrored"))


def free_mirror_space(objects: DataFrame, limit_gib: float | None = None) -> DataFrame:
    """The oldest mirrored files to delete, as few as bring usage within the limit; all of them if that is not enough.

    Usage counts every object of every bucket.  ``limit_gib`` defaults to half the present usage.  Files are taken by
    ``updated``, bucket and path, and each row tells the usage that is left after it.
    """
    sized = distinct_objects(objects).select("bucket", "path", "updated", F.coalesce(
        counted_size(F.col("size")), F.lit(0)).alias("size_bytes"))
    total = int(sized.agg(F.sum("size_bytes")).first()[0] or 0)
    limit = total / 2 / BYTES_PER_GIB if limit_gib is None else float(limit_gib)
    ours = sized.where(F.startswith("path", F.lit(MIRROR_FOLDER + "/")) & F.lit(total / BYTES_PER_GIB > limit))
    ordered = running_total_before(ours.withColumn("age", F.struct("updated", "bucket", "path")), "age", "size_bytes",
                                   "before").withColumn("left", F.lit(total) - F.col("before") - F.col("size_bytes"))
    enough = ordered.where(F.col("left") / F.lit(float(BYTES_PER_GIB)) <= limit).agg(
        F.min("age").alias("enough")).withColumn("_one", F.lit(1))
    marked = ordered.withColumn("_one", F.lit(1)).join(F.broadcast(enough), "_one")
    return marked.where(F.col("enough").isNull() | (F.col("age") <= F.col("enough"))).select(
        "bucket", "path", "updated", "size_bytes", F.col("left").cast("long").alias("usage_after_bytes"),
        F.lit(limit).alias("limit_gib"))
