"""The whole flow, once: poll both feeds, publish, land, load, return the curated table.

Stages run in order, each on Spark: the poll replays the transport log and
publishes tagged payloads to the topic log (ordered by round, place and feed);
the landing stream (checkpointed) lands them as dated CSV with rejects and a
quota-gated mirror; the incremental loader loads the landed files into the
partitioned curated table and archives them.  Running the flow again over
the same responses adds no row: the loader skips keys already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.operators import feeds
from kelvinflow.operators.cleaning import OBSERVATION_COLUMNS
from kelvinflow.plans.loading import load_curated_incremental
from kelvinflow.plans.messages import CURRENT_TOPIC, DEFAULT_LIMIT_GIB, FORECAST_TOPIC
from kelvinflow.session import new_work_dir, use_utc
from kelvinflow.sinks import curated_table
from kelvinflow.sources import tables
from kelvinflow.streaming import landing
from kelvinflow.operators.mirror import listing_of, stored_bytes
from kelvinflow.operators.storage import BYTES_PER_GIB


def ordered_messages(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Messages of both feeds in round_start, location id, current-before-forecast order, with offsets."""
    cur = feeds.published_messages(responses, feeds.CURRENT_FEED, CURRENT_TOPIC).withColumn("feed_rank", F.lit(0))
    fc = feeds.published_messages(responses, feeds.FORECAST_FEED, FORECAST_TOPIC).withColumn("feed_rank", F.lit(1))
    ids = locations.select("city", "location_id")
    both = cur.drop("attempts").unionByName(fc.drop("attempts")).join(F.broadcast(ids), "city", "left")
    ordered = both.orderBy("round_start", "location_id", "feed_rank")
    return ordered.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                          F.col("round_start").alias("timestamp"), F.lit(None).cast("binary").alias("key"), "value")


def object_store_gate(spark: SparkSession, root: str, limit_gib: float):
    """Quota check over the files already under ``root`` (the mirror's object store)."""
    def within() -> bool:
        from kelvinflow.sources import filesystem
        if not filesystem.exists(spark, root):
            return True
        used = stored_bytes(listing_of(spark, root)).first()["used"]
        return used / BYTES_PER_GIB <= limit_gib
    return within


def run_flow(spark: SparkSession, data_dir: str, work: str, table: str, limit_gib: float = DEFAULT_LIMIT_GIB) -> None:
    """Poll, publish, land and load once into ``table``."""
    topic_dir = f"{work}/topic_log"
    ordered_messages(tables.feed_responses(spark, data_dir), tables.locations(spark, data_dir)) \
        .write.mode("append").parquet(topic_dir)
    paths = landing.landing_paths(work)
    store = f"{work}/object_store"
    mirror = landing.Mirror(target_root=store, within_quota=object_store_gate(spark, store, limit_gib))
    landing.start_landing(spark, topic_dir, paths, mirror).awaitTermination()
    load_curated_incremental(spark, paths.landing_dir, f"{work}/weather_raw_data_processed", table,
                             tables.locations(spark, data_dir), rejects_dir=f"{work}/load_rejects")


def end_to_end_weather_flow(spark: SparkSession, data_dir: str, replay: bool = True) -> DataFrame:
    """Run the flow into a new curated table; with ``replay``, run it again and check nothing is added."""
    use_utc(spark)
    work = new_work_dir(spark, "flow")
    table = curated_table.create_curated_table(spark, f"{work}/curated")
    run_flow(spark, data_dir, work, table)
    if replay:
        before = curated_table.read_curated(spark, table).count()
        run_flow(spark, data_dir, work, table)
        after = curated_table.read_curated(spark, table).count()
        if after != before:
            raise RuntimeError(f"replaying the flow added {after - before} rows")
    return curated_table.read_curated(spark, table).select(*OBSERVATION_COLUMNS, "id", "city_part")
