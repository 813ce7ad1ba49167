"""Pairwise work within groups of any size, and connected components, as Spark jobs of bounded tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kelvinflow.session import checkpoint_root, new_work_dir
from kelvinflow.sources import filesystem

Columns = dict[str, np.ndarray]
#: Spark setting: whether the shuffle files of a query go as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts the lineage and survives lost executors.

    Once the table is written nothing reads the shuffles that led to it, so Spark drops their files at once.
    """
    return _stored(df, new_work_dir(df.sparkSession, job))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    path, conf = f"{folder}/table", df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, None)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(DROP_SHUFFLES)
        else:
            conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def lent(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``written``, for a ``with`` block: its files are removed at the end, so results must be written or collected by then."""
    with filesystem.passing_folder(df.sparkSession, checkpoint_root(df.sparkSession), job) as folder:
        yield _stored(df, folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` and so on that no column of ``df`` has in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_group(df: DataFrame, keys: Sequence[str], work: Callable[[Columns], Columns | None], schema: str) -> DataFrame:
    """Call ``work`` on the columns of every group of equal integer ``keys``; groups share sorted Arrow batches.

    Meant for very many small groups, where one call of applyInPandas each would cost more than the work itself.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        held = None
        for batch in _then_none(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
            if held is None or not held.num_rows:
                continue
            ids = [held[k].to_numpy() for k in keys]
            new = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in ids], axis=0)])
            at = np.flatnonzero(new)
            if batch is not None:
                now, held = held.slice(0, at[-1]), held.slice(at[-1])
            else:
                now, at, held = held, np.append(at, held.num_rows), None
            if len(at) < 2:
                continue
            frame = now.to_pandas()
            columns = {c: frame[c].to_numpy() for c in frame}
            made = [x for a, b in zip(at[:-1], at[1:]) if (x := work({c: v[a:b] for c, v in columns.items()}))]
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[f.name] for x in made]), f.type) for f in arrow], schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _then_none(batches):
    yield from batches
    yield None


def in_blocks(df: DataFrame, key: str, member: str, rows: int) -> DataFrame:
    """Deal the members of every group of two or more into blocks, and pair the blocks.

    Adds ``block`` (the row's own), ``low`` and ``high``: tasks grouped by (key, low, high) together see every pair
    of members exactly once, if rows of equal block are paired only where low = high.  No task sees more than about
    two blocks of ``rows`` members, so a group of any size is spread over the cluster.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(rows)).cast("int")
    return (df.join(sizes, key)
            .withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(F.col(member), F.lit(3)), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_n", "_blocks", "_other"))


def counted_pairs(columns: Columns) -> np.ndarray:
    """Which pairs of a block task's rows belong to that task."""
    block = columns["block"]
    if columns["low"][0] == columns["high"][0]:
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over a symmetric matrix of links."""
    top = np.iinfo(ids.dtype).max
    while True:
        best = np.minimum(ids, np.where(linked, ids[None, :], top).min(axis=1))
        if np.array_equal(best, ids):
            return ids
        ids = best


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b: long) as (node, component), component being the smallest node.

    Alternates the large-star and small-star steps: every node's neighbours are hung on its smallest neighbour
    until nothing changes.  The number of steps grows with the logarithm of the longest chain; each step moves at
    most one row for each edge.
    """
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))

    def star(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a")

    now = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    seen = now.agg(*mark).first()
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = star(large)
        small = (small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b"))).distinct())
        now = written(small, "components")
        before, seen = seen, now.agg(*mark).first()
        if seen == before:
            break
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
