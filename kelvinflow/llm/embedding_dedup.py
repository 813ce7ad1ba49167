"""Near-duplicate vectors by cosine: random-hyperplane sign hashing in several tables, then exact comparison.

Each table cuts space with a few random planes; vectors on the same sides share a bucket.  The number of planes
follows the number of vectors, so buckets keep their mean size, and the number of tables follows from the planes and
the wanted recall at the threshold.  Exact copies are merged first; buckets of any size are compared in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm.groups import by_group, components, counted_pairs, in_blocks, local_roots, written


def table_plan(vectors: int, threshold: float, recall: float, mean_bucket: int) -> tuple[int, int]:
    """Planes of a table, and tables that find a pair at ``threshold`` with probability ``recall``."""
    planes = max(6, math.ceil(math.log2(max(vectors, 1) / mean_bucket)))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _codes(batches, planes: int, tables: int):
    """Sides of all planes of each table as one integer a table, with the vector as doubles."""
    for batch in batches:
        column, ids = batch.column("v"), batch.column("id")
        size = np.diff(column.offsets.to_numpy())
        codes, raw = [None] * len(ids), [None] * len(ids)
        flat = column.flatten().to_numpy()
        begin = np.concatenate([[0], np.cumsum(size)[:-1]])
        for n in np.unique(size):
            at = np.flatnonzero(size == n)
            x = flat[begin[at][:, None] + np.arange(n)]
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            normal = np.random.default_rng([n, planes]).standard_normal((n, planes * tables))
            bits = (x @ normal > 0).reshape(len(at), tables, planes)
            code = bits @ (1 << np.arange(planes, dtype=np.int64))
            for i, c, v in zip(at, code, x):
                codes[i], raw[i] = c, v.tobytes()
        yield pa.RecordBatch.from_arrays([ids, batch.column("copies"), pa.array(codes, pa.list_(pa.int64())),
                                          pa.array(raw, pa.binary())], names=["id", "copies", "codes", "unit"])


def _links(columns, threshold: float):
    """Links within a bucket block; a pair is counted only in the first table where its codes agree."""
    length = np.array([len(u) for u in columns["unit"]])
    if (length != length[0]).any():
        groups = [_links({k: v[length == n] for k, v in columns.items()}, threshold) for n in np.unique(length)]
        groups = [g for g in groups if g]
        return {k: np.concatenate([g[k] for g in groups]) for k in groups[0]} if groups else None
    x = np.frombuffer(b"".join(columns["unit"]), np.float64).reshape(len(length), -1)
    linked = (x @ x.T >= threshold) & counted_pairs(columns)
    some = linked.any(axis=1)
    if not some.any():
        return None
    ids, table = columns["id"], int(columns["table"][0])
    roots = local_roots(linked, ids)
    codes = np.stack(columns["codes"])
    left, right = np.nonzero(linked)
    first = np.ones(len(left), bool)
    for t in range(table):
        first &= codes[left, t] != codes[right, t]
    links = np.bincount(left[first], columns["copies"][right[first]].astype(np.float64), len(ids)).astype(np.int64)
    return {"a": ids[some], "b": roots[some], "links": links[some]}


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                 recall: float = 0.999, mean_bucket: int = 64, block: int = 512) -> DataFrame:
    """Links and components of all vectors whose cosine, in double precision, is at least ``threshold``.

    Returns one row for each row of ``vectors``: ``key``, n_links (other vectors linked directly), component_id
    (smallest key reachable by links, itself included), kept (key = component_id).  Vectors that are null, empty or
    zero, or that hold null or non-finite components, link with nothing; vectors of different lengths never link.
    Rows with a repeated key are separate vectors.  A null key takes part under the smallest known key of its
    component.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0), F.lit(False))
    marked = rows.withColumn("id", F.when(usable, F.xxhash64("v")))
    merged = written(marked.where("id is not null").groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"), F.first("v").alias("v")), "vectors")
    planes, tables = table_plan(merged.count(), threshold, recall, mean_bucket)
    coded = written(merged.select("id", "copies", "v").mapInArrow(
        lambda b: _codes(b, planes, tables), "id long, copies long, codes array<long>, unit binary"), "codes")
    dealt = in_blocks(coded.select("id", F.posexplode("codes").alias("table", "code"))
                      .select("id", "table", F.xxhash64("table", "code").alias("bucket")), "bucket", "id", block)
    found = written(by_group(dealt.join(coded, "id"), ["bucket", "low", "high"],
                             lambda c: _links(c, threshold), "a long, b long, links long"), "links")
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = components(found.select("a", "b")).withColumnRenamed("node", "id")
    each = (merged.select("id", "copies", "least").join(linked, "id", "left").join(reached, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    least = each.groupBy("component").agg(F.min("least").alias("component_id"))
    each = each.join(least, "component").select(
        "id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = marked.select("key", "id").join(each, "id", "left").withColumn(
        "component_id", F.when(F.col("id").isNull(), F.col("key")).otherwise(F.col("component_id")))
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))
