"""Join of near-equal texts by the Jaccard similarity of their word shingles, with the chosen-path method.

Every distinct shingle set is represented by shingles sampled from it with shared random orders (min-hashes).
Several runs each split all sets on one sampled shingle; a bucket that stays large is split again on another one,
and what is still large after the last split is compared in blocks.  Sets whose samples look alike within a bucket
form candidate groups, and inside these groups all pairs are compared exactly, so chance only decides whether a
group is found at all: a pair at the threshold is missed in all runs with probability (1 - threshold) ** runs
where one split suffices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm import text as T
from kelvinflow.llm.groups import by_group, components, counted_pairs, in_blocks, local_roots, unused_name, written

SAMPLES = 48
_ORDERS = np.random.default_rng(23).integers(1, 1 << 63, (2, SAMPLES), dtype=np.uint64) | np.uint64(1)


def _set_id(shingles: np.ndarray) -> int:
    return int(T.mix(np.array([T.mix(shingles).sum(dtype=np.uint64)]))[0].view(np.int64))


def _sample(shingles: np.ndarray) -> np.ndarray:
    """The top 32 bits of the smallest shingle under each random order."""
    out = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = shingles[a:a + 4096, None] * _ORDERS[0]
        out = np.minimum(out, ((part ^ (part >> np.uint64(29))) * _ORDERS[1]).min(axis=0))
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sets(batches, payload: bool):
    """One row for each text with words: its key columns, the id of its shingle set, and samples or the set."""
    for batch in batches:
        for part in T.slices(batch):
            found = [np.unique(s) for s in T.shingles(T.split_words(part.column("text")))]
            full = np.array([len(s) > 0 for s in found])
            ids = pa.array([_set_id(s) for s in found if len(s)], pa.int64())
            rest = (pa.array([s.tobytes() for s in found if len(s)], pa.binary()) if payload else
                    pa.array([_sample(s) for s in found if len(s)], pa.list_(pa.int32())))
            kept = part.filter(pa.array(full)).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, ids, rest],
                                             names=[*kept.schema.names, "set_id", "shingles" if payload else "samples"])


def _alike(columns, floor: float):
    """Rows of a bucket block with a partner whose samples agree often enough, each with a root to link to."""
    samples = np.stack(columns["samples"])
    agree = np.zeros((len(samples),) * 2, np.int16)
    for k in range(SAMPLES):
        agree += samples[:, k, None] == samples[None, :, k]
    linked = (agree >= floor * SAMPLES) & counted_pairs(columns)
    some = linked.any(axis=1)
    return {"a": columns["set_id"][some], "b": local_roots(linked, columns["set_id"])[some]} if some.any() else None


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections: a product of incidence matrices over shingles that two sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets),) * 2, np.float32)
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[a:b], column[a:b] - at] = 1
        out += part @ part.T
    return out


def _linked(columns, threshold: float):
    """Exact links within a block of a candidate group: linked texts of each row, and a root to link to."""
    sets = [np.frombuffer(s, np.uint64) for s in columns["shingles"]]
    size = np.array([len(s) for s in sets], np.float64)
    both = _overlaps(sets).astype(np.float64)
    linked = (both >= threshold * (size[:, None] + size[None, :] - both) - 1e-9) & counted_pairs(columns)
    some = linked.any(axis=1)
    if not some.any():
        return None
    return {"a": columns["set_id"][some], "b": local_roots(linked, columns["set_id"])[some],
            "links": (linked @ columns["copies"].astype(np.int64))[some]}


def _paths(sets: DataFrame, runs: int, bucket: int, splits: int) -> DataFrame:
    """Buckets (path, set_id) of two or more sets after splitting large ones again."""
    now = sets.select("set_id", F.posexplode(F.slice("samples", 1, runs)).alias("run", "shingle"))
    now = now.select("set_id", F.xxhash64("run", "shingle").alias("path"))
    done = None
    for level in range(1, splits + 1):
        sizes = now.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        now = written(now.join(sizes, "path"), "paths")
        small = now.where(F.col("n") <= bucket).select("path", "set_id")
        done = small if done is None else done.unionByName(small)
        now = now.where(F.col("n") > bucket)
        if level == splits or now.isEmpty():
            return done.unionByName(now.select("path", "set_id"))
        pick = F.pmod(F.xxhash64("path", F.lit(level)), F.lit(SAMPLES - runs)).cast("int") + runs + 1
        now = (now.join(sets, "set_id")
               .select("set_id", F.xxhash64("path", pick, F.element_at("samples", pick)).alias("path")))


def jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, runs: int = 12,
                 bucket: int = 256, splits: int = 4, block: int = 384) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``docs``.

    Returns one row for each row: ``key``, class_id (smallest key of the texts it reaches by links), n_links (other
    rows whose text is equal or at least ``threshold`` similar), text_hash (xxhash64 of the text, which with the key
    tells repeated keys apart).  Texts without words, null included, link with nothing and are their own class.
    Rows with a null key take part and get the smallest known key of their class, or null.  Repeated rows count as
    copies.  Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    return _classes(docs, key, text, threshold, runs, bucket, splits, block).drop("_component")


def _classes(docs: DataFrame, key: str, text: str, threshold: float, runs: int = 12, bucket: int = 256,
             splits: int = 4, block: int = 384) -> DataFrame:
    """The rows of ``jaccard_join`` with the class's own id, _component, which is null for texts without words.

    Different classes can share a class_id where keys are null or repeated, but never a _component.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    member = written(rows.mapInArrow(lambda b: _sets(b, False),
                                     f"key {kind}, text_hash long, set_id long, samples array<int>"), "sets")
    sets = written(member.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"),
                                                F.min("text_hash").alias("source"),
                                                F.first("samples").alias("samples")), "distinct-sets")
    buckets = in_blocks(_paths(sets.select("set_id", "samples"), runs, bucket, splits), "path", "set_id", 2 * block)
    floor = threshold - 3.5 * (threshold * (1 - threshold) / SAMPLES) ** 0.5
    alike = by_group(buckets.join(sets.select("set_id", "samples"), "set_id"), ["path", "low", "high"],
                     lambda c: _alike(c, floor), "a long, b long")
    group = components(alike).withColumnRenamed("node", "set_id")

    wanted = group.join(sets.select("set_id", "copies", "source"), "set_id")
    texts = (rows.select("text_hash", "text").join(wanted.select(F.col("source").alias("text_hash")), "text_hash",
                                                   "left_semi").dropDuplicates(["text_hash"]))
    full = texts.mapInArrow(lambda b: _sets(b, True), "text_hash long, set_id long, shingles binary")
    blocks = in_blocks(wanted.select("component", "set_id", "copies"), "component", "set_id", block)
    exact = written(by_group(blocks.join(full.select("set_id", "shingles"), "set_id"), ["component", "low", "high"],
                             lambda c: _linked(c, threshold), "a long, b long, links long"), "links")
    links = exact.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = components(exact.select("a", "b")).withColumnRenamed("node", "set_id")
    of_set = (sets.select("set_id", "copies", "least").join(links, "set_id", "left").join(classes, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = of_set.groupBy("component").agg(F.min("least").alias("class_id"))
    of_set = of_set.join(least, "component").select(
        "set_id", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = member.select("key", "text_hash", "set_id").join(of_set, "set_id").drop("set_id")
    alone = (rows.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
             .select("key", "text_hash", F.lit(None).cast("long").alias("component"), F.col("key").alias("class_id"),
                     F.lit(0).cast("long").alias("n_links")))
    return found.unionByName(alone).select(F.col("key").alias(key), "class_id", "n_links", "text_hash",
                                           F.col("component").alias("_component"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row left of every near-duplicate class; texts without words all stay.

    The row that stays has the smallest key of its class; among rows that share that key, the one whose text hash is
    smallest.
    """
    found = _classes(docs, key, text, threshold).where(F.col("_component").isNotNull())
    worded = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    best = (found.groupBy("_component").agg(F.min(F.struct(F.col(key).isNull().alias("no"), F.col(key).alias("k"),
                                                           F.col("text_hash").alias("h"))).alias("b"))
            .select("b.k", "b.h").distinct())
    own = unused_name(docs, "_hash")
    hashed = docs.where(worded).withColumn(own, F.xxhash64(text))
    kept = (hashed.join(best, hashed[own].eqNullSafe(best["h"]) & hashed[key].eqNullSafe(best["k"]), "left_semi")
            .dropDuplicates([key, own]).drop(own))
    return kept.unionByName(docs.where(~worded))
