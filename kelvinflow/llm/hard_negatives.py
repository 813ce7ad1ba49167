"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are rounded down to whole numbers, so scores are exact.  The components of several candidates, made
non-negative, are packed as separate fields into one wide integer; a single multiplication for each anchor component
then scores all of them, and the fields are unpacked.  Integers up to 2^53 are exact in doubles, so the packed
products run as ordinary matrix products.  Anchors and candidates meet in blocks, each a bounded task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.llm.groups import by_group, written

EXACT_BITS = 53
NONE = np.iinfo(np.int64).min
CHUNK = 1 << 21


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of non-negative integers, several rows of ``right`` at a time."""
    bits = [max(int(x.max()).bit_length(), 1) for x in (left, right)]
    field = sum(bits) + left.shape[1].bit_length()
    if field > EXACT_BITS:
        # too wide for one field: multiply the halves of the wider numbers
        half = max(bits) // 2
        if bits[0] > bits[1]:
            return _products(left & ((1 << half) - 1), right) + (_products(left >> half, right) << half)
        return _products(left, right & ((1 << half) - 1)) + (_products(left, right >> half) << half)
    fields = EXACT_BITS // field
    padded = np.zeros((-(-len(right) // fields) * fields, right.shape[1]), np.int64)
    padded[:len(right)] = right
    shifts = field * np.arange(fields)
    packed = (padded.reshape(-1, fields, right.shape[1]) << shifts[:, None]).sum(axis=1)
    wide = (left.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    return ((wide[:, :, None] >> shifts) & ((1 << field) - 1)).reshape(len(left), -1)[:, :len(right)]


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, as far as they fit 64 bits."""
    a, b = left.min(), right.min()
    return _products(left - a, right - b) + a * (right - b).sum(axis=1) + b * left.sum(axis=1)[:, None]


def _firsts(found: np.ndarray, most: int):
    """Up to ``most`` greatest values of every row as (rows, columns, values), equal ones by column; uses up ``found``."""
    for _ in range(most):
        at = found.argmax(axis=1)
        best = found[np.arange(len(found)), at]
        some = np.flatnonzero(best > NONE)
        if not len(some):
            return
        yield some, at[some], best[some]
        found[some, at[some]] = NONE


def _cell(columns, compare):
    """Score the anchors of a cell against its candidates, some anchors at a time."""
    anchor = columns["role"] == 1
    if anchor.all() or not anchor.any():
        return None
    left = {k: v[anchor] for k, v in columns.items()}
    order = np.argsort(columns["id"][~anchor])
    right = {k: v[~anchor][order] for k, v in columns.items()}
    theirs = np.stack(right["v"])
    step = max(CHUNK // len(order), 1)
    made = []
    for at in range(0, len(left["id"]), step):
        part = {k: v[at:at + step] for k, v in left.items()}
        found = scores(np.stack(part["v"]), theirs)
        made += compare(part, right, found, part["label"][:, None] == right["label"][None, :])
    return {k: np.concatenate([m[k] for m in made]) for k in made[0]} if made else None


def _positives(most: int):
    def compare(left, right, found, same):
        own = left["id"][:, None] == right["id"][None, :]
        return [{"anchor": left["id"][i], "other": right["id"][j], "score": s}
                for i, j, s in _firsts(np.where(same & ~own, found, NONE), most)]

    return compare


def _negatives(most: int, low: int, high: int):
    def compare(left, right, found, same):
        out = []
        for slot in range(max(map(len, left["positive"]))):
            n = np.array([len(p) for p in left["positive"]]) > slot
            ids, best = (np.array([p[slot] if len(p) > slot else 0 for p in left[c]]) for c in ("positive", "best"))
            fits = ~same & n[:, None] & (100 * found >= low * best[:, None]) & (100 * found <= high * best[:, None])
            out += [{"anchor": left["id"][i], "positive": ids[i], "best": best[i], "other": right["id"][j], "score": s}
                    for i, j, s in _firsts(np.where(fits, found, NONE), most)]
        return out

    return compare


def _best(df: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of every group by score, then by id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, block: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the first negatives whose score lies near the positive's.

    A row's score is its inner product with the anchor, over components floor(``scale`` * x); higher scores come
    first, equal ones by smaller key.  The positives are the first ``positives`` other rows of the anchor's label; the
    negatives are the first ``negatives`` rows of other labels with ``low`` to ``high`` percent of the positive's
    score.  ``is_anchor`` is a condition on columns of ``vectors``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.  Rows with a null key,
    label or vector, an empty vector, or a null or non-finite component take no part; vectors of different lengths
    never meet; of rows with the same key the first by label and vector counts.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    used = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(x) > 0) & sound)
    one = F.min(F.struct(F.col(label).cast("long").alias("label"),
                         F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("v"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    rows = written(used.groupBy(F.col(key).cast("long").alias("id")).agg(one.alias("o"))
                   .select("id", "o.*", F.size("o.v").alias("length")), "vectors")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, anchor_blocks = -(-n // block) or 1, -(-n_anchors // block) or 1

    def dealt(df: DataFrame, role: int, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("role", F.lit(role)).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).drop("anchor"))

    def compared(anchors: DataFrame, compare, schema: str) -> DataFrame:
        cells = dealt(rows, 0, "to", blocks, "from", anchor_blocks).unionByName(
            dealt(anchors, 1, "from", anchor_blocks, "to", blocks), allowMissingColumns=True)
        return by_group(cells, ["length", "from", "to"], lambda c: _cell(c, compare), schema)

    anchors = rows.where("anchor")
    near = _best(compared(anchors, _positives(positives), "anchor long, other long, score long"),
                 ["anchor"], positives)
    listed = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "other", "score"))).alias("p"))
    listed = written(listed.select("id", F.col("p.other").alias("positive"), F.col("p.score").alias("best")), "positives")
    found = compared(anchors.join(listed, "id"), _negatives(negatives, low, high),
                     "anchor long, positive long, best long, other long, score long")
    return _best(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), F.col("best").alias("positive_score"), F.col("score").alias("negative_score"))
