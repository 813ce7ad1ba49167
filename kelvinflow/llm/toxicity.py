"""Toxicity of whole texts from two Kneser-Ney models of their spelling, one of toxic and one of ordinary texts.

The models predict each byte from the bytes before it, so that inflected and rare forms of an insult share their
stem's counts.  The shortest contexts are counted over both classes together; every longer one discounts its class's
counts and gives the rest to the next shorter one.  A passage is as toxic as the difference of its two
log-likelihoods for each byte.  A logistic curve over the most toxic passages and the whole text, fitted on labelled
texts that the counts did not see, gives a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kelvinflow.llm import text as T
from kelvinflow.llm.groups import written

DISCOUNT = 0.75
DEPTH = 5
SHARED = 2
PASSAGES = (8, 32)


class ToxicityModel(NamedTuple):
    """For each gram length, the known grams and their log ratio of toxic to ordinary; and the logistic curve."""

    grams: list[T.GramTable]
    ratio: list[np.ndarray]
    curve: np.ndarray


def _count(batches):
    """Occurrences of each gram in toxic and ordinary texts, summed for each batch."""
    for batch in batches:
        for part in T.slices(batch, limit=4 * T.SLICE_BYTES):
            grams, first, size = T.byte_stream(part.column("text"), DEPTH)
            own = np.concatenate([grams[a:a + n] for a, n in zip(first, size)])
            toxic = np.repeat(part.column("toxic").to_numpy(), size)
            keys, back = np.unique(own, return_inverse=True)
            t = np.bincount(back, toxic, len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, t, np.bincount(back) - t)],
                                             names=["gram", "t", "o"])


def _ratios(grams: np.ndarray, counts: np.ndarray) -> tuple[list[T.GramTable], list[np.ndarray]]:
    """Interpolated Kneser-Ney shares of every gram of every length in both classes, as log ratios."""
    levels = [(grams, counts.astype(float))]
    for n in range(DEPTH, 0, -1):  # a shorter gram counts the different bytes seen before it
        keys, back = np.unique(levels[0][0] & ((1 << (8 * n)) - 1), return_inverse=True)
        seen = (levels[0][1] > 0).astype(float)
        levels.insert(0, (keys, np.stack([np.bincount(back, seen[:, k], len(keys)) for k in (0, 1)], axis=1)))
    ratio, below, share = [], None, np.full((1, 2), 1 / 256)
    for n, (keys, count) in enumerate(levels, 1):
        if n <= SHARED:
            count = np.repeat(count.sum(axis=1, keepdims=True), 2, axis=1)
        _, context = np.unique(keys >> 8, return_inverse=True)
        total = np.stack([np.bincount(context, count[:, k]) for k in (0, 1)], axis=1)[context]
        kinds = np.stack([np.bincount(context, count[:, k] > 0) for k in (0, 1)], axis=1)[context]
        lower = share[0] if below is None else share[np.searchsorted(below, keys & ((1 << (8 * (n - 1))) - 1))]
        share = np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * lower)
                         / np.maximum(total, 1), lower)
        below = keys
        ratio.append(np.append(np.log(share[:, 0] / share[:, 1]), 0.0).astype(np.float32))
    return [T.GramTable(keys) for keys, _ in levels], ratio


def _features(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For each text: the highest sum of log ratios over passages of each length, and the mean over the text."""
    grams, first, size = T.byte_stream(column, DEPTH)
    value = np.zeros(len(grams), np.float32)
    left = np.arange(len(grams))
    for n in range(DEPTH + 1, 0, -1):
        at = model.grams[n - 1].find(grams[left] & ((1 << (8 * n)) - 1))
        value[left] = model.ratio[n - 1][at]
        left = left[at == len(model.ratio[n - 1]) - 1]
        if not len(left):
            break
    out = np.zeros((len(column), len(PASSAGES) + 1))
    for i, (a, n) in enumerate(zip(first, size)):
        if n > 1:
            total = np.concatenate([[0.0], np.cumsum(value[a:a + n], dtype=np.float64)])
            for k, w in enumerate(PASSAGES):
                w = min(w, n)
                out[i, k] = (total[w:] - total[:-w]).max() / PASSAGES[k]
            out[i, -1] = total[-1] / n
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 100) -> np.ndarray:
    """Logistic regression by Newton steps with a light ridge; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = 4_000, key: str = "doc_id",
        text: str = "text") -> ToxicityModel:
    """Train on ``labels`` (key, toxic 0 or 1) and the texts they mark.

    A quarter of the labelled texts, chosen by the hash of their key, fits the curve; the others give the counts, as
    many toxic texts as ordinary ones.  Either part has about ``most_texts`` texts of a class at most, which bounds the
    model; all their grams are in it, however rare and at any size of the corpus.  Null labels and keys are ignored; a key with several labels is toxic if one of them says so.  Without
    texts of both classes, every score is 0.5.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(key).agg(
        F.max("toxic").cast("long").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    lot = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1_000_000)) / 1_000_000
    to_curve = F.pmod(F.xxhash64(F.col(key), F.lit(2)), F.lit(4)) == 0
    each = min(n.get(0, 0), n.get(1, 0), most_texts)
    share = F.when(to_curve, most_texts / max(sum(n.values()), 1)).when(
        F.col("toxic") == 1, each / max(n.get(1, 0), 1)).otherwise(each / max(n.get(0, 0), 1))
    rows = docs.select(key, F.col(text).alias("text")).join(
        F.broadcast(marked.where(lot < share)), key).withColumn("curve", to_curve)
    rows = written(rows.select("text", "toxic", "curve"), "labelled-texts")
    counts = written(rows.where("not curve").select("text", "toxic").mapInArrow(_count, "gram long, t long, o long")
                     .groupBy("gram").agg(F.sum("t").alias("t"), F.sum("o").alias("o")), "grams")
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    if not total[0] or not total[1]:
        none = [T.GramTable(np.zeros(0, np.int64))] * (DEPTH + 1)
        return ToxicityModel(none, [np.zeros(1)] * (DEPTH + 1), np.zeros(len(PASSAGES) + 2))
    known = counts.toArrow().sort_by("gram")
    both = np.stack([known["t"].to_numpy(), known["o"].to_numpy()], axis=1)
    model = ToxicityModel(*_ratios(known["gram"].to_numpy(), both), np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches):
        for batch in batches:
            for part in T.slices(batch):
                x = _features(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), part.column("toxic")],
                                                 names=["x", "toxic"])

    seen = rows.where("curve").select("text", "toxic").mapInArrow(features, "x array<double>, toxic long").toArrow()
    toxic = seen["toxic"].to_numpy().astype(float)
    if len(np.unique(toxic)) < 2:
        return model._replace(curve=np.array([0.0] * len(PASSAGES) + [1.0, 0.0]))
    return model._replace(curve=_fit_curve(np.array(seen["x"].to_pylist()), toxic))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic; a text without words gets the curve's constant.

    Only the text is looked at.  A column already called ``column`` is replaced; others stay as they are.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in T.slices(batch, text):
                x = _features(part.column(text), shared.value)
                score = 1 / (1 + np.exp(-np.clip(x @ shared.value.curve[:-1] + shared.value.curve[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, DoubleType())]))
