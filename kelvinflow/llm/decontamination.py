"""Benchmark passages inside whole texts: a few shingles of each item find its places, then exact comparison.

A passage that is similar enough to an item lacks only a small share of the item's shingles.  Of each item, just so
many shingles are looked up in the texts that such a passage holds at least one of them, so none is missed, whatever
the item's length and wherever it was edited.  Around each shingle found, every passage of the item's length is
compared with the whole item by weighted shingles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm import text as T

MATCH = "array<struct<item_id:long,start_word:int,end_word:int,similarity:double>>"


class Items(NamedTuple):
    """Benchmark items: ids, numbers of words, distinct shingles with their weights, and an index for each size.

    An index has the shingles of so many words to look up, and the items of shingle i: which[begin[i]:begin[i + 1]].
    """

    ids: list[int]
    words: list[int]
    shingles: list[tuple[np.ndarray, np.ndarray]]
    index: dict[int, tuple[T.GramTable, np.ndarray, np.ndarray]]


def _keys(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(1)).view(np.int64)


def index_items(ids: list[int], texts: list[str | None], threshold: float) -> Items:
    """Index the rarest shingles of each item, as many as no similar passage can lack; wordless items are left out."""
    words = T.split_words(pa.array(texts, pa.string()))
    rows = [(i, int(n), np.unique(s, return_counts=True))
            for i, n, s in zip(ids, np.diff(words.bounds), T.shingles(words)) if n]
    chosen: dict[int, list] = {}
    if rows:
        known, uses = np.unique(np.concatenate([s for _, _, (s, _) in rows]), return_counts=True)
    for item, (_, n, (own, weight)) in enumerate(rows):
        order = np.argsort(uses[np.searchsorted(known, own)], kind="stable")
        lacking = (1 - threshold) * weight.sum() + 1e-9
        taken = own[order[:np.searchsorted(np.cumsum(weight[order]), lacking, "right") + 1]]
        chosen.setdefault(min(n, T.SHINGLE_WORDS), []).append((_keys(taken), np.full(len(taken), item)))
    index = {}
    for size, found in chosen.items():
        keys, which = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(keys, kind="stable")
        keys, begin = np.unique(keys[order], return_index=True)
        index[size] = (T.GramTable(keys), np.append(begin, len(order)), which[order])
    return Items([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], index)


def _most_similar(shingles: np.ndarray, low: int, high: int, hits: np.ndarray, item: tuple) -> tuple[float, int]:
    """Similarity and begin of the first of the most similar passages that hold one of the ``hits``.

    The text's shingles are those from ``low`` to ``high``; a passage may reach over its ends.  Similarity is the sum
    of the smaller weights over the sum of the larger ones, where a shingle weighs as often as it occurs.
    """
    own, weight = item
    size = int(weight.sum())
    best = (0.0, 0)
    for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * size) + 1):
        first, last = int(part[0]) - size + 1, int(part[-1])
        at = np.arange(max(first, low), min(last + size, high))
        kind = np.minimum(np.searchsorted(own, shingles[at]), len(own) - 1)
        same = own[kind] == shingles[at]
        at, kind = at[same], kind[same]
        order = np.argsort(kind, kind="stable")
        at, kind = at[order], kind[order]
        # an occurrence counts in the passages that hold it and fewer than its weight of the same shingle before it
        before = np.arange(len(at)) - weight[kind]
        full, before = before >= 0, np.maximum(before, 0)
        full &= kind[before] == kind
        begin = np.maximum(at - size, np.where(full, at[before], at - size)) + 1
        change = np.zeros(last - first + 2, np.int64)
        np.add.at(change, np.clip(begin, first, last + 1) - first, 1)
        np.add.at(change, np.clip(at + 1, first, last + 1) - first, -1)
        both = np.cumsum(change)[:-1]
        begins = np.arange(first, last + 1)
        score = both / (size + np.minimum(begins + size, high) - np.maximum(begins, low) - both)
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (float(score[top]), first + top)
    return best


def _matches(words: T.Words, items: Items, threshold: float) -> list[dict[int, tuple]]:
    """For each text: the most similar place of every item found in it."""
    out: list[dict[int, tuple]] = [{} for _ in words.bounds[1:]]
    for size, (table, begin, which) in items.index.items():
        shingles = T.rolled(words.hashes, size)
        key = table.find(_keys(shingles))
        at = np.flatnonzero(key < len(table.keys))
        row = np.searchsorted(words.bounds, at, "right") - 1
        inside = at + size <= words.bounds[row + 1]
        at, row = at[inside], row[inside]
        count = begin[key[at] + 1] - begin[key[at]]
        item = which[np.repeat(begin[key[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at, row = np.repeat(at, count), np.repeat(row, count)
        order = np.lexsort((at, item, row))
        at, row, item = at[order], row[order], item[order]
        edges = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(item, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(at))):
            r, i = int(row[a]), int(item[a])
            low, high = int(words.bounds[r]), int(words.bounds[r + 1])
            score, start = _most_similar(shingles, low, high - size + 1, at[a:b], items.shingles[i])
            if score >= threshold:
                out[r][i] = (max(start - low, 0), min(start + items.words[i], high) - low, score)
    return out


def with_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", column: str = "passages",
                  item: str = "item_id", item_text: str = "text", threshold: float = 0.8,
                  items_at_once: int = 20_000) -> DataFrame:
    """``docs`` with the benchmark items that each text holds: item_id, words (end exclusive) and similarity.

    An item is found where a passage of its length is at least ``threshold`` similar; of several places the first of
    the most similar ones is given.  Null and empty texts hold none; items without words or id are ignored; repeated
    items are found each.  The benchmark is taken ``items_at_once`` at a time, each share with one pass over the
    texts, so any number of items fits into memory.  A column already called ``column`` is replaced.
    """
    out = docs.drop(column).withColumn(column, F.array().cast(MATCH))
    names, context = out.columns, docs.sparkSession.sparkContext
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("i"),
                                                            F.col(item_text).alias("t"))
    shares = -(-items.count() // items_at_once)
    for share in range(shares):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(shares)) == share).orderBy("i", "t").collect()
        shared = context.broadcast(index_items([r["i"] for r in rows], [r["t"] for r in rows], threshold))

        def run(batches, shared=shared):
            kind = None
            for batch in batches:
                for part in T.slices(batch, text):
                    kind = part.schema.field(column).type
                    found = _matches(T.split_words(part.column(text)), shared.value, threshold)
                    old = part.column(column).to_pylist()
                    new = [o + [{"item_id": shared.value.ids[i], "start_word": a, "end_word": b, "similarity": s}
                                for i, (a, b, s) in sorted(f.items())] for o, f in zip(old, found)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(n) if n != column else pa.array(new, kind) for n in names], names=names)

        out = out.mapInArrow(run, out.schema)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    name = "_passages"
    return with_passages(docs, benchmark, text, name, threshold=threshold).where(F.size(name) == 0).drop(name)
