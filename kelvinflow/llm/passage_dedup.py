"""Passages that repeat across texts, exactly or nearly, with compact windows.

Under a random order of the word shingles, every stretch of a text has a smallest shingle, its signature.  All
stretches around a shingle that share it as signature form one compact window, which the Cartesian tree over the
order gives; a text has about two windows for each shortest passage.  Windows of two texts with the same signature
are joined, and the two stretches are compared, also across a few words put in or left out.  Each signature's texts are
compared with its first text only, so frequent passages cost no more than rare ones.  Where one of them does not match
it, all windows of the signature are grouped anew by longer runs of shingles, and compared with the first of those.
Where one still does not match, they are grouped by every run as long as the shortest passage, so that all texts of a
group share one: no exact repeat is missed because some other text came first.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.llm import text as T
from kelvinflow.llm.groups import lent, written

ORDERS = 4
_SEEDS = np.random.default_rng(31).integers(1, 1 << 63, ORDERS, dtype=np.uint64)
_REACH = 4095
SLIP = 8


def _stretch_minima(rank: np.ndarray, least: int, crossing: np.ndarray) -> np.ndarray:
    """Places whose value is the smallest of some stretch of ``least`` values; those that begin in ``crossing`` do not count."""

    def over(values, pick):
        size = 1
        while 2 * size <= least:
            values, size = pick(values[:-size], values[size:]), 2 * size
        return pick(values[:len(values) - least + size], values[least - size:])

    lows = over(rank, np.minimum)
    lows[crossing] = 0
    around = np.zeros(len(lows) + 2 * (least - 1), rank.dtype)
    around[least - 1:least - 1 + len(lows)] = lows
    return np.flatnonzero(over(around, np.maximum) == rank)


def compact_windows(rank: np.ndarray, least: int, sizes: np.ndarray | None = None) -> np.ndarray:
    """Rows (first, centre, last) for every stretch of ``least`` or more values whose smallest value is at the centre.

    ``sizes`` are the lengths, each ``least`` or more, of texts that lie one after another in ``rank``.  Descends the
    Cartesian trees of all texts together, level by level, and leaves out branches that are too short.  Of equal
    smallest values the middle one is taken, so that repeated text does not make the tree a chain.
    """
    ends = np.cumsum([len(rank)] if sizes is None else sizes)
    first, last = np.concatenate([[0], ends[:-1]]), ends - 1
    crossing = (ends[:-1, None] - np.arange(1, least)).ravel()
    # only these places can be centres, about two for each shortest stretch
    places = _stretch_minima(rank, least, crossing)
    values = np.append(rank[places], rank[:1])
    low, high = np.searchsorted(places, first), np.searchsorted(places, last, "right")
    out = []
    while len(first):
        smallest = np.minimum.reduceat(values, np.column_stack([low, high]).ravel())[::2]
        size = high - low
        branch = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(branch)) + (low - np.cumsum(size) + size)[branch]
        ties = np.flatnonzero(values[at] == smallest[branch])
        count = np.bincount(branch[ties], minlength=len(low))
        middle = at[ties[np.cumsum(count) - count + count // 2]]
        centre = places[middle]
        out.append(np.column_stack([first, centre, last]))
        first, last, low, high = (np.column_stack(x).ravel() for x in (
            (first, centre + 1), (centre - 1, last), (low, middle + 1), (middle, high)))
        long = last - first + 1 >= least
        first, last, low, high = first[long], last[long], low[long], high[long]
    return np.concatenate(out)


def _all_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts one after another, and how many each text has."""
    found = T.shingles(T.split_words(column))
    return np.concatenate(found), np.array([len(s) for s in found])


def _windows(batches, least: int):
    """(signature, row, place) of all compact windows; place packs centre, reach to both sides, and order."""
    for batch in batches:
        for part in T.slices(batch):
            shingles, sizes = _all_shingles(part.column("text"))
            long = sizes >= least
            if not long.any():
                continue
            shingles, sizes, row = shingles[np.repeat(long, sizes)], sizes[long], part.column("row").to_numpy()[long]
            text, begin = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            for k, seed in enumerate(_SEEDS):
                a, c, b = compact_windows(T.mix(shingles ^ seed), least, sizes).T
                place = (c - begin[text[c]]) << 26 | np.minimum(c - a, _REACH) << 14 | np.minimum(b - c, _REACH) << 2 | k
                yield _signed(T.mix(shingles[c] + seed), row[text[c]], place)


def _signed(signature: np.ndarray, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(row), pa.array(place)],
                                      names=["signature", "row", "place"])


def _shingle_rows(batches):
    for batch in batches:
        for part in T.slices(batch):
            found = T.shingles(T.split_words(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in found],
                                              pa.binary())], names=["row", "shingles"])


def _placed(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Shingles of all texts one after another, where each text begins and ends, and the text and place of all windows."""
    shingles, sizes = _all_shingles(part.column("text"))
    places = part.column("places")
    text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    return shingles, np.cumsum(sizes) - sizes, np.cumsum(sizes), text, places.flatten().to_numpy()


def _regrouped(batches, least: int):
    """(signature, row, place) of windows under finer signatures: exact runs of shingles around their centres.

    Two texts that share a passage around a centre share all but a few of its shingles on one grid point of the long
    runs; the short runs to either side find passages with edits.
    """
    half, step = least // 2 - 1, max(1, least // 5)
    sides = [(half, 0), (0, half)] + [(k, least - step - k) for k in range(0, least - step + 1, step)]
    for batch in batches:
        for part in T.slices(batch):
            shingles, begin, end, text, place = _placed(part)
            row, sums = part.column("row").to_numpy()[text], T.value_sums(shingles)
            centre = (place >> 26) + begin[text]
            for number, (before, after) in enumerate(sides):
                fits = (centre - before >= begin[text]) & (centre + after < end[text])
                run = T.span_hashes(sums, centre[fits] - before, centre[fits] + after + 1)
                yield _signed(T.mix(run + np.uint64(number)), row[fits], place[fits])


def _passage_runs(batches, least: int):
    """(signature, row, place) of every run of ``least`` shingles around the centre of a window and inside it."""
    for batch in batches:
        for part in T.slices(batch):
            shingles, begin, _, text, place = _placed(part)
            centre, before, after = (place >> 26) + begin[text], place >> 14 & _REACH, place >> 2 & _REACH
            edges = np.zeros(len(shingles) + 1, np.int64)
            np.add.at(edges, centre - np.minimum(before, least - 1), 1)
            np.add.at(edges, centre - np.maximum(least - 1 - after, 0) + 1, -1)
            at = np.flatnonzero(np.cumsum(edges) > 0)
            own = np.searchsorted(begin, at, "right") - 1
            yield _signed(T.span_hashes(T.value_sums(shingles), at, at + least), part.column("row").to_numpy()[own],
                          (at - begin[own]) << 26 | min(least - 1, _REACH) << 2)


def _first_places(codes: np.ndarray, kinds: int) -> np.ndarray:
    """Where each code from 0 to ``kinds`` stands first; -1 for those that are missing."""
    first = np.full(kinds, -1)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first


def matching_stretches(a: np.ndarray, b: np.ndarray, ahead: int, least: int,
                       threshold: float) -> list[tuple[int, int, int, int, float]]:
    """Stretches of two shingle rows, of ``least`` or more in both, whose sets are similar enough.

    ``a[i]`` lies beside ``b[i + ahead]``, give or take the few words that were put in or left out on the way.  Returns
    (begin and end in a, begin and end in b, similarity).  A stretch that is not similar enough as a whole is parted at
    its widest gap between shared shingles.
    """
    n = min(len(a), len(b) - ahead)
    i = np.flatnonzero(a[:n] == b[ahead:ahead + n])
    if len(i) == len(a) >= least:
        return [(0, n, ahead, ahead + n, 1.0)]
    j = i + ahead
    # small numbers for the different shingles, so that sets are rows of flags
    kinds, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = codes[:len(a)], codes[len(a):]
    if len(i) < len(a):
        beside = np.zeros(len(a), bool)
        beside[i] = True
        p, q = _first_places(a, len(kinds)), _first_places(b, len(kinds))
        new = np.flatnonzero((p >= 0) & (q >= 0) & (np.abs(q - ahead - p) <= SLIP))
        new = new[~beside[p[new]]]
        i, j = np.concatenate([i, p[new]]), np.concatenate([j, q[new]])
        order = np.argsort(i)
        i, j = i[order], j[order]
        forward = j == np.maximum.accumulate(j)
        i, j = i[forward], j[forward]
    out, open_ = [], [(0, len(i))]
    while open_:
        first, last = open_.pop()
        if first == last:
            continue
        low, high, there, end = int(i[first]), int(i[last - 1]) + 1, int(j[first]), int(j[last - 1]) + 1
        if min(high - low, end - there) < least:
            continue
        one, other = np.zeros(len(kinds), bool), np.zeros(len(kinds), bool)
        one[a[low:high]] = True
        other[b[there:end]] = True
        score = np.count_nonzero(one & other) / np.count_nonzero(one | other)
        gaps = np.diff(i[first:last])
        if score >= threshold and gaps.max(initial=1) <= least:
            out.append((low, high, there, end, score))
        else:
            cut = first + int(gaps.argmax()) + 1
            open_ += [(cut, last), (first, cut)]
    return out


def _centre(place: str):
    return F.shiftright(place, 26)


def _reach(place: str, bits: int):
    return F.shiftright(place, bits).bitwiseAND(_REACH)


def _shared(windows: DataFrame) -> DataFrame:
    """The windows whose signature stands in several texts, with the first of them (other) and its place (there)."""
    with lent(windows, "windows") as made:
        first = (made.groupBy("signature").agg(F.min(F.struct("row", "place")).alias("one"), F.max("row").alias("last"))
                 .where("one.row != last").select("signature", F.col("one.row").alias("other"),
                                                  F.col("one.place").alias("there")))
        return written(made.join(first, "signature"), "shared-windows")


def _compared(texts: DataFrame, windows: DataFrame, least: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Compare the texts of every signature with its first one, given the shared windows.

    Returns the matching stretches of both sides (row, other, start_word, end_word, similarity), and the signatures with
    a window that lies in none of its text's stretches.
    """
    shift = (_centre("place") - _centre("there")).alias("shift")
    before, after = (F.least(_reach("place", bits), _reach("there", bits)) for bits in (14, 2))
    long = before + after + 1 >= least
    aligned = written(windows.where("row != other").groupBy("row", "other", shift).agg(
        F.min(F.when(long, _centre("place") - before)).alias("low"),
        F.max(F.when(long, _centre("place") + after + 1)).alias("high"),
        F.collect_set(F.struct("signature", _centre("place").alias("centre"))).alias("centres")), "alignments")
    joined = aligned.where("low is not null")
    wanted = joined.select("row").unionByName(joined.select(F.col("other").alias("row"))).distinct()
    names = ["row", "other", "start_word", "end_word", "similarity", "missed"]

    def compare(batches):
        for batch in batches:
            out, spans = [], []
            for k, (row, other, shift, low, ahead, a, b) in enumerate(zip(*[batch.column(c).to_pylist() for c in (
                    "row", "other", "shift", "low", "ahead", "a", "b")])):
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                for begin, end, start, stop, score in matching_stretches(a, b, ahead, least, threshold):
                    back, more = low - shift - ahead, T.SHINGLE_WORDS - 1
                    out += [(row, other, low + begin, low + end + more, score, None),
                            (other, other, back + start, back + stop + more, score, None)]
                    spans.append((k << 32 | low + begin, k << 32 | low + end))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                list(zip(*out)) or [()] * 6, [pa.int64()] * 4 + [pa.float64(), pa.int64()])], names=names)
            centres = batch.column("centres")
            signature, centre = (c.to_numpy() for c in centres.flatten().flatten())
            # the stretches of a pair do not overlap: only the last one that begins before a centre can hold it
            begin, end = np.array(sorted(spans), np.int64).reshape(-1, 2).T
            at = np.repeat(np.arange(len(centres)), centres.value_lengths().to_numpy()) << 32 | centre
            missed = signature[at >= np.append(-1, end)[np.searchsorted(begin, at, "right")]]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(missed), t) for t in [pa.int64()] * 4 + [pa.float64()]]
                                             + [pa.array(missed)], names=names)

    shingled = texts.join(wanted, "row", "left_semi").dropDuplicates(["row"]).mapInArrow(
        _shingle_rows, "row long, shingles binary")

    def cut(begin, size):
        return F.substring("shingles", (begin * 4 + 1).cast("int"), (size * 4).cast("int"))

    size, there = F.col("high") - F.col("low"), F.col("low") - F.col("shift")
    ahead = F.least(there, F.lit(SLIP))
    with lent(shingled, "passage-texts") as full:
        sides = (joined.join(full, "row").withColumn("a", cut(F.col("low"), size)).drop("shingles")
                 .join(full.withColumnRenamed("row", "other"), "other").withColumn("ahead", ahead)
                 .withColumn("b", cut(there - ahead, size + ahead + SLIP)).drop("shingles"))
        both = written(sides.select("row", "other", "shift", "low", "ahead", "a", "b", "centres").mapInArrow(
            compare, "row long, other long, start_word long, end_word long, similarity double, missed long"), "stretches")
    short = aligned.where("low is null").select(F.explode("centres.signature").alias("signature"))
    return (both.where("missed is null").drop("missed"),
            both.where("missed is not null").select(F.col("missed").alias("signature")).unionByName(short).distinct())


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50,
                      threshold: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` or more that also stand in another text, at least ``threshold`` similar.

    Returns one row for each passage: ``key``, start_word, end_word (exclusive), class_id (smallest key among the
    texts it was compared with, itself included), similarity (1 for exact repeats).  Overlapping passages of a text
    are merged.  Texts that are null, empty or shorter than ``least_words`` have none.  Rows with equal key and text
    are one text; null keys are allowed.  Other columns are ignored.
    """
    least = least_words - T.SHINGLE_WORDS + 1
    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(key).alias("key"),
                       F.col(text).alias("text"))
    texts = rows.select("row", "text")
    windows = _shared(texts.mapInArrow(lambda b: _windows(b, least), "signature long, row long, place long"))
    found, missed = _compared(texts, windows, least, threshold)
    for group in (_regrouped, _passage_runs):
        again = windows.join(missed, "signature", "left_semi").groupBy("row").agg(F.collect_set("place").alias("places"))
        windows = _shared(texts.dropDuplicates(["row"]).join(again, "row").mapInArrow(
            partial(group, least=least), "signature long, row long, place long"))
        more, missed = _compared(texts, windows, least, threshold)
        if group is _passage_runs:  # an exact part of a known stretch of the same two texts is no repeat of its own
            wider = found.select("row", "other", F.col("start_word").alias("from"), F.col("end_word").alias("to")).alias("w")
            more = more.alias("m").join(wider, F.expr("m.row = w.row AND m.other = w.other AND m.start_word >= w.from "
                                                      "AND m.end_word <= w.to"), "left_anti")
        found = found.unionByName(more)
    # a text of n words has at most n starts, however many other texts share its passages
    found = found.groupBy("row", "start_word").agg(F.max("end_word").alias("end_word"), F.min("other").alias("other"),
                                                   F.max("similarity").alias("similarity"))
    by_start = Window.partitionBy("row").orderBy("start_word")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = (found.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start_word")).cast("int"))
              .withColumn("passage", F.sum("new").over(by_start)).groupBy("row", "passage").agg(
                  F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                  F.min("other").alias("other"), F.max("similarity").alias("similarity")))
    keys = rows.select("row", "key").distinct()
    return (merged.join(keys, "row").join(keys.select(F.col("row").alias("other"), F.col("key").alias("other_key")),
                                          "other")
            .select(F.col("key").alias(key), "start_word", "end_word",
                    F.least("key", "other_key").alias("class_id"), "similarity"))
