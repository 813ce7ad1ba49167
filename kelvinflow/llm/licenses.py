"""Licence notices in whole texts: a trained paragraph classifier, confirmed by comparison with templates.

Paragraphs are parted by blank lines.  Within them, the passages that share word pairs with any template, or name a
licence, are classified; nothing else could match one.  Features are the one- to three-word runs of the templates.  A
logistic regression for every family, trained on varied copies of the templates, on pairs of them and on other
sentences, gives its probability, so that one passage can name several.  The certainty that a family needs is set on
held-out copies; a template of the family must then share enough of its word pairs with the passage.  Passages that
name a licence and reach neither are given as unknown.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from kelvinflow.llm import text as T
from kelvinflow.llm.licence_texts import OTHERS, TEMPLATES

UNKNOWN = "unknown"
RUNS = (1, 2, 3)
#: Words that a passage may have between two word pairs of templates, and the words of the longest passage classified.
GAP, LONGEST = 4, 120
NOTICE = "array<struct<start:int,end:int,family:string,probability:double,overlap:double>>"

_SPACES = np.ones(256, bool)
_SPACES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LICENCE_WORDS = ["license", "licence", "licensed", "licenced", "licenses", "licences", "spdx"]


class LicenceModel(NamedTuple):
    """Known word runs, their weight for every family (the last row is the base), and the certainty a family needs."""

    grams: T.GramTable
    weights: np.ndarray
    families: list[str]
    certainty: float
    templates: list[tuple[int, np.ndarray]]
    cues: np.ndarray


def _keys(words: T.Words, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words as non-negative integers, apart for every size."""
    return (T.mix(T.rolled(words.hashes, size) + np.uint64(size)) >> np.uint64(1)).view(np.int64)


def _within(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, index) for every sorted position ``at[index]`` in each range from ``low`` to ``high`` (exclusive)."""
    first = np.searchsorted(at, low)
    size = np.maximum(np.searchsorted(at, high) - first, 0)
    owner = np.repeat(np.arange(len(low)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def _held(found: list[np.ndarray], known: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different (passage, gram) pairs of the passages of words from ``low`` to ``high``."""
    pairs = []
    for size, ids in zip(RUNS, found):
        at = np.flatnonzero(ids < known)
        owner, index = _within(at, low, high - size + 1)
        pairs.append(owner * np.int64(known) + ids[at[index]])
    return np.divmod(np.unique(np.concatenate(pairs)), max(known, 1))


def _chances(owner: np.ndarray, gram: np.ndarray, passages: int, weights: np.ndarray) -> np.ndarray:
    """Probability of every family for each passage."""
    z = np.stack([np.bincount(owner, w[gram], passages) + w[-1] for w in weights.T], axis=1)
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _copies(paragraph: str, random: np.random.Generator, n: int) -> list[str]:
    """The paragraph with words left out and ordinary ones put in, ``n`` times; long ones partly cut short."""
    filler = [w for s in OTHERS for w in s.split()]
    out = []
    for _ in range(n):
        words = [w for w in paragraph.split() if random.random() > 0.08]
        if len(words) > 20 and random.random() < 0.3:
            words = words[:int(len(words) * random.uniform(0.6, 1))]
        for _ in range(random.integers(0, 5)):
            words.insert(random.integers(0, len(words) + 1), filler[random.integers(len(filler))])
        out.append(" ".join(words))
    return out


def train(copies: int = 24, steps: int = 300, seed: int = 5) -> LicenceModel:
    """Fit the classifier; a quarter of the copies is held out to set the certainty that a family needs."""
    random = np.random.default_rng(seed)
    families = sorted(TEMPLATES)
    notices = [(t, k) for k, f in enumerate(families) for t in TEMPLATES[f]]
    words = T.split_words(pa.array([t for t, _ in notices]), _SPACES)
    own = [[_keys(T.Words(words.hashes[a:b], *words[1:]), n) for n in RUNS]
           for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    grams = T.GramTable(np.unique(np.concatenate([k for keys in own for k in keys])))
    known = len(grams.keys)

    goals = np.vstack([np.eye(len(families)), np.zeros(len(families))])
    rows = [(c, goals[k]) for t, k in notices + [(t, -1) for t in OTHERS] for c in [t, *_copies(t, random, copies)]]
    for _ in range(len(notices) * copies // 6):
        (one, k), (other, m) = (notices[i] for i in random.integers(len(notices), size=2))
        if {families[k], families[m]} != {"cc-by", "cc-by-nc"}:
            rows.append((f"{one} {other}", np.maximum(goals[k], goals[m])))
    words = T.split_words(pa.array([r[0] for r in rows]), _SPACES)
    owner, gram = _held([grams.find(_keys(words, n)) for n in RUNS], known, words.bounds[:-1], words.bounds[1:])
    x, y = np.zeros((len(rows), known + 1), np.float32), np.array([r[1] for r in rows], np.float32)
    x[owner, gram], x[:, -1] = 1, 1
    held = random.random(len(rows)) < 0.25
    weights = np.zeros((known + 1, len(families)), np.float32)
    # passages differ much in length: each is given the same say in a step
    pull = x[~held].T / x[~held].sum(axis=1)
    for _ in range(steps):
        wrong = y[~held] - 1 / (1 + np.exp(-x[~held] @ weights))
        weights += 8 * (pull @ wrong) / np.sqrt((~held).sum()) - 1e-4 * weights
    chance = 1 / (1 + np.exp(-x[held] @ weights))
    false = chance[y[held] == 0]
    certainty = float(np.clip(np.quantile(false, 0.999), 0.5, 0.9))
    cues = T.split_words(pa.array(_LICENCE_WORDS), _SPACES).hashes
    return LicenceModel(grams, weights.astype(np.float64), families, certainty,
                        [(k, grams.find(np.unique(keys[1]))) for (_, k), keys in zip(notices, own)], cues)


def _passages(words: T.Words, lines: np.ndarray, pairs: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Word ranges that hold word pairs of templates or name a licence, each within one paragraph of one text.

    Returns (first, end) of the ranges with a few words around them, and (first, end) without.  ``lines`` has the number of line breaks before every byte; ``pairs`` and ``cues`` mark words.
    """
    n = len(words.hashes)
    blank = np.zeros(n + 1, bool)
    blank[1:n] = lines[words.starts[1:]] - lines[words.ends[:-1]] > 1
    blank[words.bounds] = True
    paragraph = np.cumsum(blank[:n])
    pairs = np.append(pairs[:n - 1] & (paragraph[1:] == paragraph[:-1]), [False] * min(n, 1))[:n]
    at = np.flatnonzero(pairs | cues)
    if not len(at):
        return np.zeros((4, 0), int)
    new = np.concatenate([[True], (np.diff(at) > GAP) | (np.diff(paragraph[at]) > 0)])
    low, last = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
    edges = np.flatnonzero(blank)
    start, end = edges[paragraph[low] - 1], edges[paragraph[low]]
    inner = low, last + 1 + pairs[last]
    low, high = np.maximum(low - GAP // 2, start), np.minimum(last + 2 + GAP // 2, end)
    # long passages are classified in overlapping parts
    step = LONGEST // 2
    parts = np.maximum(1, -(-(high - low - step) // step))
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    low, high = np.repeat(low, parts) + part * step, np.repeat(high, parts)
    high = np.minimum(high, low + LONGEST)
    return np.array([low, high, np.maximum(low, np.repeat(inner[0], parts)), np.minimum(high, np.repeat(inner[1], parts))])


def notices(texts: pa.Array, model: LicenceModel, overlap: float = 0.6) -> list[list[dict]]:
    """Licence notices of every text, as whole lines."""
    words = T.split_words(texts, _SPACES)
    data, offsets = T.text_bytes(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(words.hashes):
        return out
    breaks = np.flatnonzero(data == 10)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    known = len(model.grams.keys)
    found = [model.grams.find(_keys(words, n)) for n in RUNS]
    cues = np.isin(words.hashes, model.cues)
    low, high, inner, inner_end = _passages(words, lines, np.append(found[1] < known, False), cues)
    owner, gram = _held(found, known, low, high)
    chance = _chances(owner, gram, len(low), model.weights)
    named = np.concatenate([[0], np.cumsum(cues)])
    wanted = np.flatnonzero((chance >= model.certainty).any(axis=1) | (named[high] > named[low]))
    first, last = np.searchsorted(owner, wanted), np.searchsorted(owner, wanted, "right")
    for p, a, b in zip(wanted, first, last):
        row = int(np.searchsorted(words.bounds, low[p], "right")) - 1
        begin, end = words.starts[inner[p]], words.ends[inner_end[p] - 1]
        before, after = np.searchsorted(breaks, begin), np.searchsorted(breaks, end)
        begin = max(offsets[row], breaks[before - 1] + 1 if before else 0)
        end = min(offsets[row + 1], breaks[after] if after < len(breaks) else len(data))
        place = {"start": int(points[begin] - points[offsets[row]]), "end": int(points[end] - points[offsets[row]])}
        shared: dict[int, float] = {}
        for k, pairs in model.templates:
            if chance[p, k] >= model.certainty:
                shared[k] = max(shared.get(k, 0), float(np.isin(pairs, gram[a:b]).mean()))
        sure = [{**place, "family": model.families[k], "probability": float(chance[p, k]), "overlap": part}
                for k, part in sorted(shared.items()) if part >= overlap]
        if not sure and named[high[p]] > named[low[p]]:
            sure = [{**place, "family": UNKNOWN, "probability": float(1 - chance[p].max()), "overlap": 0.0}]
        out[row] += [n for n in sure if not any(n["start"] == o["start"] and n["end"] == o["end"]
                                                and n["family"] == o["family"] for o in out[row][-len(model.families):])]
    return out


def with_licences(docs: DataFrame, model: LicenceModel, text: str = "text", column: str = "licences") -> DataFrame:
    """``docs`` with the licence notices of each text: its lines in code points (end exclusive), family and figures.

    Passages that name a licence without matching a family are given as unknown.  Null and empty texts have none; long
    texts are read whole.  A column already called ``column`` is replaced; others stay as they are.
    """
    docs = docs.drop(column)
    out = StructType([*docs.schema, StructField(column, StructType.fromDDL(f"x {NOTICE}")["x"].dataType)])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("family", pa.string()),
                               ("probability", pa.float64()), ("overlap", pa.float64())]))

    def run(batches):
        for batch in batches:
            for part in T.slices(batch, text):
                made = pa.array(notices(part.column(text), shared.value), kind)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, column])

    return docs.mapInArrow(run, out)
