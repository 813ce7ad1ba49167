"""Code lengths of whole texts under a context tree weighted over all depths, learned from a corpus.

Each byte is eight binary decisions.  For every decision and every context of up to ``DEPTH`` bytes before it, the
training counts give a Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all depths, each
depth's share following from how well it codes the training texts.  The frozen mixture then codes every text.

The tree holds every context of the corpus, so it grows with it.  Contexts of up to ``CROWN`` bytes, of which there are
only so many, are weighed in one place; everything below one of them is weighed in a task of its own.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm import text as T
from kelvinflow.llm.groups import by_group, written

DEPTH = 5
CROWN = 2


class Crown(NamedTuple):
    """Decisions after contexts of 0 to ``CROWN`` bytes, and the chance of a 1 at each where no longer context is known.

    At the last depth, the chance is ``above`` + ``left`` * (what the longer contexts say).
    """

    nodes: list[np.ndarray]
    chance: list[np.ndarray]
    above: np.ndarray
    left: np.ndarray


def _own_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Grams of every text, and the bounds of the texts in them."""
    grams, first, size = T.byte_stream(column, DEPTH)
    own = [grams[a:a + n] for a, n in zip(first, size)]
    return np.concatenate([grams[:0], *own]), np.concatenate([[0], np.cumsum(size)])


def _gram_counts(batches):
    for batch in batches:
        for part in T.slices(batch):
            own, bounds = _own_grams(part.column("text"))
            # the lowest bit marks grams to learn from, so that one sort counts both
            own <<= 1
            own |= np.repeat(part.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
            marked, uses = np.unique(own, return_counts=True)
            keys = marked >> 1
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first]), pa.array(np.add.reduceat(uses * (marked & 1), first)),
                 pa.array(np.add.reduceat(uses, first))], names=["gram", "n", "uses"])


def _word_counts(batches):
    for batch in batches:
        for part in T.slices(batch):
            keys, count = np.unique(T.split_words(part.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["word", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 5
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def _log_estimate(n: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any order of n[:, 0] zeros and n[:, 1] ones."""
    return _log_gamma(n[:, 0] + 0.5) + _log_gamma(n[:, 1] + 0.5) - _log_gamma(n.sum(axis=1) + 1) - np.log(np.pi)


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions (context, bits of the byte so far behind a 1) of every gram, and the bits decided."""
    byte, k = (grams & 255)[:, None], np.arange(8)
    return ((grams[:, None] & ~np.int64(255)) | (1 << k) | (byte >> (8 - k))).ravel(), ((byte >> (7 - k)) & 1).ravel()


def _within(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after no more than ``depth`` bytes of context."""
    return keys & ((1 << (8 * (depth + 1))) - 1)


def _levels(keys: np.ndarray, counts: np.ndarray, depths: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct decisions at each depth, and the zeros and ones seen there."""
    nodes, sums = [], []
    for depth in depths:
        own, back = np.unique(_within(keys, depth), return_inverse=True)
        nodes.append(own)
        sums.append(np.stack([np.bincount(back, counts[:, b], len(own)) for b in (0, 1)], axis=1))
    return nodes, sums


def _weigh(nodes, counts, depths: range, coded: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Share of each context's own estimate against its longer contexts, and the log probability of what was seen.

    ``coded`` is that log probability at the last depth; the one returned is at the first.
    """
    shares = [np.ones(len(nodes[-1]))]
    for d in range(len(nodes) - 2, -1, -1):
        parent = np.searchsorted(nodes[d], _within(nodes[d + 1], depths[d]))
        longer, alone = np.bincount(parent, coded, len(nodes[d])), _log_estimate(counts[d])
        shares.insert(0, 1 / (1 + np.exp(np.clip(longer - alone, -700, 700))))
        coded = np.logaddexp(alone, longer) - np.log(2)
    return shares, coded


def _mix(nodes, counts, shares, depths: range, above: np.ndarray, left: np.ndarray):
    """Chance of a 1 at every decision that has no longer context; and ``above`` and ``left`` at the last depth."""
    chance = []
    for d, n in enumerate(counts):
        if d:
            parent = np.searchsorted(nodes[d - 1], _within(nodes[d], depths[d - 1]))
            own = left * shares[d - 1]
            above, left = (above + own * estimate)[parent], (left - own)[parent]
        estimate = (n[:, 1] + 0.5) / (n.sum(axis=1) + 1)
        chance.append(above + left * estimate)
    return chance, above, left


def _branch(columns) -> tuple:
    """Everything below one context of ``CROWN`` bytes: decisions, counts, shares, and what they code at the top."""
    seen, depths = columns["n"] > 0, range(CROWN, DEPTH + 1)
    keys, bits = _decisions(columns["gram"][seen])
    n = np.repeat(columns["n"][seen], 8)
    nodes, counts = _levels(keys, np.stack([n * (bits == 0), n * (bits == 1)], axis=1), depths)
    return nodes, counts, *_weigh(nodes, counts, depths, _log_estimate(counts[-1]))


def _branch_totals(columns):
    nodes, counts, _, coded = _branch(columns)
    return {"node": nodes[0], "zeros": counts[0][:, 0], "ones": counts[0][:, 1], "coded": coded}


def _crown(node: np.ndarray, counts: np.ndarray, coded: np.ndarray) -> Crown:
    depths = range(CROWN + 1)
    order = np.argsort(node)
    nodes, sums = _levels(node, counts, depths)
    shares, _ = _weigh(nodes, sums, depths, coded[order])
    return Crown(nodes, *_mix(nodes, sums, shares, depths, np.zeros(len(nodes[0])), np.ones(len(nodes[0]))))


def _gram_scores(columns, shared):
    """Log10 probability of the last byte of every gram; a new one's decisions are judged at the longest known context."""
    crown, grams = shared.value, columns["gram"]
    nodes, counts, shares, _ = _branch(columns)
    at = np.searchsorted(crown.nodes[-1], nodes[0])
    chance, _, _ = _mix(nodes, counts, shares, range(CROWN, DEPTH + 1), crown.above[at], crown.left[at])
    keys, bits = _decisions(grams)
    p = np.full(len(keys), 0.5)
    for depth, (known, value) in enumerate(zip(crown.nodes[:-1] + nodes, crown.chance[:-1] + chance)):
        if len(known):
            own = _within(keys, depth)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            p = np.where(known[at] == own, value[at], p)
    return {"gram": grams, "uses": columns["uses"],
            "value": np.log10(np.where(bits == 1, p, 1 - p)).reshape(-1, 8).sum(axis=1)}


def gram_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability (gram, uses, value) of the last byte of every gram after the bytes before it.

    ``counts`` has each gram once, with ``n``, how often it occurs in the training texts (0 for new ones), and
    ``uses``, which is handed on.
    """
    rooted = counts.withColumn("root", F.shiftright("gram", 8).bitwiseAND((1 << (8 * CROWN)) - 1))
    tops = by_group(rooted.where("n > 0"), ["root"], _branch_totals,
                    "node long, zeros double, ones double, coded double").toArrow()
    node, zeros, ones, coded = (tops[c].to_numpy() for c in ("node", "zeros", "ones", "coded"))
    shared = counts.sparkSession.sparkContext.broadcast(_crown(node, np.stack([zeros, ones], axis=1), coded))
    return by_group(rooted, ["root"], partial(_gram_scores, shared=shared), "gram long, uses long, value double")


def _most_used(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the ``most`` most used grams, fewer where uses tie."""
    ties = table.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    fits = int((np.cumsum(ties["count"].to_numpy()) <= most).sum())
    least = int(ties["uses"][fits - 1].as_py()) if fits else np.iinfo(np.int64).max
    rows = table.where(F.col("uses") >= least).select("gram", "value").toArrow()
    return rows["gram"].to_numpy(), rows["value"].to_numpy()


def _lists(missing: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The missing keys of every text."""
    ends = np.concatenate([[0], np.cumsum(missing)])[bounds]
    return pa.LargeListArray.from_arrays(ends, keys[missing]).cast(pa.list_(pa.int64()))


def score(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", most_words: int = 1 << 20,
          most_grams: int = 1 << 20) -> DataFrame:
    """Log10 probabilities of every text: the context tree's, and a smoothed word-count model's to compare with.

    Learns from the rows where ``learn_from`` holds.  Returns ``key``, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score, score, n_bytes and bits_per_byte.  Null texts count as empty ones,
    which still have their end.  Rows with null or repeated keys are scored each.  The most frequent words and grams
    travel to all tasks, ``most_words`` and ``most_grams`` at most; all others are looked up by a join, so these two
    settings change the speed and not the result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counts = written(rows.select("text", "learn").mapInArrow(_gram_counts, "gram long, n long, uses long")
                     .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "grams")
    grams = written(gram_scores(counts), "gram-scores")
    train = rows.where("learn").select("text")
    words = written(train.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "words")
    ends = train.count()
    size = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    total, kinds = (size[0] or 0) + ends, size[1] + bool(ends)
    common = words.where(F.col("n") >= max(total / most_words, 2)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (*_most_used(grams, most_grams), common["word"].to_numpy(), np.log10(common["n"].to_numpy() + 0.5)))
    mask = np.int64((1 << 63) - 1)

    def run(batches):
        gram, gram_value, word, word_value = shared.value
        gram_table, word_table = T.GramTable(gram), T.GramTable(word & mask)
        gram_value, word_value = np.append(gram_value, 0.0), np.append(word_value, 0.0)
        for batch in batches:
            for part in T.slices(batch):
                found = T.split_words(part.column("text"))
                hashes = found.hashes.view(np.int64)
                word_at = word_table.find(hashes & mask)
                own, bounds = _own_grams(part.column("text"))
                gram_at = gram_table.find(own)
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array(np.diff(found.bounds) + 1), pa.array(np.diff(bounds)),
                    pa.array(np.diff(np.concatenate([[0.0], np.cumsum(word_value[word_at])])[found.bounds])),
                    pa.array(np.diff(np.concatenate([[0.0], np.cumsum(gram_value[gram_at])])[bounds])),
                    _lists(word_at == len(word), hashes, found.bounds), _lists(gram_at == len(gram), own, bounds)],
                    names=["key", "n_tokens", "n_bytes", "common", "coded", "rare_words", "rare_grams"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = written(rows.select("key", "text").mapInArrow(
        run, f"key {kind}, n_tokens long, n_bytes long, common double, coded double, rare_words array<long>, "
             "rare_grams array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")

    def rare(column: str, name: str) -> DataFrame:
        return scored.select("row", F.explode(column).alias(name)).groupBy("row", name).agg(F.count("*").alias("k"))

    rare_words = rare("rare_words", "word").join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("others"),
        F.sum(F.when(F.col("n").isNull(), F.col("k")).otherwise(0)).alias("new"))
    rare_grams = rare("rare_grams", "gram").join(grams, "gram").groupBy("row").agg(
        F.sum(F.col("k") * F.col("value")).alias("rest"))
    end = F.log10(F.lit(ends + 0.5))
    norm = F.log10(F.lit(total + 0.5 * (kinds + 1)))
    whole = scored.join(rare_words, "row", "left").join(rare_grams, "row", "left").withColumn(
        "score", F.col("coded") + F.coalesce("rest", F.lit(0.0)))
    return whole.select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_tokens") - F.coalesce("new", F.lit(0)) - int(not ends)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("others", F.lit(0.0)) + end - F.col("n_tokens") * norm).alias("base_score"),
        "score", "n_bytes", (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"))
