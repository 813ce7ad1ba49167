"""Phrases of two to five words that stand together more often than their parts suggest.

Every phrase prefix keys a stripe, an associative counter of the words that follow it.  Tasks build stripes over whole
texts; Spark merges them element by element, so a frequent prefix is spread over as many tasks as it has next words.
The merged stripes give the extensions of each prefix, the totals of its parts and the greatest count of any longer
phrase around it.  A phrase cannot be more frequent than its parts, so rare pairs and triples start no stripes;
a bit table of fixed size tells tasks which ones to leave out, and never leaves out a frequent one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.llm import text as T
from kelvinflow.llm.groups import written

MOST_WORDS = 5
#: Bits of the table of frequent pairs and triples; 16 MB at any size of the corpus.
TABLE_BITS = 27
BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
GAPS = BREAKS.copy()
GAPS[[32, 9]] = True
NO_LANGUAGE = "und"

_U = np.uint64


class Stream:
    """Words of a slice of texts in order: hashes by language and word, with the piece that each stands in."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, offsets = T.text_bytes(texts)
        self.data = T.LOWER[data]
        gap = GAPS[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.concatenate([[True], gap[:-1]])[:len(gap)], np.concatenate([gap[1:], [True]])[:len(gap)]
        self.starts = np.flatnonzero(~gap & (edge[:-1] | before))
        self.ends = np.flatnonzero(~gap & (edge[1:] | after)) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(BREAKS[data])[self.starts] + self.text
        names, at = T.text_bytes(langs)
        seed = T.span_hashes(T.byte_sums(names), at[:-1], at[1:])
        # not a plain sum: "en" in a text of "fr" must differ from "fr" in a text of "en"
        self.words = joined(seed[self.text], T.span_hashes(T.byte_sums(self.data), self.starts, self.ends))

    def spelt(self, which: np.ndarray) -> pa.Array:
        """The given words as text."""
        size = self.ends[which] - self.starts[which]
        bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        flat = self.data[np.repeat(self.starts[which] - bounds[:-1], size) + np.arange(bounds[-1])]
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(bounds.tobytes()), pa.py_buffer(flat.tobytes()))


def joined(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hash of a prefix and the word after it."""
    return T.mix(prefix * _U(0x9E3779B97F4A7C15) + following)


def _streams(batches):
    for batch in batches:
        for part in T.slices(batch):
            yield part, Stream(part.column("text"), part.column("lang"))


def _count_words(batches):
    """(lang, word, n) for the different words of a slice; a null word has the number of all words."""
    for part, s in _streams(batches):
        langs = part.column("lang").dictionary_encode()
        code = langs.indices.to_numpy()
        total = np.bincount(code[s.text], minlength=len(langs.dictionary))
        _, first, n = np.unique(s.words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([langs.dictionary, part.column("lang").take(pa.array(s.text[first]))]),
             pa.concat_arrays([pa.nulls(len(total), pa.string()), s.spelt(first)]),
             pa.array(np.concatenate([total, n]).astype(np.int64))], names=["lang", "word", "n"])


def _hash_words(batches):
    """Add the hash that a word has within texts."""
    for batch in batches:
        s = Stream(batch.column("word"), batch.column("lang"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(s.words.view(np.int64))], names=[*batch.schema.names, "gram"])


def _bit(grams: np.ndarray) -> np.ndarray:
    return (grams & _U((1 << TABLE_BITS) - 1)).astype(np.int64)


def _known(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = _bit(grams)
    return (table[bit >> 6] >> (bit & 63).astype(_U)) & _U(1) > 0


def _bit_table(grams: DataFrame) -> np.ndarray:
    """Bits set for all ``gram`` values: at most 2^TABLE_BITS bits, however many there are."""
    bit = F.col("gram").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    found = (grams.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(gram & 63 as int))").alias("bits"))
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(_U)


def _columns(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=names.split())


def _short(s: Stream) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and triples of a stream by the word they begin with, and whether each stands in one piece."""
    pairs = joined(s.words[:-1], s.words[1:])
    near = s.piece[:-1] == s.piece[1:]
    return pairs, joined(pairs[:-1], s.words[2:]), near, near[:-1] & near[1:]


def _count_short(batches):
    """(gram, n) for the pairs and triples of a slice."""
    for _, s in _streams(batches):
        pairs, triples, near, nearer = _short(s)
        yield _columns("gram n", *np.unique(np.concatenate([pairs[near], triples[nearer]]), return_counts=True))


def _stripes(batches, short: np.ndarray):
    """Stripes of every slice as flat rows (size, prefix, following, gram, n), size being the words of the phrase.

    Only pairs and triples in the bit table ``short`` are in, and longer phrases made of such triples alone.
    """
    for _, s in _streams(batches):
        pairs, triples, near, nearer = _short(s)
        pairs, triples = near & _known(short, pairs), nearer & _known(short, triples)
        at, prefix = np.arange(len(pairs)), s.words[:-1]
        for size in range(2, MOST_WORDS + 1):
            # ``at`` is where each phrase begins, ``prefix`` its hash without the last word
            known, last = (pairs, at) if size == 2 else (triples, at + size - 3)
            fits = last < len(known)
            fits[fits] = known[last[fits]]
            at, prefix = at[fits], prefix[fits]
            following = s.words[at + size - 1]
            grams = joined(prefix, following)
            found, first, n = np.unique(grams, return_index=True, return_counts=True)
            yield _columns("size prefix following gram n", np.full(len(n), size), prefix[first], following[first], found, n)
            prefix = grams


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words found ``least`` times or more, and the number of words of each language.

    Returns (lang, words, n) and (lang, total).
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"))
    counted = written(texts.mapInArrow(_count_words, "lang string, word string, n long")
                      .groupBy("lang", "word").agg(F.sum("n").alias("n"))
                      .where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    words = written(counted.where("word is not null").mapInArrow(
        _hash_words, "lang string, word string, n long, gram long"), "words")
    # pairs and triples are only counted at first, as their stripes would hold very many rare ones
    frequent = F.col("n") >= least
    short = texts.mapInArrow(_count_short, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    often = docs.sparkSession.sparkContext.broadcast(_bit_table(short.where(frequent)))
    stripes = written(texts.mapInArrow(lambda b: _stripes(b, often.value),
                                       "size long, prefix long, following long, gram long, n long")
                      .groupBy("size", "prefix", "following", "gram").agg(F.sum("n").alias("n")).where(frequent), "stripes")

    # each stripe's phrase is its prefix's phrase and one more word
    levels = [words.select("lang", F.array("word").alias("words"), "n", "gram")]
    last = words.select(F.col("gram").alias("following"), "word")
    for size in range(2, MOST_WORDS + 1):
        before = levels[-1].select("lang", "words", F.col("gram").alias("prefix"))
        levels.append(written(stripes.where(F.col("size") == size).join(last, "following").join(before, "prefix").select(
            "lang", F.concat("words", F.array("word")).alias("words"), "n", "gram"), "phrases"))
    return reduce(DataFrame.unionByName, levels).drop("gram"), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z.  Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs;
    phrases do not cross pieces.  Of a phrase found ``a`` >= ``least`` times, cut into parts found l and r times, the
    score is floor(1000 * a * n / (l * r)), n being all words of the language; the cut with the lowest score counts,
    the first of equal ones.  A phrase that a longer one always surrounds is left out.  The best come first by score,
    then by a, then by phrase in byte order.

    Null and empty texts have no words; a null language is ``und``; repeated rows count each time; texts may be of any
    length, and other columns are ignored.  Words are told apart by 64-bit hashes.
    """
    phrases, totals = frequent_phrases(docs, text, lang, least)
    spelt = written(phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), "n"), "spelt")
    size = F.size("words")
    several = spelt.where(size > 1)

    inner = F.array(F.array_join(F.slice("words", F.lit(1), size - 1), " "), F.array_join(F.slice("words", F.lit(2), size - 1), " "))
    around = (spelt.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    free = (several.join(around, ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) < F.col("n"))
            .join(totals, "lang"))

    part = spelt.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), "words",
                       F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")).withColumn(
        "right", F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ")).drop("words")
    cuts = (cuts.join(part.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole["a"] * whole["n"], whole["l"] * whole["r"])
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
