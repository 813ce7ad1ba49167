"""Sampled SentencePiece segmentations of whole texts, the same on every run, and their lossless decoding.

Each word, with the spaces before it, is a lattice of the pieces that spell it.  Forward filtering sums the weight of
all segmentations up to every byte; backward sampling then draws one segmentation in proportion to its weight.  The
draws depend on the row's key, the word's place in the text and the step alone, so neither batches nor retries change
them.  Equal words of a slice of texts share one lattice, and all lattices are filtered and sampled together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kelvinflow.llm import text as T

LONGEST_WORD = 1024  # a longer word is cut into lattices of this many bytes
_BYTE_WEIGHT = 1e-7  # far below any text piece: bytes spell only what no piece can


class Pieces(NamedTuple):
    """Text pieces by the hash of their bytes with ids and weights; ids of single bytes; the spelling of every id."""

    table: T.GramTable
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    spelling: np.ndarray
    begins: np.ndarray


def read_pieces(model_file: str, sharpness: float = 1.0) -> Pieces:
    """Pieces of a SentencePiece model with byte fallback.

    Merge-based models score a piece by its rank, so its weight is one over its rank, to the power ``sharpness``.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    texts, spelling, byte_ids = {}, [b""] * model.vocab_size(), np.zeros(256, np.int32)
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelling[i] = bytes([int(piece[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = spelling[i] = piece.replace("▁", " ").encode()
    ranked = np.array(sorted(texts, key=lambda i: -model.get_score(i)), np.int32)
    ends = np.cumsum([0] + [len(texts[i]) for i in ranked])
    data = np.frombuffer(b"".join(texts[i] for i in ranked), np.uint8)
    keys = _keys(T.byte_sums(data), ends[:-1], ends[1:])
    return Pieces(T.GramTable(keys), ranked, (1 / (np.arange(len(ranked)) + 2.0)) ** sharpness,
                  int(np.diff(ends).max()), byte_ids, np.frombuffer(b"".join(spelling), np.uint8),
                  np.cumsum([0] + [len(x) for x in spelling]))


def _keys(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (T.span_hashes(sums, begin, end) >> np.uint64(1)).view(np.int64)


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Begins of words: a run of spaces opens a word, and a line break is a word of its own."""
    begin = np.zeros(len(data) + 1, bool)
    begin[1:-1] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    begin[offsets] = True
    begin[-1] = False
    at = np.flatnonzero(begin)
    size = np.diff(np.append(at, len(data)))
    if len(at) and size.max() > LONGEST_WORD:
        cuts = [np.arange(a + LONGEST_WORD, a + n, LONGEST_WORD) for a, n in zip(at, size) if n > LONGEST_WORD]
        at = np.sort(np.concatenate([at, *cuts]))
    return at


def _lattices(data: np.ndarray, sums: np.ndarray, start: np.ndarray, length: np.ndarray, pieces: Pieces):
    """Lattices of words sorted by falling length: (base, share, ids).

    Column base[k] + i stands for the first k bytes of word i; row n - 1 holds, over all pieces of up to n bytes that
    end there, their share in the weight of all segmentations, and the id of the piece of n bytes.
    """
    alive = np.searchsorted(-length, -np.arange(int(length[0]) + 1), "right")
    base = np.concatenate([[0], np.cumsum(alive)])
    end = np.concatenate([start[:k] + step for step, k in enumerate(alive)])
    weights, known = np.append(pieces.weights, 0.0).astype(np.float32), np.append(pieces.ids, 0)
    share = np.zeros((pieces.longest, base[-1]), np.float32)
    ids = np.zeros((pieces.longest, base[-1]), np.int32)
    for n in range(1, min(pieces.longest, len(alive) - 1) + 1):
        stop = end[base[n]:]
        found = pieces.table.find(_keys(sums, stop - n, stop))
        share[n - 1, base[n]:], ids[n - 1, base[n]:] = weights[found], known[found]
    odd = base[1] + np.flatnonzero(share[0, base[1]:] == 0)
    share[0, odd], ids[0, odd] = _BYTE_WEIGHT, pieces.byte_ids[data[end[odd] - 1]]

    total = [np.ones(alive[0])]  # of the last few steps
    for step in range(1, len(alive)):
        k, at = alive[step], base[step]
        mass, reach = np.zeros(k), min(step, pieces.longest)
        sums_so_far = []
        for n in range(1, reach + 1):
            mass = mass + share[n - 1, at:at + k] * total[-n][:k]
            sums_so_far.append(mass)
        for n in range(reach):
            share[n, at:at + k] = sums_so_far[n] / mass
        share[reach - 1:, at:at + k] = 1
        total = [*total[1 - pieces.longest:], mass]
        if step % 8 == 0:  # only their ratios matter
            total = [t[:k] / mass for t in total]
    return base, share, ids


def sample_pieces(column: pa.Array, seeds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of one sampled segmentation of every text, and the bounds of the texts in them."""
    data, offsets = T.text_bytes(column)
    begin = _words(data, offsets)
    if not len(begin):
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    size = np.diff(np.append(begin, len(data)))
    sums = T.byte_sums(data)
    _, first, word = np.unique(_keys(sums, begin, begin + size), return_index=True, return_inverse=True)
    order = np.argsort(-size[first], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    word = rank[word]
    base, share, ids = _lattices(data, sums, begin[first][order], size[first][order], pieces)

    bounds = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    draw = T.mix(seeds[text].view(np.uint64) + (np.arange(len(begin)) - bounds[text]).astype(np.uint64)
                 * np.uint64(0x9E3779B97F4A7C15))
    left, place, taken = np.arange(len(begin)), size.copy(), []
    count = np.zeros(len(begin), np.int64)
    while len(left):
        draw = T.mix(draw + np.uint64(1))
        chance = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        at = base[place] + word[left]
        pick, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
        for n in range(pieces.longest):
            open_ = open_[share[n, at[open_]] <= chance[open_]]
            if not len(open_):
                break
            pick[open_] += 1
        taken.append((left, ids[pick, at]))
        count[left] += 1
        place = place - pick - 1
        more = place > 0
        left, place, draw = left[more], place[more], draw[more]
    last = np.cumsum(count)
    out = np.zeros(int(last[-1]), np.int32)
    for step, (left, picked) in enumerate(taken):
        out[last[left] - 1 - step] = picked
    return out, np.concatenate([[0], last])[bounds]


def spell(ids: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that the ids spell, and the bounds of the ids in them."""
    size = (pieces.begins[1:] - pieces.begins[:-1])[ids]
    bounds = np.concatenate([[0], np.cumsum(size)])
    return pieces.spelling[np.arange(bounds[-1]) + np.repeat(pieces.begins[ids] - bounds[:-1], size)], bounds


def with_pieces(docs: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text", column: str = "piece_ids",
                seed: int = 0) -> DataFrame:
    """``docs`` with the ids of one sampled segmentation of each text, seeded by ``seed`` and the row's key.

    A null text has null ids and an empty one has none.  Rows with equal key and text, null keys included, get equal
    ids.  A column already called ``column`` is replaced; others stay as they are.
    """
    docs = docs.drop(column)
    names = docs.columns
    seeded = docs.withColumn("_seed", F.xxhash64(F.col(key), F.lit(seed)))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in batches:
            for part in T.slices(batch, text):
                ids, bounds = sample_pieces(part.column(text), part.column("_seed").to_numpy(), shared.value)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids),
                                                 mask=part.column(text).is_null())
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, lists], names=[*names, column])

    return seeded.mapInArrow(run, StructType([*docs.schema, StructField(column, ArrayType(IntegerType()))]))


def with_text(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each list of ids spells; null for null."""
    encoded = encoded.drop(column)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = part.column(ids)
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
                data, bounds = spell(lists.flatten().to_numpy(), shared.value)
                texts = pa.Array.from_buffers(pa.large_string(), len(part), [
                    pc.is_valid(lists).buffers()[1], pa.py_buffer(bounds[ends]), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())],
                                                 names=[*part.schema.names, column])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(column, StringType())]))
