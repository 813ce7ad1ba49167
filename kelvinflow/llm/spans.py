"""Positions of pattern matches in whole texts, as native array expressions of code-point spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(SPAN)


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """Every value of an integer array combined with all before it: running sums, or running maxima.

    ``combine`` is associative and leaves values of 0 or more as they are when joined with 0.  Arrays are taken in
    blocks, so that an array of many thousands of values is not copied once for every value.
    """
    def scan(array: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(array, start, lambda acc, x: F.struct(
            combine(acc["at"], x).alias("at"), F.concat(acc["out"], F.array(combine(acc["at"], x))).alias("out")),
            lambda acc: acc["out"])

    def blocks(array: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(array) - 1) / block).cast("int")),
                           lambda i: scan(F.slice(array, i * block + 1, block)))

    def joined_up(parts: Column) -> Column:
        before = scan(F.transform(parts, lambda p: F.element_at(p, -1)))
        return F.flatten(_with(before, lambda ends: F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            _with(F.get(ends, i - 1), lambda end: F.transform(p, lambda x: combine(end, x)))))))

    return _with(values, lambda array: F.when(F.size(array) <= block, scan(array)).otherwise(
        _with(blocks(array), joined_up)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value): code points, end exclusive; value is ``group``.

    The texts between the matches and the matches themselves give every position by adding up lengths.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.char_length(g) + F.char_length(m))
    placed = F.zip_with(running(sizes, lambda a, b: a + b), found, lambda end, m: F.struct(
        (end - F.char_length(m)).alias("start"), end.alias("end")))
    return F.zip_with(placed, value, lambda p, v: F.struct(p["start"], p["end"], v.alias("value")))


def as_spans(found: Column, kind: str, rank: int) -> Column:
    """Matches as spans of ``kind``; ``rank`` orders kinds that begin at the same place."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def counted(spans: str, kind: str) -> Column:
    """Number of spans of ``kind`` in the array column ``spans``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are replaced once."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                                           F.lit("["), s["kind"], F.lit("]")).alias("out"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
