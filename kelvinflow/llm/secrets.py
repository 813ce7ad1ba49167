"""Secrets in whole texts: a trigram inverted index narrows each rule to candidate texts, which are then verified.

For every rule, a Boolean query over trigrams is derived from its regular expression: any text with a match satisfies
it.  The index holds postings (trigram, key) of the trigrams that the queries name; intersecting them gives each rule
its candidates.  Rules without a mandatory trigram scan every text.  All of it is DataFrame code.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm.groups import unused_name
from kelvinflow.llm.spans import as_spans, counted, joined, masked, matches, no_spans


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments of passwords and tokens, cloud access keys, long hexadecimal values.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats of well-known token issuers.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, each wanted whole; an empty set: no condition


def trigram_query(pattern: str, most: int = 64) -> Query:
    """Sets of lower-case trigrams of which every match of ``pattern`` holds at least one whole set.

    Follows the literal texts that a match must contain; optional parts and character classes end a literal.
    """
    def literals(parts) -> list[tuple[str, ...]]:
        ways = [("",)]  # each way: the literal runs of one alternative, the last still open
        for op, arg in parts:
            if op is ops.LITERAL:
                ways = [(*w[:-1], w[-1] + chr(arg).lower()) for w in ways]
            elif op is ops.SUBPATTERN or op is ops.BRANCH:
                inner = [x for branch in (arg[1] if op is ops.BRANCH else [arg[3]]) for x in literals(branch)]
                ways = [(*w[:-1], w[-1] + x[0], *x[1:]) for w in ways for x in inner]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[:2] == (0, 1):
                ways = [x for w in ways for x in [w, *((*w[:-1], w[-1] + i[0], *i[1:]) for i in literals(arg[2]))]]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
                ways = [(*w[:-1], w[-1] + i[0], *i[1:], "") for w in ways for i in literals(arg[2])]
            else:
                ways = [(*w, "") for w in ways]
            if len(ways) > most:
                ways = [("",)]
        return ways

    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in literals(regex.parse(pattern))}
    return frozenset() if frozenset() in sets else frozenset(s for s in sets if not any(o < s for o in sets))


def trigram_index(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, key) of the given lower-case trigrams."""
    low = docs.select(F.col(key).alias("key"), F.lower(text).alias("low"))
    return low.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Keys with the rules whose query their postings satisfy, as (key, rules)."""
    def holds(query: Query) -> Column:
        return reduce(Column.__or__, [reduce(Column.__and__, [F.col(t) for t in sorted(s)]) for s in query])

    named = {t: f"t{i}" for i, t in enumerate(sorted({t for q in queries.values() for s in q for t in s}))}
    found = postings.groupBy("key").agg(*[F.max(F.col("trigram") == t).alias(n) for t, n in named.items()])
    rules = F.array_compact(F.array(*[
        F.when(holds(frozenset(frozenset(named[t] for t in s) for s in q)), F.lit(kind))
        for kind, q in queries.items()]))
    return found.select("key", rules.alias("rules")).where(F.size("rules") > 0)


def with_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets found in each text: spans (start, rank, end, kind), by start and rule.

    Each rule's matches are leftmost and non-overlapping; one whose group is too short is dropped without a retry.
    A null or empty text has none.  Null and repeated keys are allowed: candidates are a superset, found by key, and
    every text is verified itself.  A column already called ``column`` is replaced; others stay as they are.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    names = sorted({t for q in queries.values() for s in q for t in s})
    own, hits = unused_name(docs, "_key"), unused_name(docs, "_rules")
    wanted = candidates(trigram_index(docs, key, text, names), queries).select(
        F.col("key").alias(own), F.col("rules").alias(hits))
    joint = docs.drop(column).join(wanted, docs[key].eqNullSafe(wanted[own]), "left")

    whole = F.coalesce(F.col(text), F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        kept = long_enough(matches(whole, rule.pattern, rule.group), rule.least)
        there = F.rlike(whole, F.lit(rule.pattern))
        if rule.kind in queries:
            there = F.coalesce(F.array_contains(hits, rule.kind), F.lit(False)) & there
        found.append(F.when(there, as_spans(kept, rule.kind, rank)).otherwise(no_spans()))
    return joint.withColumn(column, F.array_sort(F.concat(*found))).drop(own, hits)


def long_enough(found: Column, least: int) -> Column:
    """Matches whose value has ``least`` characters or more."""
    return F.filter(found, lambda m: F.char_length(m["value"]) >= least)


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds for each text, a digest of their spans, and all spans as text."""
    found = with_secrets(docs.select("doc_id", "text"), column="secrets")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[counted("secrets", r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def without_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; null texts stay null."""
    name = unused_name(docs, "_secrets")
    return with_secrets(docs, key, text, column=name).withColumn(text, masked(F.col(text), F.col(name))).drop(name)
