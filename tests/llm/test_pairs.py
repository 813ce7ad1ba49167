"""Near-duplicate joins, repeated passages and benchmark search against brute-force versions on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kelvinflow.llm import decontamination, embedding_dedup, groups, jaccard_join, passage_dedup, text
from kelvinflow.sources import filesystem


def prose(random, n):
    return " ".join("".join(random.choice(list("abcdefgh"), 4)) for _ in range(n))


def edited(random, value, n):
    words = value.split()
    for at in random.choice(len(words), n, replace=False):
        words[at] = "changed"
    return " ".join(words)


def shingle_set(value):
    words = (value or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def corpus():
    random = np.random.default_rng(1)
    base = [prose(random, 200) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, edited(random, base[0], 1 + i % 4)) for i in range(40)]
    rows += [(200 + i, base[1].upper()) for i in range(30)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "two words"), (304, "Two  WORDS"), (5, base[5]), (None, base[6])]
    return rows


def test_words_are_split_at_ascii_white_space_and_hashed_by_content():
    words = text.split_words(pa.array(["Ab c d", None, "x", "c D\tab"]))
    assert list(np.diff(words.bounds)) == [2, 0, 1, 2]
    assert words.hashes[0] == words.hashes[4] and words.hashes[1] == words.hashes[3] != words.hashes[2]


def test_jaccard_join_finds_every_link(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus], "doc_id long, text string, class_id string")
    got = sorted((r["doc_id"] is None, r["doc_id"], r["n_links"]) for r in jaccard_join.jaccard_join(docs).collect()
                 if r["doc_id"] is not None)
    sets = [shingle_set(t) for _, t in corpus]
    want = sorted((False, i, sum(j != k and bool(s) and len(s & o) >= 0.8 * len(s | o) for k, o in enumerate(sets)))
                  for j, ((i, _), s) in enumerate(zip(corpus, sets)) if i is not None)
    assert got == want
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(5) == 1 and {300, 301, 302, 303} <= set(ids) and not {200, 229, 304} & set(ids)


def test_different_texts_with_null_or_equal_keys_all_stay(spark):
    random = np.random.default_rng(6)
    texts = [prose(random, 40) for _ in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(None, ""), (None, texts[0]), (7, texts[6])]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == sorted([*texts, ""])


def test_large_buckets_are_compared_in_blocks(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    small = jaccard_join.jaccard_join(docs, bucket=4, block=8, splits=2)
    assert sorted(map(str, small.collect())) == sorted(map(str, jaccard_join.jaccard_join(docs).collect()))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert jaccard_join.jaccard_join(docs).count() == 0
    assert passage_dedup.repeated_passages(docs).count() == 0
    assert embedding_dedup.near_vectors(vectors).count() == 0


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(30)] + [(101, 100), (100, 102), (7, 7)]
    found = groups.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(31)}, 100: 100, 101: 100, 102: 100}


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((60, 16))
    near = base[:20] + 0.15 * random.standard_normal((20, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*base, *near, *[base[3]] * 15])]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, []), (505, [1.0])]
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block=8).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i]["n_links"] for i in range(len(rows))] == list(links)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert got[80]["component_id"] == 3 and not got[80]["kept"]


def test_repeated_passages_are_found_and_clean_texts_left_alone(spark):
    random = np.random.default_rng(3)
    passage = prose(random, 60)
    rows = [(i, f"{prose(random, 80)} {passage if i < 6 else ''} {prose(random, 30 + i)}") for i in range(12)]
    rows += [(20, None), (21, ""), (22, "word " * 500), (23, prose(random, 300))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start_word"], r["end_word"]) for r in found} == {(i, 80, 140) for i in range(6)}


def test_passages_of_frequent_lines_and_with_edits_are_all_found(spark):
    random = np.random.default_rng(12)
    lines = [prose(random, 20) for _ in range(8)]
    rows = []
    for _ in range(120):  # frequent lines in any order: texts share long runs only where two lines follow each other
        parts = [lines[k] if random.random() < 0.6 else prose(random, 15) for k in random.integers(0, 8, 12)]
        rows.append(" ".join(parts).split())
    edits = {}
    for n in (60, 75, 98, 150):
        for kind in ("in", "out"):
            own = prose(random, n).split()
            new = own[:n // 2] + (["new"] + own[n // 2:] if kind == "in" else own[n // 2 + 1:])
            for words in (own, new):
                edits[len(rows)] = len(words)
                rows.append(prose(random, 70).split() + words + prose(random, 40).split())
    clean = len(rows)
    rows.append(prose(random, 400).split())
    runs = {}
    for i, words in enumerate(rows):
        for at in range(len(words) - 49):
            runs.setdefault(tuple(words[at:at + 50]), set()).add((i, at))
    shared = {(i, at + k) for places in runs.values() if len({i for i, _ in places}) > 1 for i, at in places for k in range(50)}
    docs = spark.createDataFrame([(i, " ".join(w), 0) for i, w in enumerate(rows)], "doc_id long, text string, row int")
    got = {(r["doc_id"], k) for r in passage_dedup.repeated_passages(docs).collect() for k in range(r["start_word"], r["end_word"])}
    assert len(shared) > 2000 and not shared - got
    assert all(sum((i, k) in got for k in range(70, 70 + n)) >= 0.9 * n for i, n in edits.items())
    assert not any(i == clean for i, _ in got)


def test_helper_tables_and_shuffles_go_once_they_are_read(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffles()
    table = groups.written(counted, "counted")
    with groups.lent(counted, "counted") as lent:
        assert not shuffles() - before
        path = lent.inputFiles()[0]
        assert table.count() == lent.count() == 7
    assert not filesystem.exists(spark, path)


def test_compact_windows_of_several_texts_equal_those_of_each():
    random = np.random.default_rng(6)
    texts = [random.integers(0, top, n).astype(np.uint64) for top, n in [(3, 5), (1 << 40, 90), (2, 60), (20, 33)]]
    each, begin = [], 0
    for ranks in texts:
        each += (passage_dedup.compact_windows(ranks, 5) + begin).tolist()
        begin += len(ranks)
    together = passage_dedup.compact_windows(np.concatenate(texts), 5, np.array([len(t) for t in texts]))
    assert sorted(together.tolist()) == sorted(each)


def test_compact_windows_cover_every_stretch_once():
    rank = np.random.default_rng(4).permutation(40).astype(np.uint64)
    windows = passage_dedup.compact_windows(rank, 5)
    for a in range(40):
        for b in range(a + 4, 40):
            centre = a + int(rank[a:b + 1].argmin())
            assert sum(low <= a and b <= high and c == centre for low, c, high in windows) == 1


def test_benchmark_items_are_found_exactly_and_nearly(spark):
    random = np.random.default_rng(5)
    items = [prose(random, n) for n in (6, 12, 30, 60)]
    long = prose(random, 20_000)
    rows = [(i, f"{prose(random, 50)} {t}\n{prose(random, 50)}") for i, t in enumerate(items)]
    rows += [(10, f"{long} {items[2].upper()} {long}"), (11, edited(random, items[3], 1)), (12, None), (13, ""),
             (14, long)]
    bench = [*enumerate(items), (9, None), (None, items[0])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    found = decontamination.with_passages(docs, spark.createDataFrame(bench, "item_id long, text string"),
                                          items_at_once=2)
    got = {r["doc_id"]: [p["item_id"] for p in r["passages"]] for r in found.collect()}
    assert got == {0: [0], 1: [1], 2: [2], 3: [3], 10: [2], 11: [3], 12: [], 13: [], 14: []}
    clean = decontamination.without_benchmark(docs, spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted(r["doc_id"] for r in clean.collect()) == [12, 13, 14]


def test_items_of_any_length_are_found_down_to_the_threshold():
    random = np.random.default_rng(8)
    items, rows = [], []
    for n in [*range(60, 301, 20)] * 4:
        own = prose(random, n).split()
        # a run of e other words in the middle changes e + 4 of the n - 4 shingles
        e = next(e for e in range(n, 0, -1) if (n - 8 - e) / (n + e - 4 + 4) >= 0.8)
        new = own[:n // 2 - e // 2] + prose(random, e).split() + own[n // 2 - e // 2 + e:]
        items.append(" ".join(own))
        rows.append(f"{prose(random, 30)} {' '.join(new)} {prose(random, 30)}")
    index = decontamination.index_items(list(range(len(items))), items, 0.8)
    found = decontamination._matches(text.split_words(pa.array(rows)), index, 0.8)
    assert [list(f) for f in found] == [[i] for i in range(len(items))]


def test_places_and_similarities_equal_those_of_all_passages():
    random = np.random.default_rng(9)
    some = lambda n: list(random.choice(list("abc"), n))
    counted = lambda w: Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
    items = [some(n) for n in (1, 3, 5, 6, 9, 14, 30)]
    rows = [some(random.integers(0, 60)) for _ in range(60)] + [i[1:] + some(3) for i in items] + [
        some(4) + i[:-1] for i in items] + [some(9) + i[:12] + ["x"] + i[12:] for i in items]
    index = decontamination.index_items(list(range(len(items))), [" ".join(i) for i in items], 0.8)
    found = decontamination._matches(text.split_words(pa.array([" ".join(r) for r in rows])), index, 0.8)
    for row, got in zip(rows, found):
        want = {}
        for i, item in enumerate(items):
            for begin in range(1 - len(item), len(row)):
                a, b = max(begin, 0), min(begin + len(item), len(row))
                one, other = counted(item), counted(row[a:b])
                score = (one & other).total() / (one | other).total()
                if score >= 0.8 and score > want.get(i, (0, 0, 0))[2]:
                    want[i] = (a, b, score)
        assert got == want


def test_a_passage_is_found_whatever_text_comes_first(spark):
    random = np.random.default_rng(21)
    rows = []
    for _ in range(25):  # 48 words stand in many texts, and two of them share three words more
        core, more = prose(random, 48), prose(random, 3)
        rows += [f"{prose(random, 30)} {core} {prose(random, 30)}" for _ in range(12)]
        rows += [f"{prose(random, 30)} {core} {more} {prose(random, 30)}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r["doc_id"], r["start_word"], r["end_word"]) for r in passage_dedup.repeated_passages(docs).collect()}
    assert found == {(i, 30, 81) for i in range(len(rows)) if i % 14 > 11}
