"""Line removal, phrase mining and hard negatives against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelvinflow.llm import collocations, hard_negatives, line_dedup

SPACE = " \t\n\x0b\f\r"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def kept_lines(rows, least_chars, least_docs):
    holders = defaultdict(set)
    for key, text in rows:
        for line in lowered(text).split("\n"):
            holders[line.strip(SPACE)].add((key is not None, key or 0))
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(k := lowered(x).strip(SPACE)) < least_chars or len(holders[k]) < least_docs
                or max(holders[k]) == (key is not None, key or 0)]
        out.append((key, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeated_lines_stay_in_one_document(spark, monkeypatch, hot):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot)
    random = np.random.default_rng(3)
    pool = ["a line that many pages share", "Ünder ÄÖ lines with accents", "short", "", "x" * 30, " \t "]
    rows = [(int(i), "\n".join(random.choice(["", " ", "\t"]) + (w.upper() if random.random() < .3 and w.isascii() else w) + "\r"
                               for w in random.choice(pool + [f"own line number {i} of this text"], random.integers(0, 9))))
            for i in range(60)]
    rows += [(7, "a line that many pages share\nother text of the same key"), (None, pool[0]), (None, None), (61, None),
             (62, ""), (63, "\n\n"), (3, rows[3][1]), (59, "\n".join([pool[0]] * 3000 + ["end"]))]
    docs = spark.createDataFrame([(k, t, "kept", 1) for k, t in rows], "doc_id long, text string, row string, h long")
    got = line_dedup.with_kept_lines(docs, least_chars=10, least_docs=5)
    assert got.columns == [*docs.columns, "lines"]
    found = [(r["doc_id"], *r["lines"]) for r in got.collect()]
    assert sorted(found, key=repr) == kept_lines(rows, 10, 5)


def test_line_digest_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, None)], "doc_id long, text string")
    got = {r[0]: r[1:] for r in line_dedup.line_digest(docs).collect()}
    assert got == {1: (2, 0, hashlib.sha256(b"a\nb").hexdigest()), 2: (1, 0, hashlib.sha256(b"").hexdigest())}
    assert line_dedup.line_digest(docs.limit(0)).count() == 0


def best_phrases(rows, least, most):
    f, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = defaultdict(list)
    often = {p for p, a in f.items() if a >= least and len(p) > 2}
    inside = {(p[0], *q) for p in often for q in (p[1:-1], p[2:]) if len(q) > 1 and f[(p[0], *q)] == f[p]}
    # a phrase is inside every longer one, not only the next longer ones
    for p in often:
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == f[p]:
                    inside.add((p[0], *p[i:j]))
    for p in often - inside:
        n, a = totals[p[0]], f[p]
        cuts = [(1000 * a * n // (f[p[:k + 1]] * f[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(p[0], *p[k + 1:])], n))
    return sorted((lang, i + 1, x[2].decode(), -x[1], *x[3:], -x[0]) for lang, v in found.items()
                  for i, x in enumerate(sorted(v)[:most]))


def test_collocations_match_counting_every_phrase(spark):
    random = np.random.default_rng(5)
    words = ["the", "The", "of", "état", "a", "b", "new", "york", "city", "hall", "'s", "x-y"]
    rows = []
    for i in range(300):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(60))
        rows.append((text + ("new york city hall of records" if i % 3 else ""), [None, "en", "fr", "und"][i % 4]))
    rows += [(None, "en"), ("", "de"), ("one", "de"), (" ... ", None), ("ha " * 5000, "fr")]
    docs = spark.createDataFrame([(t, lang, "w", 0) for t, lang in rows], "text string, lang string, word string, n int")
    want = best_phrases(rows, 20, 50)
    assert len(want) > 100
    assert sorted(map(tuple, collocations.collocations(docs, least=20, most=50).collect())) == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_words_named_like_languages_are_counted_apart(spark):
    rows = [("je suis en ville, en fr", "fr")] * 30 + [("the fr prefix of a fr page, en", "en")] * 25
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least=20, most=50).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 20, 50)


def test_scores_do_not_depend_on_the_number_of_packed_fields():
    random = np.random.default_rng(2)
    for top in (2, 300, 1 << 20, 1 << 28):
        a, b = random.integers(-top, top, (7, 12)), random.integers(-top, top, (11, 12))
        assert np.array_equal(hard_negatives.scores(a, b), a @ b.T)


def mined(rows, positives=5, negatives=3):
    used = {}
    for key, label, v in rows:
        if key is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            q = tuple(int(np.floor(256 * float(x))) for x in v)
            used[key] = min(used.get(key, (label, q)), (label, q))
    out = []
    for anchor in (k for k in used if k % 5 == 0):
        label, v = used[anchor]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), k, o) for k, (o, w) in used.items()
                        if k != anchor and len(w) == len(v))
        for s, k, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [(-t, j) for t, j, o in scored if o != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            out += [(anchor, k, i + 1, j, -s, t) for i, (t, j) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_match_comparing_all_rows(spark):
    random = np.random.default_rng(4)
    centre = random.normal(size=8)
    rows = [(i, int(random.integers(0, 3)), [float(np.float32(x)) for x in centre + random.normal(size=8)]) for i in range(150)]
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(40)]
    rows += [(None, 1, rows[1][2]), (300, None, rows[1][2]), (305, 1, None), (310, 1, [None] * 8), (315, 1, [float("nan")] * 8),
             (320, 1, []), (325, 1, [1.0, 2.0]), (326, 1, [1.0, 2.0]), (327, 0, [1.0, 1.5]), (10, 0, rows[5][2]), (330, 1, [0.0] * 8)]
    vectors = spark.createDataFrame([(k, x, v, "v", 3) for k, x, v in rows],
                                    "vec_id long, label int, embedding array<float>, role string, id int")
    want = mined(rows)
    assert len(want) > 100
    for block in (8192, 40):
        got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0, block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
