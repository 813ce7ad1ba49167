"""Each stage of the corpus pipeline on odd rows.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def prose(random, n, letters="abcdefgh"):
    return " ".join("".join(random.choice(list(letters), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts of all kinds, with nulls, repeated rows and columns named like the stages' own."""
    folder, random = str(tmp_path_factory.mktemp("corpus")), np.random.default_rng(6)
    item, page = prose(random, 30), prose(random, 120)
    texts = {i: prose(random, 40) for i in range(40)}
    texts |= {100 + i: prose(random, 20) + " zgrublik zgrubnak " + prose(random, 20) for i in range(40)}
    texts |= {200: page, 201: page, 202: page.replace(page.split()[60], "other"), 210: f"{prose(random, 50)} {item}",
              220: 'password = "abcdefgh12345678"', 230: prose(random, 30_000), 240: "", 241: None}
    rows = [(i, t, None if t is None else len(t)) for i, t in texts.items()]
    rows += [(5, texts[5], 1), (None, prose(random, 40), 1), (None, None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, n, 1, "t", 2) for i, t, n in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _key int, _text string, _h int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in texts if i < 200] + [(7, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def kept(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    out = STAGES[stage](spark, docs, corpus[0])
    assert out.columns[:len(docs.columns)] == docs.columns
    assert STAGES[stage](spark, docs.limit(0), corpus[0]).count() == 0
    return out.collect(), docs.count()


def test_toxic_texts_go(spark, corpus):
    rows, _ = kept(spark, corpus, "toxicity")
    ids = [r["doc_id"] for r in rows]
    assert not set(range(100, 140)) & set(ids) and set(range(40)) <= set(ids) and ids.count(5) == 2


def test_one_near_duplicate_stays(spark, corpus):
    rows, total = kept(spark, corpus, "near duplicates")
    ids = [r["doc_id"] for r in rows]
    assert len(rows) == total - 3 and ids.count(5) == 1 and ids.count(None) == 2 and not {201, 202} & set(ids)


def test_texts_with_benchmark_items_go(spark, corpus):
    rows, total = kept(spark, corpus, "benchmark decontamination")
    assert len(rows) == total - 1 and 210 not in [r["doc_id"] for r in rows]


def test_secrets_are_masked_and_all_else_stays(spark, corpus):
    rows, total = kept(spark, corpus, "secrets")
    assert len(rows) == total
    text = {r["doc_id"]: (r["text"], r["n_chars"]) for r in rows}
    assert "abcdefgh" not in text[220][0] and text[220][1] == len(text[220][0])
    assert all(text[i][0] == t for i, t in corpus[1].items() if i != 220)


def test_all_texts_get_pieces(spark, corpus):
    rows, total = kept(spark, corpus, "pieces")
    assert len(rows) == total and all(len(r["piece_ids"] or []) > 0 for r in rows if r["text"])
