"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and tokenise it.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes every stage's result to the shared
folder as Parquet and hands what it reads back to the next one.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.llm import decontamination, jaccard_join, piece_sampling, secrets, toxicity
from kelvinflow.llm.groups import unused_name
from kelvinflow.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not, judged by a model of the labelled texts."""
    model = toxicity.fit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    score = unused_name(docs, "_toxicity")
    return toxicity.with_toxicity(docs, model, column=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of every near-duplicate class."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that hold a benchmark item."""
    return decontamination.without_benchmark(docs, _table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; the character counts follow."""
    clean = secrets.without_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a sampled segmentation of every text into pieces of the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.with_pieces(docs, piece_sampling.read_pieces(model))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = _table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
