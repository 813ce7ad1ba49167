"""Jobs over a data folder's tables; each returns the full result of one operator with its standard settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.llm import (collocations, context_tree, decontamination, embedding_dedup, jaccard_join, licenses,
                            line_dedup, passage_dedup, piece_sampling, private_data, secrets, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(key: str = "doc_id"):
    """Fold 0 to 4 of a row, by the checksum of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % 5


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a context tree learned from the documents outside fold 1."""
    scored = context_tree.score(_table(spark, data_dir, "documents"), _fold() != 1)
    held_out = (_fold() == 1).alias("held_out")
    return scored.select("doc_id", held_out, *[c for c in scored.columns if c != "doc_id"])


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in every document, and its notices with their places."""
    found = licenses.with_licences(_table(spark, data_dir, "documents").select("doc_id", "text"), licenses.train())
    families = F.filter(F.array_distinct("licences.family"), lambda f: f != licenses.UNKNOWN)
    return found.select("doc_id", F.array_sort(families).alias("families"), "licences")


def private_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return private_data.private_digest(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passage_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, by shingle similarity of 0.8 or more."""
    return jaccard_join.jaccard_join(_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very text.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    pieces = piece_sampling.read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = piece_sampling.with_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), pieces)
    return piece_sampling.with_text(coded, pieces).select(
        "doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.secret_digest(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(_fold() != 0))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model, column="score").select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document loses because many documents share them, and a digest of what it keeps."""
    return line_dedup.line_digest(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of two to five words of every language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
