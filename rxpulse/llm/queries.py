"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.byte_bpe import round_trip
from rxpulse.llm.compression_classifier import CompressionModel, fit_compression_model, score_quality
from rxpulse.llm.fill_middle import fill_in_middle, restored
from rxpulse.llm.knn_join import nearest_neighbours, quantised
from rxpulse.llm.minhash import minhash_duplicates
from rxpulse.llm.ngram_join import near_duplicates
from rxpulse.llm.packing import cut_pieces, pack
from rxpulse.llm.ppm import score_likelihood
from rxpulse.llm.quality_rules import LineModel, apply_quality_rules, fit_line_model
from rxpulse.llm.samples import fold, labelled_texts
from rxpulse.llm.sharding import place_on_shards
from rxpulse.llm.source_divergence import source_divergence
from rxpulse.llm.storage import stored
from rxpulse.llm.token_counts import count_tokens

LINE_SAMPLE_PER_LABEL = 500
"""Labelled documents of each quality on which the line model is trained."""

CLASSIFIER_SAMPLE_PER_LABEL = 4_000
"""Labelled documents of each quality from which the compression dictionaries and the calibration are made."""


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def line_model(spark: SparkSession, sf_dir: str) -> LineModel:
    """The content line model, trained on a bounded sample of labelled documents."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    return fit_line_model(labelled_texts(docs, labels, LINE_SAMPLE_PER_LABEL))


def compression_model(spark: SparkSession, sf_dir: str) -> CompressionModel:
    """The compression classifier, trained on labelled documents outside the held-out fold 0."""
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").where(fold("doc_id") != 0)
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = labelled_texts(docs, labels, CLASSIFIER_SAMPLE_PER_LABEL)
    return fit_compression_model(sample, 0.5 if share is None else share)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surface counts and verdict of the quality rules for every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, line_model(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_words",
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by compression; ``held_out`` marks those never used in training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, compression_model(spark, sf_dir))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document among 64, spread by document so that a large source is split."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source")
    return place_on_shards(docs, "doc_id", [f"shard-{i:03d}" for i in range(64)])


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits into 4096 tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, limit=4096).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return pack(stored(cut_pieces(docs, 2048)), 2048)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return round_trip(docs, digest=True).drop("text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; those in fold 1 (``held_out``) aren't learnt from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_likelihood(docs, docs.where((fold("doc_id") != 1) | F.col("doc_id").isNull()))
    held_out = F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best neighbours by inner product of every twentieth vector."""
    return nearest_neighbours(quantised(table(spark, sf_dir, "embeddings")))


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with digests of the output and of its inverse."""
    moved = fill_in_middle(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )


def source_vocabulary_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance between the sources of each language by vocabulary, and the terms that set each source apart."""
    return source_divergence(table(spark, sf_dir, "documents").select("lang", "source", "text"))


def minhash_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document by four-word shingles, and whether the document is the one to keep."""
    return minhash_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text"))
