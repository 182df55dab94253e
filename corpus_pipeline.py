"""Preparation of a document corpus for training: quality rules, classifier, near duplicates, packing.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables, whose
labelled documents the models are fitted on.  All stages but the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.compression_classifier import score_quality
from rxpulse.llm.ngram_join import drop_near_duplicates
from rxpulse.llm.packing import cut_pieces, pack
from rxpulse.llm.quality_rules import apply_quality_rules
from rxpulse.llm.queries import compression_model, line_model, table
from rxpulse.llm.storage import shared_folder, stored

SEQUENCE_TOKENS = 2048


def _whole(docs: DataFrame) -> DataFrame:
    """The text to judge, beside the whole row, so that no column of a document can clash with a result."""
    return docs.select("text", F.struct("*").alias("_document"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the surface rules and read as content for the most part."""
    judged = apply_quality_rules(_whole(docs), line_model(spark, sf_dir))
    return judged.where("kept").select("_document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    judged = score_quality(_whole(docs), compression_model(spark, sf_dir))
    return judged.where("predicted = 1").select("_document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return pack(stored(cut_pieces(docs, SEQUENCE_TOKENS)), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
