"""Merge arriving prescriber rows into the HCP dimension, keyed by hcp_id.

The dimension is stored as one folder per checkpoint and merged batch.  A batch inserts a
cleaned row for every id it brings that the dimension does not already hold
with an earlier line_no; reading resolves each id to its lowest line_no.
First wins whatever the batch split, order or replay: a replayed batch id
rewrites its own folder with the same rows, and a repeated delivery finds
its ids present and inserts nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpulse.functions import first_by_order
from rxpulse.operators.cleaning import clean_hcp_rows
from rxpulse.streaming.common import run_folder, run_until_drained, write_batch_partition
from rxpulse.storage import subfolders


def _existing(spark: SparkSession, dim_dir: str, run: str, batch_id: int) -> DataFrame | None:
    """Ids and line numbers stored by all other batches, None if there are none."""
    if not subfolders(spark, dim_dir):
        return None
    stored = spark.read.parquet(dim_dir)
    own = (F.col("run") == run) & (F.col("batch_id") == batch_id)
    return stored.where(~own).select("hcp_id", F.col("line_no").alias("_stored_line"))


def merge_batch(batch: DataFrame, dim_dir: str, batch_id: int) -> None:
    """Upsert one batch of raw prescriber rows: insert new ids, keep stored ones."""
    spark = batch.sparkSession
    folder = run_folder(spark, dim_dir)
    candidates = clean_hcp_rows(first_by_order(batch, "hcp_id"))
    existing = _existing(spark, dim_dir, os.path.basename(folder).removeprefix("run="), batch_id)
    if existing is not None:
        relevant = existing.join(candidates.select("hcp_id"), "hcp_id", "left_semi")
        candidates = candidates.join(
            relevant,
            (candidates["hcp_id"] == relevant["hcp_id"]) & (relevant["_stored_line"] <= candidates["line_no"]),
            "left_anti",
        )
    write_batch_partition(candidates, folder, batch_id)


def start_hcp_merge(raw_stream: DataFrame, dim_dir: str, checkpoint_dir: str) -> StreamingQuery:
    return (
        raw_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, dim_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def read_dimension(spark: SparkSession, dim_dir: str) -> DataFrame:
    """The merged dimension: one row per hcp_id, its earliest stored row."""
    stored = spark.read.parquet(dim_dir).drop("run", "batch_id")
    return first_by_order(stored, "hcp_id").drop("line_no")


def hcp_master_merge(raw_stream: DataFrame, dim_dir: str, checkpoint_dir: str) -> DataFrame:
    run_until_drained(start_hcp_merge(raw_stream, dim_dir, checkpoint_dir))
    return read_dimension(raw_stream.sparkSession, dim_dir)
