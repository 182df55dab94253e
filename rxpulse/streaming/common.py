"""Shared pieces of the streaming jobs: sources, state store, idempotent
per-batch writes and reading a log of keyed updates back as a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpulse.config import ROCKSDB
from rxpulse.schemas import raw_schema
from rxpulse.storage import is_complete, subfolders

def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk with checkpointed
    changelogs, instead of executor heap, so large dedup state does not
    exhaust memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def file_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_folder(spark: SparkSession, path: str) -> str:
    """Folder inside ``path`` for the batches of the streaming query that calls this from its batch function.

    Batch numbers start again with every new checkpoint, so each checkpoint has a folder of its own.  A restarted
    query finds its folder by the id in its checkpoint; a new one gets the next number.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    runs = subfolders(spark, path)
    own = [name for name in runs if name.endswith(query)]
    return os.path.join(path, own[0] if own else f"run={len(runs):06d}-{query}")


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing any earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


SNAPSHOT_EVERY = 50


def write_updates(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Append a micro-batch of full-value updates to the log in ``path``.

    Every ``SNAPSHOT_EVERY`` batches the log is resolved into a snapshot, so that readers never need more than
    one snapshot and the updates after it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, path)
    write_batch_partition(df, folder, batch_id)
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        resolved = _latest(spark, folder, keys, batch_id)
        resolved.write.mode("overwrite").parquet(os.path.join(folder, f"snapshot={batch_id}"))


def _latest(spark: SparkSession, folder: str, keys: list[str], last_batch: int | None = None) -> DataFrame:
    parts = [name.split("=") for name in subfolders(spark, folder) if is_complete(spark, os.path.join(folder, name))]
    snapshots = [int(n) for kind, n in parts if kind == "snapshot" and (last_batch is None or int(n) < last_batch)]
    start = max(snapshots, default=-1)
    updates = [f"{folder}/batch_id={n}" for kind, n in parts if kind == "batch_id" and int(n) > start]
    log = spark.read.option("basePath", folder).parquet(*updates) if updates else None
    if start >= 0:
        snapshot = spark.read.parquet(f"{folder}/snapshot={start}").withColumn("batch_id", F.lit(start))
        log = snapshot if log is None else snapshot.unionByName(log)
    if log is None:
        raise FileNotFoundError(f"{folder} has no finished batch")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key of an update log.

    Only the newest checkpoint's updates count: its query has read every row anew.
    """
    runs = subfolders(spark, path)
    if not runs:
        raise FileNotFoundError(f"{path} has no updates")
    return _latest(spark, os.path.join(path, runs[-1]), keys)


def first_row_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
