"""Shared storage for a run: the cluster's shared folder, run output folders,
checkpoints and durable materialization of intermediate results."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse import __version__


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder under the
    system temp folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="rxpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "rxpulse", job, uuid.uuid4().hex)


def input_run_dir(spark: SparkSession, job: str, inputs: list[str], settings: object = None) -> str:
    """The output folder of ``job`` for the files now in ``inputs``: the same as long as neither they nor ``settings`` change.

    A job that stopped finds its finished stages there, and reports find what an earlier run left.
    """
    parts = [__version__, repr(settings)]
    for path in inputs:
        if not exists(spark, path):
            parts.append(f"{path} missing")
            continue
        # Names, sizes and times come from the listing; the files aren't read.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(f"{path} {tuple(files.agg(F.count('*'), F.sum(mark)).first())}")
    name = hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]
    return os.path.join(shared_dir(spark), "rxpulse", job, name)


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on whatever file system holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds output that Spark finished writing."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/Dataset checkpoints (used to cut iterative lineage) have a home."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rxpulse", "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def remove_checkpoint(rdd: RDD) -> None:
    """Delete the files that Spark wrote for a checkpointed RDD, once nothing reads it any more."""
    path = rdd.getCheckpointFile()
    if path:
        folder = rdd.context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(rdd.context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a DataFrame reading it back.

    This cuts lineage durably: downstream stages re-read files from shared
    storage rather than recomputing (or losing) cached blocks.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
