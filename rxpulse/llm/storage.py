"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's checkpoint folder.

    Only where ``spark.checkpoint.dir`` is unset, as in a local session, a new temporary folder is taken.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared folder and read from there ever after."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
