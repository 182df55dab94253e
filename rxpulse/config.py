"""Session settings the jobs are designed for.

Apply them when building a session, e.g.
``SparkSession.builder.config(map=session_settings())``.  Values are starting
points for large inputs; the shared ``spark.checkpoint.dir`` must be set by
the cluster (it holds checkpoints and the jobs' written tables).
"""

from __future__ import annotations

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    settings = {
        # adaptive execution: runtime join choice (size-checked broadcasts),
        # partition coalescing and splitting of skewed join partitions
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # scan splits sized to fit comfortably in executor memory
        "spark.sql.files.maxPartitionBytes": "256m",
        # ANSI semantics stay on: bad casts fail loudly; the jobs use try_* where NULL is meant
        "spark.sql.ansi.enabled": "true",
        # streaming state off-heap, with changelog checkpoints
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return settings
