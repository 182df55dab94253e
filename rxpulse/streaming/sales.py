"""Sales read as a stream: the incremental cleaned-sales load and the
continuously maintained monthly demand table.

Repeated rows are removed with streaming deduplication on the six raw
source columns.  There is deliberately no watermark: copies may arrive
months apart and late rows must never be dropped, so the dedup state keeps
every distinct raw row (in RocksDB, partitioned by the row's hash across
the state store's shuffle partitions).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpulse.functions import plain_mean
from rxpulse.operators.cleaning import SALES_SOURCE_COLUMNS, clean_sales_rows
from rxpulse.streaming.common import latest_per_key, run_until_drained, use_rocksdb_state, write_updates

DEMAND_KEYS = ["year_month", "drug_name", "territory_id"]


def deduplicated_clean_sales(raw_stream: DataFrame) -> DataFrame:
    """Cleaned sales rows of a raw stream, each distinct raw row once across all batches."""
    return clean_sales_rows(raw_stream.select(*SALES_SOURCE_COLUMNS).dropDuplicates())


def start_incremental_sales_load(
    raw_stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned, deduplicated sales to ``target_dir``.

    The Parquet file sink commits each batch in its metadata log together
    with the checkpoint, so a batch is never written twice and a restart
    resumes after the last committed batch.
    """
    use_rocksdb_state(raw_stream.sparkSession)
    writer = (
        deduplicated_clean_sales(raw_stream)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_sales_load(raw_stream: DataFrame, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the load over everything that has arrived and return the cleaned sales table."""
    run_until_drained(start_incremental_sales_load(raw_stream, target_dir, checkpoint_dir))
    spark = raw_stream.sparkSession
    return spark.read.parquet(target_dir)


def demand_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming monthly demand: one running aggregate per (month, drug, territory)."""
    rows = deduplicated_clean_sales(raw_stream).where(
        F.col("drug_name").isNotNull() & F.col("territory_id").isNotNull()
    )
    return rows.groupBy(F.trunc("sale_date", "month").alias("year_month"), "drug_name", "territory_id").agg(
        F.sum("units_sold").alias("units_sum"),
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("n_transactions"),
        plain_mean("unit_price").alias("avg_unit_price"),
    )


def start_monthly_demand(raw_stream: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain monthly demand; each batch appends the changed groups' full values to an update log."""
    use_rocksdb_state(raw_stream.sparkSession)
    updates = os.path.join(result_dir, "updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, updates, batch_id, DEMAND_KEYS)

    return (
        demand_state(raw_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_monthly_demand(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current monthly demand table: the latest update of every group."""
    latest = latest_per_key(spark, os.path.join(result_dir, "updates"), DEMAND_KEYS)
    return latest.select(
        *DEMAND_KEYS,
        F.coalesce("units_sum", F.lit(0)).cast("bigint").alias("units_sold"),
        F.col("revenue_sum").cast("decimal(38,2)").alias("revenue"),
        F.col("n_transactions").cast("bigint"),
        "avg_unit_price",
    )


def sales_stream_monthly_demand(raw_stream: DataFrame, result_dir: str, checkpoint_dir: str) -> DataFrame:
    run_until_drained(start_monthly_demand(raw_stream, result_dir, checkpoint_dir))
    return read_monthly_demand(raw_stream.sparkSession, result_dir)
