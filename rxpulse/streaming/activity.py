"""Rep activity read as a stream: continuously maintained rep productivity.

Streaming aggregation cannot count distinct values, so state is kept at the
(rep, name, territory, HCP) grain: each group's row counts and duration
sums.  Distinct HCPs of a rep are then the number of its non-NULL HCP
groups, which is exact.  The rep-level table is a small rollup of the
per-HCP table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpulse.functions import dec_ratio, pct
from rxpulse.operators.cleaning import ACTIVITY_SOURCE_COLUMNS, clean_activity_rows
from rxpulse.streaming.common import latest_per_key, run_until_drained, use_rocksdb_state, write_updates

REP_KEY = ["rep_id", "rep_name", "territory_id"]
PAIR_KEY = REP_KEY + ["hcp_id"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def pair_state(raw_stream: DataFrame) -> DataFrame:
    records = raw_stream.select(*ACTIVITY_SOURCE_COLUMNS).dropDuplicates().withColumn("line_no", F.lit(0).cast("bigint"))
    rows = clean_activity_rows(records)
    t = F.col("activity_type")
    return rows.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("duration_minutes").alias("duration_sum"),
        F.count("duration_minutes").alias("duration_n"),
        _count_if(t == "Visit").alias("visits"),
        _count_if(t == "Phone Call").alias("phone_calls"),
        _count_if(t == "Virtual Meeting").alias("virtual_meetings"),
        _count_if(F.col("outcome") == "Positive").alias("positive"),
    )


def start_rep_counts(raw_stream: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    use_rocksdb_state(raw_stream.sparkSession)
    updates = os.path.join(result_dir, "updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, updates, batch_id, PAIR_KEY)

    return (
        pair_state(raw_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_rep_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """Rep productivity from the latest per-HCP state rows."""
    pairs = latest_per_key(spark, os.path.join(result_dir, "updates"), PAIR_KEY)
    agg = pairs.groupBy(*REP_KEY).agg(
        F.sum("rows").alias("total_activities"),
        F.count("hcp_id").alias("unique_hcps_touched"),
        F.sum("duration_sum").alias("_ds"),
        F.sum("duration_n").alias("_dn"),
        F.sum("visits").alias("visits"),
        F.sum("phone_calls").alias("phone_calls"),
        F.sum("virtual_meetings").alias("virtual_meetings"),
        F.sum("positive").alias("_pos"),
    )
    return agg.select(
        *REP_KEY,
        F.col("total_activities").cast("bigint"),
        F.col("unique_hcps_touched").cast("bigint"),
        dec_ratio("_ds", "_dn", 1).alias("avg_duration_minutes"),
        F.col("visits").cast("bigint"),
        F.col("phone_calls").cast("bigint"),
        F.col("virtual_meetings").cast("bigint"),
        pct("_pos", "total_activities").alias("positive_outcome_rate_pct"),
    )


def activity_stream_rep_counts(raw_stream: DataFrame, result_dir: str, checkpoint_dir: str) -> DataFrame:
    run_until_drained(start_rep_counts(raw_stream, result_dir, checkpoint_dir))
    return read_rep_counts(raw_stream.sparkSession, result_dir)
