"""Model jobs: prescriber segmentation and demand forecasting, with their
written outputs (tables, metrics, saved models).

Several reports read the outputs of one model run.  Its folder is named after
the input files (names, sizes, modification times) and the settings, so a
report finds a finished run there and fits the model only if there is none.
Giving ``out_dir`` always fits anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.operators import features, forecasting, segmentation
from rxpulse.plans.context import CleanTables
from rxpulse.sources.files import read_metrics, write_metrics
from rxpulse.sources.tables import table_path
from rxpulse.storage import ensure_checkpoint_dir, input_run_dir, is_complete, materialize, run_dir

# Each run writes this output last, so a run that has it has all the others.
LAST_SEGMENTATION_OUTPUT = "scaling_stats"
LAST_FORECAST_OUTPUT = "territory_forecasts"

SEGMENTATION_OUTPUTS = [
    "hcp_rfm_features",
    "hcp_segments",
    "segment_summary",
    "metrics",
    "kmeans_model",
    LAST_SEGMENTATION_OUTPUT,
]
FORECAST_OUTPUTS = ["demand_forecasts", "metrics", "feature_importance", LAST_FORECAST_OUTPUT]


def _finished(spark: SparkSession, out_dir: str, outputs: list[str]) -> bool:
    return all(is_complete(spark, f"{out_dir}/{name}") for name in outputs)


@dataclass
class SegmentationRun:
    out_dir: str
    segmentation: segmentation.Segmentation
    hcp_segments: DataFrame


def _stored_segmentation(spark: SparkSession, out_dir: str) -> SegmentationRun:
    rfm = spark.read.parquet(out_dir + "/hcp_rfm_features")
    stats = spark.read.parquet(out_dir + "/scaling_stats")
    centers = np.array([r.center for r in spark.read.parquet(out_dir + "/kmeans_model").orderBy("cluster").collect()])
    hcp_segments = spark.read.parquet(out_dir + "/hcp_segments")
    scaled = segmentation.standardize_features(rfm, stats)
    segments = scaled.join(hcp_segments.select("hcp_id", "cluster", "segment"), "hcp_id")
    fit = segmentation.ClusterFit(centers, len(centers), -1, float("nan"))
    return SegmentationRun(out_dir, segmentation.Segmentation(scaled, stats, fit, segments), hcp_segments)


def run_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rfm: DataFrame | None = None
) -> SegmentationRun:
    """Cluster prescribers and write hcp_segments, segment_summary, metrics, model and scaling stats."""
    if out_dir is None and rfm is None:
        out_dir = input_run_dir(spark, "segment_prescribers", [table_path(data_dir, t) for t in ("prescriptions", "hcp_master")])
        if _finished(spark, out_dir, SEGMENTATION_OUTPUTS):
            return _stored_segmentation(spark, out_dir)
    out_dir = out_dir or run_dir(spark, "segment_prescribers")
    if rfm is None:
        t = CleanTables(spark, data_dir)
        rfm = materialize(features.rfm_features(t.prescriptions, t.hcp_master), out_dir + "/hcp_rfm_features")
    seg = segmentation.segment_hcps(rfm)
    keep = rfm.columns + ["cluster", "segment"]
    hcp_segments = materialize(seg.segments.select(*keep), out_dir + "/hcp_segments")
    segmentation.segment_summary(hcp_segments).write.mode("overwrite").parquet(out_dir + "/segment_summary")
    metrics = segmentation.segment_metrics(seg)
    write_metrics(metrics, out_dir + "/metrics")
    seg.fit.table(spark).write.mode("overwrite").parquet(out_dir + "/kmeans_model")
    seg.stats.write.mode("overwrite").parquet(f"{out_dir}/{LAST_SEGMENTATION_OUTPUT}")
    return SegmentationRun(out_dir, seg, hcp_segments)


@dataclass
class ForecastRun:
    out_dir: str
    demand_forecasts: DataFrame
    territory_forecasts: DataFrame
    metrics: DataFrame


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    order: str = "series",
    out_dir: str | None = None,
    settings: forecasting.TreeSettings = forecasting.TreeSettings(),
    demand: DataFrame | None = None,
) -> ForecastRun:
    """Train on all but the holdout, score it, write forecasts, metrics, importances,
    territory forecasts and the model."""
    job = "forecast_demand" if order == "series" else "forecast_demand_time_holdout"
    if out_dir is None and demand is None:
        out_dir = input_run_dir(spark, job, [table_path(data_dir, "pharma_sales")], settings)
        if _finished(spark, out_dir, FORECAST_OUTPUTS):
            return ForecastRun(
                out_dir,
                spark.read.parquet(out_dir + "/demand_forecasts"),
                spark.read.parquet(out_dir + "/territory_forecasts"),
                read_metrics(spark, out_dir + "/metrics", forecasting.METRICS_SCHEMA),
            )
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or run_dir(spark, job)
    if demand is None:
        demand = materialize(
            features.demand_features(CleanTables(spark, data_dir).pharma_sales), out_dir + "/demand_features"
        )
    split = materialize(
        forecasting.model_matrix(forecasting.holdout_split(demand, order)).drop("features"), out_dir + "/split"
    )
    matrix = forecasting.model_matrix(split)
    train = matrix.where(~F.col("is_test"))
    test = matrix.where(F.col("is_test"))
    model = forecasting.train_demand_model(train, settings)
    train_mean = train.agg(F.avg(F.col(forecasting.TARGET).cast("double"))).first()[0]
    scored = materialize(forecasting.score_demand(model, test), out_dir + "/scored")
    demand_fc = scored.drop("_clipped")
    demand_fc.write.mode("overwrite").parquet(out_dir + "/demand_forecasts")
    metrics = forecasting.forecast_metrics(scored, train_mean)
    write_metrics(metrics, out_dir + "/metrics")
    forecasting.feature_importance(spark, model).write.mode("overwrite").parquet(out_dir + "/feature_importance")
    model.table(spark).write.mode("overwrite").parquet(out_dir + "/model")
    terr = materialize(forecasting.territory_forecasts(model, matrix), f"{out_dir}/{LAST_FORECAST_OUTPUT}")
    return ForecastRun(out_dir, spark.read.parquet(out_dir + "/demand_forecasts"), terr, metrics)
