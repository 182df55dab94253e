"""Batch jobs that write tables: clean all raw tables, set rejected rows aside,
compute the KPI tables, forecast the next months, export CSV files, load the
warehouse, reconcile counts, and the restartable nightly run.

Stage outputs are Parquet folders in the run's output folder.  A stage that
finished leaves Spark's ``_SUCCESS`` marker, and a re-run of the same folder
skips it, so a restart resumes after the last completed stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.operators import cleaning, executive, features, forecasting, outlook, quality, quarantine
from rxpulse.plans import models
from rxpulse.schemas import BASE_TABLES
from rxpulse.sources import files, labels, warehouse
from rxpulse.sources.tables import RawTables, table_path
from rxpulse.storage import input_run_dir, is_complete, materialize


def stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` unless a completed copy is there; return the stored table."""
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean every raw table present into ``out_dir/<table>``; report rows in and out.

    Raw inputs are only read.  A missing input is skipped and gets no row.
    """
    raw = RawTables(spark, data_dir)
    frames = []
    for name in BASE_TABLES:
        if not raw.exists(name):
            continue
        src = getattr(raw, name)
        cleaned = stage(spark, os.path.join(out_dir, name), lambda src=src, name=name: cleaning.CLEANERS[name](src))
        frames.append(
            quality.table_counts({name: src})
            .withColumnRenamed("cnt", "rows_in")
            .join(quality.table_counts({name: cleaned}).withColumnRenamed("cnt", "rows_out"), "tbl")
            .withColumnRenamed("tbl", "table_name")
        )
    if not frames:
        return spark.createDataFrame([], "table_name string, rows_in bigint, rows_out bigint")
    return reduce(DataFrame.unionByName, frames).select("table_name", "rows_in", "rows_out")


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the raw rows that cleaning drops to ``out_dir/<table>``, with their reason; count them by reason."""
    raw = RawTables(spark, data_dir)
    report = spark.createDataFrame([], "table_name string, reason string, rows bigint")
    for name, rule in quarantine.RULES.items():
        if raw.exists(name):
            rejected = materialize(quarantine.rejected_rows(getattr(raw, name), rule), os.path.join(out_dir, name))
            counts = rejected.groupBy("reason").agg(F.count("*").alias("rows"))
            report = report.unionByName(counts.withColumn("table_name", F.lit(name)))
    return report


def forecast_next_months(spark: SparkSession, sales: DataFrame, out_dir: str, months: int = 3) -> DataFrame:
    """Forecast every series for the ``months`` after the last one with sales.

    Writes the series, the ``forecasts``, a ``backtest`` over the last known months and the ``model``.
    """
    history = materialize(outlook.series_history(features.monthly_demand(sales)), out_dir + "/history")
    model = outlook.fit_next_month(history)
    if model is not None:
        model.write().overwrite().save(out_dir + "/model")
    outlook.backtest(history, months).write.mode("overwrite").parquet(out_dir + "/backtest")
    return materialize(outlook.forecast_ahead(model, history, months), out_dir + "/forecasts")


def export_csv(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each stored table as CSV to ``out_dir/<table>``, read it back and report rows written, read and changed."""
    report = spark.createDataFrame([], "table_name string, rows_written bigint, rows_read bigint, rows_changed bigint")
    for name, source in sources.items():
        path = os.path.join(out_dir, name)
        files.write_csv(source, path)
        checked = files.changed_rows(source, files.read_csv(spark, path, source.schema))
        report = report.unionByName(checked.withColumn("table_name", F.lit(name)))
    return report


class StoredTables:
    """Cleaned tables read back from a folder written by ``clean_raw_tables``."""

    def __init__(self, spark: SparkSession, clean_dir: str):
        self.spark = spark
        self.clean_dir = clean_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(os.path.join(self.clean_dir, name))

    def exists(self, name: str) -> bool:
        return is_complete(self.spark, os.path.join(self.clean_dir, name))


def compute_kpi_tables(spark: SparkSession, tables, out_dir: str) -> DataFrame:
    """Write executive_kpis, territory_kpis and promotion_kpis; return the executive row."""
    stage(spark, os.path.join(out_dir, "territory_kpis"), lambda: executive.territory_kpis(tables.pharma_sales, tables.territories))
    stage(spark, os.path.join(out_dir, "promotion_kpis"), lambda: executive.promotion_kpis(tables.promotion_campaigns))
    return stage(
        spark,
        os.path.join(out_dir, "executive_kpis"),
        lambda: executive.executive_kpis(tables.pharma_sales, tables.prescriptions, tables.hcp_master),
    )


def drug_reference(spark: SparkSession, data_dir: str, fallback: DataFrame | None = None) -> DataFrame:
    pages = RawTables(spark, data_dir).drug_label_pages
    return labels.reference_or_fallback(labels.flatten_drug_labels(pages), fallback)


def load_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str, mode: str = "replace", tables=None
) -> DataFrame:
    """Load drug_reference and the six cleaned base tables, parents first; report rows per table."""
    raw = RawTables(spark, data_dir)
    sources = {"drug_reference": lambda: drug_reference(spark, data_dir) if raw.exists("drug_label_pages") else None}
    for name in BASE_TABLES:
        if tables is not None:
            sources[name] = lambda name=name: getattr(tables, name) if tables.exists(name) else None
        else:
            sources[name] = lambda name=name: cleaning.CLEANERS[name](getattr(raw, name)) if raw.exists(name) else None
    return warehouse.publish_tables(spark, sources, warehouse_dir, mode)


# Raw tables without which an analytics table can't be built.
ANALYTICS_INPUTS = {
    "demand_features": ["pharma_sales"],
    "hcp_rfm_features": ["prescriptions"],
    "rep_features": ["rep_activity"],
    "demand_forecasts": ["pharma_sales"],
    "territory_forecasts": ["pharma_sales"],
    "hcp_segments": ["prescriptions"],
    "segment_summary": ["prescriptions"],
    "public_feature_importance": ["pharma_sales"],
    "rep_scorecard": ["rep_activity"],
    "territory_kpis": ["pharma_sales", "territories"],
    "promotion_kpis": ["promotion_campaigns"],
}


def publish_analytics(
    spark: SparkSession, data_dir: str, tables: dict[str, Callable[[], DataFrame]], warehouse_dir: str
) -> DataFrame:
    """Replace the derived warehouse tables by ``tables``; one without its raw inputs is reported as missing."""
    raw = RawTables(spark, data_dir)
    there = {name: make for name, make in tables.items() if all(raw.exists(t) for t in ANALYTICS_INPUTS[name])}
    return warehouse.publish_tables(spark, there, warehouse_dir, "replace", warehouse.ANALYTICS_ORDER)


def reconcile_loaded_counts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean, load the warehouse from the cleaned tables, then compare the two sides' row counts.

    The source side is every cleaned table the run produced, the drug
    reference included; the target side is every warehouse table.
    """
    clean_dir = os.path.join(out_dir, "clean")
    report = clean_raw_tables(spark, data_dir, clean_dir)
    cleaned = StoredTables(spark, clean_dir)
    wh = os.path.join(out_dir, "warehouse")
    ref_path = os.path.join(clean_dir, "drug_reference")
    source = report.select("table_name", report["rows_out"].alias("rows"))
    if RawTables(spark, data_dir).exists("drug_label_pages"):
        ref = stage(spark, ref_path, lambda: drug_reference(spark, data_dir))
        source = source.unionByName(quality.table_counts({"drug_reference": ref}).selectExpr("tbl as table_name", "cnt as rows"))
    load_warehouse(spark, data_dir, wh, "replace", cleaned)
    target = warehouse.warehouse_counts(spark, wh, warehouse.LOAD_ORDER)
    return quality.reconcile_counts(source, target)


def nightly_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, forecast_settings=None) -> DataFrame:
    """Cleaning, feature building, segmentation and forecasting, in order, each stage resumable.

    Returns one row per stage: stage, rows and path of its main output.  Without ``out_dir`` the run has the
    folder of its input files, so a run that stopped goes on with its next stage when it is called again.
    """
    if out_dir is None:
        inputs = [table_path(data_dir, name) for name in BASE_TABLES]
        out_dir = input_run_dir(spark, "nightly_model_run", inputs, forecast_settings)
    clean_dir = os.path.join(out_dir, "clean")
    clean_raw_tables(spark, data_dir, clean_dir)
    t = StoredTables(spark, clean_dir)
    demand = stage(spark, os.path.join(out_dir, "demand_features"), lambda: features.demand_features(t.pharma_sales))
    rfm = stage(spark, os.path.join(out_dir, "hcp_rfm_features"), lambda: features.rfm_features(t.prescriptions, t.hcp_master))
    stage(
        spark,
        os.path.join(out_dir, "rep_features"),
        lambda: features.rep_features(t.rep_activity, t.prescriptions, t.hcp_master),
    )
    seg_dir = os.path.join(out_dir, "segmentation")
    if not is_complete(spark, os.path.join(seg_dir, models.LAST_SEGMENTATION_OUTPUT)):
        models.run_segmentation(spark, data_dir, seg_dir, rfm=rfm)
    fc_dir = os.path.join(out_dir, "forecast")
    if not is_complete(spark, os.path.join(fc_dir, models.LAST_FORECAST_OUTPUT)):
        models.run_forecast(spark, data_dir, "series", fc_dir, forecast_settings or forecasting.TreeSettings(), demand=demand)
    outputs = [
        ("clean", os.path.join(clean_dir, "pharma_sales")),
        ("demand_features", os.path.join(out_dir, "demand_features")),
        ("hcp_rfm_features", os.path.join(out_dir, "hcp_rfm_features")),
        ("rep_features", os.path.join(out_dir, "rep_features")),
        ("segmentation", os.path.join(seg_dir, "hcp_segments")),
        ("forecast", os.path.join(fc_dir, "demand_forecasts")),
    ]
    counts = [spark.read.parquet(p).groupBy().count().selectExpr(f"'{s}' as stage", "count as rows", f"'{p}' as path") for s, p in outputs]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
