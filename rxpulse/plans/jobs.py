"""Runnable jobs: one function per report or table, each taking a Spark
session and the folder holding the raw tables, and returning the result as a
DataFrame (lazy unless the job must write tables on the way)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxpulse.operators import (
    arrivals,
    attribution,
    cleaning,
    executive,
    features,
    kpis,
    market,
    measures,
    quality,
    reps,
    response,
    rollups,
    segmentation,
)
from rxpulse.plans import batch, models
from rxpulse.sources import labels, wide_sales
from rxpulse.plans.context import CleanTables
from rxpulse.schemas import BASE_TABLES
from rxpulse.sources.tables import RawTables
from rxpulse.storage import materialize, run_dir

# Cleaning


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales: repeats collapsed, rows without drug, revenue or a valid date dropped, negatives clipped."""
    return cleaning.clean_sales(RawTables(spark, data_dir).pharma_sales)


def clean_hcps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescriber master: first row per HCP, experience bounded, specialty and tier filled."""
    return cleaning.clean_hcps(RawTables(spark, data_dir).hcp_master)


def clean_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned territories: first row per territory, negative quota and rep counts clipped."""
    return cleaning.clean_territories(RawTables(spark, data_dir).territories)


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rep activity: repeated records collapsed, rows without date or rep dropped, bounds applied."""
    return cleaning.clean_activity(RawTables(spark, data_dir).rep_activity)


def clean_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescriptions: first row per id, incomplete rows dropped, quantity floored, value recomputed."""
    return cleaning.clean_prescriptions(RawTables(spark, data_dir).prescriptions)


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned campaigns: dates parsed, negative budgets clipped, reached capped at targeted."""
    return cleaning.clean_promotions(RawTables(spark, data_dir).promotion_campaigns)


# Warehouse KPIs


def sales_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row sales summary for the executive page."""
    return kpis.sales_scorecard(CleanTables(spark, data_dir).pharma_sales)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and units with growth against the previous month with sales."""
    return kpis.monthly_growth(CleanTables(spark, data_dir).pharma_sales)


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each month by the month it was delivered in, and the share known by then."""
    return arrivals.late_sales_restatement(RawTables(spark, data_dir).pharma_sales)


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, share and rank of every brand as stored."""
    return kpis.brand_share(CleanTables(spark, data_dir).pharma_sales)


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window revenue of every territory against its annual quota, with gap, % and band."""
    t = CleanTables(spark, data_dir)
    return kpis.quota_attainment(t.sales_between(kpis.DEFAULT_START, kpis.DEFAULT_END), t.territories)


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, prescriptions, prescribers, activities and active reps of every territory."""
    t = CleanTables(spark, data_dir)
    return kpis.territory_scorecard(t.territories, t.pharma_sales, t.hcp_master, t.prescriptions, t.rep_activity)


def territory_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription value and count per master HCP of every territory."""
    t = CleanTables(spark, data_dir)
    return kpis.territory_efficiency(t.territories, t.hcp_master, t.prescriptions)


def specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers, prescriptions and value per territory and specialty, with share and rank."""
    t = CleanTables(spark, data_dir)
    return kpis.specialty_mix(t.hcp_master, t.prescriptions)


def target_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engaged HCPs of every territory against its target count."""
    t = CleanTables(spark, data_dir)
    return kpis.target_penetration(t.territories, t.rep_activity)


def rep_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, coverage, duration, call mix and positive rate per rep, name and territory."""
    return kpis.rep_productivity(CleanTables(spark, data_dir).rep_activity)


def rep_territory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep activity beside its territory's windowed sales and all-time prescription value."""
    t = CleanTables(spark, data_dir)
    sales = t.sales_between(kpis.DEFAULT_START, kpis.DEFAULT_END)
    return kpis.rep_territory_value(t.rep_activity, sales, t.hcp_master, t.prescriptions)


def sample_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Drop events, samples and positive rate per rep."""
    return kpis.sample_efficiency(CleanTables(spark, data_dir).rep_activity)


def rep_hcp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its territory's master HCPs each rep touched."""
    t = CleanTables(spark, data_dir)
    return kpis.rep_hcp_coverage(t.rep_activity, t.hcp_master)


def contact_prescription_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions of touched prescribers in the 30 days before and after rep contacts, per rep and activity type."""
    t = CleanTables(spark, data_dir)
    return response.contact_prescription_response(t.rep_activity, t.prescriptions)


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after prescriptions and revenue, lift and ROI per campaign."""
    return kpis.campaign_lift(CleanTables(spark, data_dir).promotion_campaigns)


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign totals, ROI and mean reach rate per channel."""
    return kpis.channel_roi(CleanTables(spark, data_dir).promotion_campaigns)


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and incremental revenue per reached HCP, and reach rate, per campaign."""
    return kpis.campaign_efficiency(CleanTables(spark, data_dir).promotion_campaigns)


# Executive, territory and promotion KPI tables


def average_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month-over-month revenue growth over a gap-free calendar, as one percentage."""
    return executive.average_growth(CleanTables(spark, data_dir).pharma_sales)


def territory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory KPI table: totals, attainment, dense rank, share and untapped quota."""
    t = CleanTables(spark, data_dir)
    return executive.territory_kpis(t.pharma_sales, t.territories)


def promotion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion KPI table: lift, uplift, ROI, cost per extra prescription, reach and ROI rank."""
    return executive.promotion_kpis(CleanTables(spark, data_dir).promotion_campaigns)


# Dashboard measures


def sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sales measures per month and territory, with monthly totals."""
    return measures.sales_measures(CleanTables(spark, data_dir).pharma_sales)


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change against the previous calendar month, every month of the calendar."""
    return measures.revenue_mom(CleanTables(spark, data_dir).pharma_sales)


def brand_share_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drug's share of its territory's revenue."""
    return measures.brand_share_measure(CleanTables(spark, data_dir).pharma_sales)


def territory_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard territory measures: Rx value and count, HCPs, value per HCP, penetration."""
    t = CleanTables(spark, data_dir)
    return measures.territory_measures(t.territories, t.hcp_master, t.prescriptions, t.rep_activity)


def activity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard field-activity measures per territory."""
    return measures.activity_measures(CleanTables(spark, data_dir).rep_activity)


def sample_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sample measures per rep."""
    return measures.sample_measures(CleanTables(spark, data_dir).rep_activity)


def coverage_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct HCPs touched over master HCP rows, per rep and territory."""
    t = CleanTables(spark, data_dir)
    return measures.coverage_measure(t.rep_activity, t.hcp_master)


def promotion_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard promotion measures per channel, as ratios of sums."""
    return measures.promotion_measures(CleanTables(spark, data_dir).promotion_campaigns)


# Data quality and profiling


def _cleaned(t: CleanTables, names) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in names}


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw table present, repeats included."""
    raw = RawTables(spark, data_dir)
    names = list(BASE_TABLES) + ["drug_label_pages", "atc_sales_wide"]
    return quality.table_counts({n: getattr(raw, n) for n in names if raw.exists(n)})


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows on five foreign keys of the cleaned tables."""
    t = CleanTables(spark, data_dir)
    return quality.orphan_counts(_cleaned(t, BASE_TABLES))


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct missing keys on seven relationships, PASS or FAIL; also writes table counts."""
    t = CleanTables(spark, data_dir)
    tables = _cleaned(t, BASE_TABLES)
    counts = quality.table_counts(tables)
    counts.write.mode("overwrite").parquet(run_dir(spark, "validate_warehouse") + "/table_counts")
    return quality.orphan_keys(tables)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared key, unique, not-null and length rules of the raw tables."""
    raw = RawTables(spark, data_dir)
    return quality.constraint_violations({n: getattr(raw, n) for n in BASE_TABLES})


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains and frequencies of the categorical columns of the cleaned tables."""
    return quality.value_counts(_cleaned(CleanTables(spark, data_dir), BASE_TABLES))


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of each fact table."""
    t = CleanTables(spark, data_dir)
    return quality.date_ranges(t.pharma_sales, t.prescriptions, t.rep_activity)


def territory_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master HCPs and reps (by first territory) per territory."""
    t = CleanTables(spark, data_dir)
    return quality.territory_headcount(t.hcp_master, t.rep_activity)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per observed month with % change from the previous observed month."""
    return quality.revenue_by_month(CleanTables(spark, data_dir).pharma_sales)


def revenue_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per territory with its share of all revenue."""
    return quality.revenue_by_territory(CleanTables(spark, data_dir).pharma_sales)


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, mean and highest unit price per drug, to whole units."""
    return quality.price_ranges(CleanTables(spark, data_dir).pharma_sales)


def rep_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, median and maximum across reps of activities, HCPs and positive rate."""
    return quality.rep_variation(CleanTables(spark, data_dir).rep_activity)


def hcp_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of master HCP rows that reps have touched."""
    t = CleanTables(spark, data_dir)
    return quality.hcp_penetration(t.rep_activity, t.hcp_master)


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUCCESS / NEUTRAL / FAILED per campaign by revenue ROI; also writes counts per status."""
    out = quality.campaign_outcomes(CleanTables(spark, data_dir).promotion_campaigns)
    quality.campaign_status_counts(out).write.mode("overwrite").parquet(
        run_dir(spark, "campaign_outcomes") + "/status_counts"
    )
    return out


# Features


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units, revenue, transactions and mean price per drug and territory."""
    return features.monthly_demand(CleanTables(spark, data_dir).pharma_sales)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar of the sales dates with month, quarter and year attributes."""
    return features.date_dimension(CleanTables(spark, data_dir).pharma_sales)


def build_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the demand feature table for the forecaster."""
    out = features.demand_features(CleanTables(spark, data_dir).pharma_sales)
    return materialize(out, run_dir(spark, "build_demand_features") + "/demand_features")


def demand_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand features whose rolling statistics, price and transactions use earlier rows only."""
    return features.demand_features(CleanTables(spark, data_dir).pharma_sales, leak_free=True)


def build_hcp_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns recency, frequency and monetary features per prescribing HCP."""
    t = CleanTables(spark, data_dir)
    out = features.rfm_features(t.prescriptions, t.hcp_master)
    return materialize(out, run_dir(spark, "build_hcp_rfm_features") + "/hcp_rfm_features")


def build_rep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the twenty features per rep."""
    t = CleanTables(spark, data_dir)
    out = features.rep_features(t.rep_activity, t.prescriptions, t.hcp_master)
    return materialize(out, run_dir(spark, "build_rep_features") + "/rep_features")


# Rep scoring


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep scorecard over rep features written once to the shared folder.

    Scoring reads the feature table three times (bounds, rows, quartiles);
    reading a stored table avoids recomputing the features from the facts
    each time.
    """
    t = CleanTables(spark, data_dir)
    rep_features = materialize(
        features.rep_features(t.rep_activity, t.prescriptions, t.hcp_master),
        run_dir(spark, "rep_scorecard") + "/rep_features",
    )
    return reps.score_reps(rep_features)


def score_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the rep scorecard; also writes the top/bottom comparison and summary."""
    out = run_dir(spark, "score_sales_reps")
    card = materialize(_scorecard(spark, data_dir), out + "/rep_scorecard")
    reps.top_vs_bottom(card).write.mode("overwrite").parquet(out + "/top_vs_bottom")
    reps.rep_summary(card).write.mode("overwrite").parquet(out + "/rep_summary")
    return card


def top_vs_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six metrics averaged over the five best and five worst reps."""
    return reps.top_vs_bottom(_scorecard(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep counts in twenty equal-width productivity score bins."""
    return reps.score_histogram(_scorecard(spark, data_dir))


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reps with the highest productivity scores."""
    return reps.rep_leaderboard(_scorecard(spark, data_dir))


def rep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the rep scorecard."""
    return reps.rep_summary(_scorecard(spark, data_dir))


# Segmentation


def segment_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters prescribers into five named segments; writes segments, summary, metrics and model."""
    run = models.run_segmentation(spark, data_dir)
    return run.hcp_segments.select("hcp_id", "cluster", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment counts, means, revenue and shares of the prescriber segmentation."""
    run = models.run_segmentation(spark, data_dir)
    return spark.read.parquet(run.out_dir + "/segment_summary")


def territory_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The territory dashboard page with a row per territory, per region and overall."""
    t = CleanTables(spark, data_dir)
    return measures.territory_page_totals(t.territories, t.hcp_master, t.pharma_sales, t.prescriptions, t.rep_activity)


def segment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard segment measures over the written segment table."""
    return measures.segment_measures(models.run_segmentation(spark, data_dir).hcp_segments)


def segment_spotlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions and At Risk figures per territory over the written segment table."""
    return measures.segment_spotlight(models.run_segmentation(spark, data_dir).hcp_segments)


def segment_rx_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription value and mean per prescription by segment and drug."""
    segments = models.run_segmentation(spark, data_dir).hcp_segments
    return measures.segment_rx_drilldown(segments, CleanTables(spark, data_dir).prescriptions)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the five-segment clustering."""
    run = models.run_segmentation(spark, data_dir)
    seg = run.segmentation
    return segmentation.silhouette(seg.segments, segmentation.scaled_columns(seg.scaled))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of the best k-means fit for k from 2 to 9."""
    t = CleanTables(spark, data_dir)
    rfm = materialize(features.rfm_features(t.prescriptions, t.hcp_master), run_dir(spark, "k_sweep") + "/rfm")
    scaled = segmentation.standardize_features(rfm)
    return materialize(segmentation.k_sweep(scaled), run_dir(spark, "k_sweep") + "/k_sweep")


# Forecasting


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the demand model, scores the holdout of the last series; writes all forecast outputs."""
    return models.run_forecast(spark, data_dir, "series").demand_forecasts


def forecast_demand_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """As forecast_demand with the latest months held out."""
    return models.run_forecast(spark, data_dir, "time").demand_forecasts


def forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue of every drug and territory for the three months after the last one with sales."""
    sales = CleanTables(spark, data_dir).pharma_sales
    return batch.forecast_next_months(spark, sales, run_dir(spark, "forecast_next_months"))


def forecast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasted revenue and units per territory and the holdout variance to actuals."""
    run = models.run_forecast(spark, data_dir, "series")
    return measures.forecast_measures(run.territory_forecasts, run.demand_forecasts)


# Sources


def ingest_drug_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the brand reference table flattened from the label pages."""
    ref = batch.drug_reference(spark, data_dir)
    return materialize(ref, run_dir(spark, "ingest_drug_labels") + "/drug_reference")


def unpivot_atc_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sales rows from the wide daily drug-class table."""
    return wide_sales.unpivot_sales(RawTables(spark, data_dir).atc_sales_wide)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the drug reference and cleaned tables into a new warehouse folder, parents first."""
    return batch.load_warehouse(spark, data_dir, run_dir(spark, "load_warehouse"))


def reconcile_loaded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans, loads and compares source with warehouse row counts."""
    return batch.reconcile_loaded_counts(spark, data_dir, run_dir(spark, "reconcile_loaded_counts"))


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans and writes all raw tables present; rows in and out per table."""
    return batch.clean_raw_tables(spark, data_dir, run_dir(spark, "clean_raw_tables"))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw rows that cleaning drops, with their reason; rejected rows per table and reason."""
    return batch.quarantine_rejected_rows(spark, data_dir, run_dir(spark, "quarantine_rejected_rows"))


def publish_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads feature, model and KPI tables into a new warehouse after the base tables; rows and status per table."""
    out = run_dir(spark, "publish_analytics_tables")
    batch.load_warehouse(spark, data_dir, out + "/warehouse")
    return batch.publish_analytics(spark, data_dir, analytics_tables(spark, data_dir, out), out + "/warehouse")


def analytics_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The tables derived from the base tables, each as written by the job that makes it."""

    def kpi_table(name: str) -> DataFrame:
        batch.compute_kpi_tables(spark, CleanTables(spark, data_dir), out_dir + "/kpis")
        return spark.read.parquet(f"{out_dir}/kpis/{name}")

    return {
        "demand_features": lambda: build_demand_features(spark, data_dir),
        "hcp_rfm_features": lambda: build_hcp_rfm_features(spark, data_dir),
        "rep_features": lambda: build_rep_features(spark, data_dir),
        "demand_forecasts": lambda: forecast_demand(spark, data_dir),
        "territory_forecasts": lambda: territory_forecasts(spark, data_dir),
        "hcp_segments": lambda: models.run_segmentation(spark, data_dir).hcp_segments,
        "segment_summary": lambda: segment_summary(spark, data_dir),
        "public_feature_importance": lambda: feature_importance(spark, data_dir),
        "rep_scorecard": lambda: score_sales_reps(spark, data_dir),
        "territory_kpis": lambda: kpi_table("territory_kpis"),
        "promotion_kpis": lambda: kpi_table("promotion_kpis"),
    }


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned tables and the dashboard's model outputs as CSV and checks that they read back unchanged."""
    out = run_dir(spark, "export_dashboard_csv")
    batch.clean_raw_tables(spark, data_dir, out + "/clean")
    tables = batch.StoredTables(spark, out + "/clean")
    sources = {name: getattr(tables, name) for name in BASE_TABLES if tables.exists(name)}
    forecasts = models.run_forecast(spark, data_dir)
    sources["hcp_segments"] = models.run_segmentation(spark, data_dir).hcp_segments
    sources["demand_forecasts"] = forecasts.demand_forecasts
    sources["territory_forecasts"] = forecasts.territory_forecasts
    return batch.export_csv(spark, sources, out + "/csv")


def compute_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the executive, territory and promotion KPI tables; returns the executive row."""
    return batch.compute_kpi_tables(spark, CleanTables(spark, data_dir), run_dir(spark, "compute_kpi_tables"))


def nightly_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning, features, segmentation and forecasting as one resumable run; rows per stage."""
    return batch.nightly_run(spark, data_dir)


# Sketches and rollups


def approx_hcps_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct HCPs touched per month and territory (HyperLogLog++)."""
    return rollups.approx_hcps_touched(CleanTables(spark, data_dir).rep_activity)


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate unit price quartiles per drug within a 0.1% rank error."""
    return rollups.approx_unit_price_quantiles(CleanTables(spark, data_dir).pharma_sales)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units over region, territory and quarter with subtotals and a grand total."""
    t = CleanTables(spark, data_dir)
    return rollups.sales_rollup(t.pharma_sales, t.territories)


def kpi_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's sanity rules over the computed reports, passed or failed."""
    t = CleanTables(spark, data_dir)
    segments = models.run_segmentation(spark, data_dir).hcp_segments
    return quality.kpi_invariants(
        target_penetration=kpis.target_penetration(t.territories, t.rep_activity),
        campaign_efficiency=kpis.campaign_efficiency(t.promotion_campaigns),
        activity=t.rep_activity,
        brand_share=kpis.brand_share(t.pharma_sales),
        territory_kpis=executive.territory_kpis(t.pharma_sales, t.territories),
        channel_roi=kpis.channel_roi(t.promotion_campaigns),
        campaign_lift=kpis.campaign_lift(t.promotion_campaigns),
        segments=segments,
    )


# Model outputs as reports


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the demand model, in percent."""
    return spark.read.parquet(models.run_forecast(spark, data_dir, "series").out_dir + "/feature_importance")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy metrics of the demand model."""
    return models.run_forecast(spark, data_dir, "series").metrics


def territory_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units and revenue per territory from each series' latest month."""
    return models.run_forecast(spark, data_dir, "series").territory_forecasts


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """k, silhouette, prescriber total and counts per segment of the segmentation."""
    out_dir = models.run_segmentation(spark, data_dir).out_dir
    return spark.read.schema(segmentation.METRICS_SCHEMA).json(out_dir + "/metrics")


def campaign_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of campaigns per outcome status."""
    return quality.campaign_status_counts(quality.campaign_outcomes(CleanTables(spark, data_dir).promotion_campaigns))


def campaign_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each campaign's drug during the campaign against the same span before it."""
    t = CleanTables(spark, data_dir)
    return kpis.campaign_window_sales(t.pharma_sales, t.promotion_campaigns)


def territory_rx_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prescription value and count per territory, with growth."""
    t = CleanTables(spark, data_dir)
    return kpis.territory_rx_trend(t.prescriptions, t.hcp_master)


def hcp_engagement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory, the top prescribers by value that reps have not touched in 90 days."""
    t = CleanTables(spark, data_dir)
    return kpis.hcp_engagement_gaps(t.prescriptions, t.rep_activity, t.hcp_master)


def manufacturer_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every manufacturer, with its share and rank within the drug class."""
    t = CleanTables(spark, data_dir)
    return market.manufacturer_market_share(t.pharma_sales, labels.label_candidates(t.raw.drug_label_pages))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each territory and month against a year earlier, split into volume, price and assortment."""
    return market.explain_revenue_change(CleanTables(spark, data_dir).pharma_sales)


def underperforming_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories that miss their annual quota although their reps are more active than most."""
    t = CleanTables(spark, data_dir)
    return market.underperforming_territories(t.territories, t.pharma_sales, t.rep_activity)


def attribute_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales divided equally among the campaigns that ran for the drug on the day."""
    t = CleanTables(spark, data_dir)
    return attribution.attribute_campaign_revenue(t.pharma_sales, t.promotion_campaigns)


def rep_tenure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activities and positive rate of every rep by months since hire."""
    t = CleanTables(spark, data_dir)
    return reps.rep_tenure_trend(t.rep_activity, t.raw.sales_reps)
