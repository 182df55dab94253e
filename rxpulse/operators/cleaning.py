"""Cleaning of the six raw tables.

Each function takes the raw DataFrame and returns the cleaned one.  Order of
steps matters: deduplication runs before validation, so a bad first copy of a
key removes that key.  Text is kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import clip_between, clip_low, first_by_order, iso_date
from rxpulse.schemas import CLEAN_DDL, columns

SALES_SOURCE_COLUMNS = ["sale_date", "drug_name", "territory_id", "units_sold", "unit_price", "revenue"]
ACTIVITY_SOURCE_COLUMNS = [
    "rep_id",
    "rep_name",
    "territory_id",
    "hcp_id",
    "activity_type",
    "activity_date",
    "duration_minutes",
    "samples_left",
    "outcome",
]


def clean_sales_rows(raw: DataFrame, *others: str) -> DataFrame:
    """Row-wise part of sales cleaning (steps 2-4), for rows already deduplicated; ``others`` are kept as they are."""
    return (
        raw.filter(F.col("drug_name").isNotNull() & F.col("revenue").isNotNull())
        .withColumn("sale_date", iso_date("sale_date"))
        .filter(F.col("sale_date").isNotNull())
        .select(
            "sale_date",
            "drug_name",
            "territory_id",
            clip_low("units_sold", 0, "int").alias("units_sold"),
            "unit_price",
            clip_low("revenue", 0, "decimal(14,2)").alias("revenue"),
            *others,
        )
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Whole-row dedup on the six source columns, drop NULL drug or revenue,
    drop unusable dates, clip negative revenue and units at 0."""
    return clean_sales_rows(raw.select(*SALES_SOURCE_COLUMNS).dropDuplicates())


def clean_hcps(raw: DataFrame) -> DataFrame:
    """First row per hcp_id by line_no; experience into [0, 60]; fill specialty and tier."""
    first = first_by_order(raw, "hcp_id")
    return first.select(
        "hcp_id",
        "first_name",
        "last_name",
        F.coalesce("specialty", F.lit("General Practice")).alias("specialty"),
        F.coalesce("tier", F.lit("Tier 3")).alias("tier"),
        clip_between("years_experience", 0, 60, "int").alias("years_experience"),
        "hospital_affiliation",
        "city",
        "state",
        "territory_id",
        "npi_number",
    )


def clean_hcp_rows(rows: DataFrame) -> DataFrame:
    """Row-wise part of prescriber cleaning, keeping line_no (for incremental merges)."""
    return rows.select(
        "hcp_id",
        "first_name",
        "last_name",
        F.coalesce("specialty", F.lit("General Practice")).alias("specialty"),
        F.coalesce("tier", F.lit("Tier 3")).alias("tier"),
        clip_between("years_experience", 0, 60, "int").alias("years_experience"),
        "hospital_affiliation",
        "city",
        "state",
        "territory_id",
        "npi_number",
        "line_no",
    )


def clean_territories(raw: DataFrame) -> DataFrame:
    """First row per territory_id by line_no; clip negative quota and rep count at 0."""
    first = first_by_order(raw, "territory_id")
    return first.select(
        "territory_id",
        "territory_name",
        "region",
        "state_coverage",
        clip_low("assigned_rep_count", 0, "int").alias("assigned_rep_count"),
        "target_hcp_count",
        clip_low("annual_quota", 0, "decimal(14,2)").alias("annual_quota"),
    )


def clean_activity_rows(records: DataFrame) -> DataFrame:
    """Row-wise part of activity cleaning (steps 2-4) on deduplicated records."""
    return (
        records.withColumn("activity_date", iso_date("activity_date"))
        .filter(F.col("activity_date").isNotNull() & F.col("rep_id").isNotNull())
        .select(
            "rep_id",
            "rep_name",
            "territory_id",
            "hcp_id",
            "activity_type",
            "activity_date",
            clip_between("duration_minutes", 0, 480, "int").alias("duration_minutes"),
            clip_low("samples_left", 0, "int").alias("samples_left"),
            "outcome",
            "line_no",
        )
    )


def clean_activity(raw: DataFrame) -> DataFrame:
    """Collapse records equal in the nine source columns (keeping the lowest
    line_no), parse the date, drop rows without date or rep, bound duration,
    clip negative samples."""
    records = raw.groupBy(*ACTIVITY_SOURCE_COLUMNS).agg(F.min("line_no").alias("line_no"))
    return clean_activity_rows(records)


def clean_prescriptions(raw: DataFrame) -> DataFrame:
    """First row per id before any check; drop rows lacking date, HCP or drug;
    quantity floored at 1; total_value recomputed as quantity × unit_price."""
    first = first_by_order(raw, "prescription_id")
    parsed = first.withColumn("prescription_date", iso_date("prescription_date")).filter(
        F.col("prescription_date").isNotNull() & F.col("hcp_id").isNotNull() & F.col("drug_name").isNotNull()
    )
    qty = clip_low("quantity", 1, "int")
    return parsed.select(
        "prescription_id",
        "hcp_id",
        "drug_name",
        "therapeutic_class",
        "prescription_date",
        qty.alias("quantity"),
        "unit_price",
        (qty.cast("decimal(10,0)") * F.col("unit_price")).try_cast("decimal(14,2)").alias("total_value"),
    )


def clean_promotions(raw: DataFrame) -> DataFrame:
    """Parse both dates without dropping rows; clip negative budget at 0;
    reached = least(reached, targeted), skipping a NULL side."""
    return raw.select(
        "campaign_id",
        "campaign_name",
        "drug_name",
        "channel",
        iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"),
        clip_low("budget", 0, "decimal(14,2)").alias("budget"),
        "hcps_targeted",
        F.least("hcps_reached", "hcps_targeted").alias("hcps_reached"),
        "prescriptions_before",
        "prescriptions_after",
        "revenue_before",
        "revenue_after",
    )


CLEANERS = {
    "pharma_sales": clean_sales,
    "hcp_master": clean_hcps,
    "territories": clean_territories,
    "rep_activity": clean_activity,
    "prescriptions": clean_prescriptions,
    "promotion_campaigns": clean_promotions,
}


def cleaned_columns(name: str) -> list[str]:
    return columns(CLEAN_DDL[name])
