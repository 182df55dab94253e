"""Declared schemas of the raw tables as delivered and of the cleaned tables.

Raw tables carry dates as text; money is decimal; ``line_no`` is a row's
position in its delivered file and defines "first" wherever a rule keeps the
first row of a key.
"""

from pyspark.sql.types import StructType

RAW_DDL = {
    "territories": (
        "territory_id string, territory_name string, region string, state_coverage string, "
        "assigned_rep_count int, target_hcp_count int, annual_quota decimal(14,2), line_no bigint"
    ),
    "hcp_master": (
        "hcp_id string, first_name string, last_name string, specialty string, tier string, "
        "years_experience int, hospital_affiliation string, city string, state string, "
        "territory_id string, npi_number bigint, line_no bigint"
    ),
    "pharma_sales": (
        "sale_date string, drug_name string, territory_id string, units_sold int, "
        "unit_price decimal(10,2), revenue decimal(14,2), loaded_at timestamp_ntz"
    ),
    "prescriptions": (
        "prescription_id string, hcp_id string, drug_name string, therapeutic_class string, "
        "prescription_date string, quantity int, unit_price decimal(10,2), total_value decimal(14,2), "
        "line_no bigint"
    ),
    "rep_activity": (
        "rep_id string, rep_name string, territory_id string, hcp_id string, activity_type string, "
        "activity_date string, duration_minutes int, samples_left int, outcome string, "
        "loaded_at timestamp_ntz, line_no bigint"
    ),
    "sales_reps": "rep_id string, role string, hire_date string, line_no bigint",
    "promotion_campaigns": (
        "campaign_id string, campaign_name string, drug_name string, channel string, "
        "start_date string, end_date string, budget decimal(14,2), hcps_targeted int, "
        "hcps_reached int, prescriptions_before int, prescriptions_after int, "
        "revenue_before decimal(14,2), revenue_after decimal(14,2)"
    ),
    "drug_label_pages": "page_no int, fetched_at timestamp_ntz, body string",
    "atc_sales_wide": (
        "datum string, M01AB double, M01AE double, N02BA double, N02BE double, N05B double, "
        "N05C double, R03 double, R06 double"
    ),
}

CLEAN_DDL = {
    "pharma_sales": (
        "sale_date date, drug_name string, territory_id string, units_sold int, "
        "unit_price decimal(10,2), revenue decimal(14,2)"
    ),
    "hcp_master": (
        "hcp_id string, first_name string, last_name string, specialty string, tier string, "
        "years_experience int, hospital_affiliation string, city string, state string, "
        "territory_id string, npi_number bigint"
    ),
    "territories": (
        "territory_id string, territory_name string, region string, state_coverage string, "
        "assigned_rep_count int, target_hcp_count int, annual_quota decimal(14,2)"
    ),
    "rep_activity": (
        "rep_id string, rep_name string, territory_id string, hcp_id string, activity_type string, "
        "activity_date date, duration_minutes int, samples_left int, outcome string, line_no bigint"
    ),
    "prescriptions": (
        "prescription_id string, hcp_id string, drug_name string, therapeutic_class string, "
        "prescription_date date, quantity int, unit_price decimal(10,2), total_value decimal(14,2)"
    ),
    "promotion_campaigns": (
        "campaign_id string, campaign_name string, drug_name string, channel string, "
        "start_date date, end_date date, budget decimal(14,2), hcps_targeted int, hcps_reached int, "
        "prescriptions_before int, prescriptions_after int, revenue_before decimal(14,2), "
        "revenue_after decimal(14,2)"
    ),
    "drug_reference": (
        "brand_name string, generic_name string, manufacturer string, product_type string, "
        "route string, pharm_class string"
    ),
}

# The six raw tables that cleaning covers, parents before children.
BASE_TABLES = (
    "territories",
    "hcp_master",
    "pharma_sales",
    "rep_activity",
    "prescriptions",
    "promotion_campaigns",
)


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def clean_schema(name: str) -> StructType:
    return StructType.fromDDL(CLEAN_DDL[name])


def columns(ddl: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(ddl).fields]
