"""Warehouse KPI queries: executive, territory, rep and promotion reports.

Inputs are cleaned tables.  Facts are aggregated to the join grain before
they meet (sales and reps share no key but territory), which keeps joins
free of fan-out and shrinks every shuffle to a per-key summary.  Windows
without a partition run only on small aggregates (months, brands).
Money sums are exact decimals; percentages are rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import attach_row, dec_mean, dec_ratio, pct

MONEY = "decimal(38,2)"
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2026, 1, 1)


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def sales_scorecard(sales: DataFrame) -> DataFrame:
    """One row: revenue, units, transactions, distinct territories and brands, mean unit price."""
    return sales.agg(
        _money_sum("revenue").alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.count(F.lit(1)).alias("sales_transactions"),
        F.countDistinct("territory_id").alias("active_territories"),
        F.countDistinct("drug_name").alias("active_brands"),
        dec_mean("unit_price", 2).cast("decimal(16,2)").alias("avg_unit_price"),
    )


def _growth_pct(cur, prev) -> F.Column:
    return F.when(prev != 0, dec_ratio(cur - prev, prev, 2, 100))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue and units with growth against the previous month that has sales."""
    monthly = sales.groupBy(F.trunc("sale_date", "month").alias("sales_month")).agg(
        _money_sum("revenue").alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
    )
    w = Window.orderBy("sales_month")
    prev_rev = F.lag("revenue").over(w)
    prev_units = F.lag("units_sold").over(w)
    return monthly.select(
        "sales_month",
        "revenue",
        "units_sold",
        _growth_pct(F.col("revenue"), prev_rev).alias("revenue_mom_growth_pct"),
        _growth_pct(F.col("units_sold"), prev_units).alias("units_mom_growth_pct"),
    )


def brand_share(sales: DataFrame) -> DataFrame:
    """Revenue per brand as stored, its share of all revenue and its rank (ties share, gaps)."""
    per_brand = sales.groupBy("drug_name").agg(F.sum("revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return per_brand.select(
        "drug_name",
        F.col("_rev").cast(MONEY).alias("revenue"),
        pct(F.col("_rev"), total).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.col("_rev").desc())).alias("revenue_rank"),
    )


def quota_attainment(
    sales: DataFrame, territories: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Every territory's revenue in [start, end) against its annual quota, with gap, % and band."""
    window_rev = (
        sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
        .groupBy("territory_id")
        .agg(F.sum("revenue").alias("_rev"))
    )
    t = territories.join(window_rev, "territory_id", "left")
    actual = F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY)
    quota = F.col("annual_quota")
    band = (
        F.when(quota.isNull(), "Below Quota")
        .when(actual >= quota, "At/Above Quota")
        .when(actual >= quota * F.lit(0.9).cast("decimal(2,1)"), "Near Quota")
        .otherwise("Below Quota")
    )
    return t.select(
        "territory_id",
        "territory_name",
        "region",
        actual.alias("actual_revenue"),
        "annual_quota",
        (actual - quota).cast(MONEY).alias("quota_gap"),
        pct(actual, quota).alias("quota_attainment_pct"),
        band.alias("attainment_band"),
    )


def rx_by_hcp(rx: DataFrame) -> DataFrame:
    """Prescription value and count per hcp_id; combines map-side before the shuffle."""
    return rx.groupBy("hcp_id").agg(
        F.sum("total_value").alias("rx_value"), F.count(F.lit(1)).alias("rx_count")
    )


def rx_by_territory(rx: DataFrame, hcps: DataFrame) -> DataFrame:
    """Prescription value and count per master territory of the prescribing HCP.

    Prescriptions are first reduced to one row per HCP, so the join to the
    prescriber dimension moves one row per HCP rather than one per prescription.
    """
    return (
        rx_by_hcp(rx)
        .join(hcps.select("hcp_id", "territory_id"), "hcp_id")
        .groupBy("territory_id")
        .agg(F.sum("rx_value").alias("rx_value"), F.sum("rx_count").alias("rx_count"))
    )


def hcps_by_territory(hcps: DataFrame) -> DataFrame:
    return hcps.groupBy("territory_id").agg(F.count(F.lit(1)).alias("hcp_count"))


def territory_scorecard(
    territories: DataFrame, sales: DataFrame, hcps: DataFrame, rx: DataFrame, activity: DataFrame
) -> DataFrame:
    """Every territory with sales, prescriptions, prescribers, activities and active reps (0 if absent)."""
    s = sales.groupBy("territory_id").agg(
        F.sum("revenue").alias("_rev"), F.sum("units_sold").alias("_units")
    )
    r = rx_by_territory(rx, hcps)
    h = hcps_by_territory(hcps)
    a = activity.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("_acts"), F.countDistinct("rep_id").alias("_reps")
    )
    t = (
        territories.select("territory_id", "territory_name", "region")
        .join(s, "territory_id", "left")
        .join(r, "territory_id", "left")
        .join(h, "territory_id", "left")
        .join(a, "territory_id", "left")
    )
    z = F.lit(0)
    return t.select(
        "territory_id",
        "territory_name",
        "region",
        F.coalesce("_rev", z).cast(MONEY).alias("sales_revenue"),
        F.coalesce("_units", z).cast("bigint").alias("units_sold"),
        F.coalesce("rx_value", z).cast(MONEY).alias("prescription_value"),
        F.coalesce("rx_count", z).cast("bigint").alias("prescription_count"),
        F.coalesce("hcp_count", z).cast("bigint").alias("hcp_count"),
        F.coalesce("_acts", z).cast("bigint").alias("activity_count"),
        F.coalesce("_reps", z).cast("bigint").alias("active_reps"),
    )


def territory_efficiency(territories: DataFrame, hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Prescription value and count per master HCP for every territory."""
    t = (
        territories.select("territory_id", "territory_name", "region")
        .join(hcps_by_territory(hcps), "territory_id", "left")
        .join(rx_by_territory(rx, hcps), "territory_id", "left")
    )
    value = F.coalesce("rx_value", F.lit(0)).cast(MONEY)
    count = F.coalesce("rx_count", F.lit(0)).cast("bigint")
    return t.select(
        "territory_id",
        "territory_name",
        "region",
        F.col("hcp_count").cast("bigint").alias("hcp_count"),
        value.alias("total_rx_value"),
        count.alias("total_prescriptions"),
        dec_ratio(value, "hcp_count", 2).alias("rx_value_per_hcp"),
        dec_ratio(count, "hcp_count", 2).alias("prescriptions_per_hcp"),
    )


def specialty_mix(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Per (territory, specialty): prescribers, prescriptions, value, share and rank in territory."""
    per = (
        hcps.select("hcp_id", "territory_id", "specialty")
        .join(rx_by_hcp(rx), "hcp_id", "left")
        .groupBy("territory_id", "specialty")
        .agg(
            F.countDistinct("hcp_id").alias("hcp_count"),
            F.coalesce(F.sum("rx_count"), F.lit(0)).cast("bigint").alias("prescription_count"),
            F.coalesce(F.sum("rx_value"), F.lit(0)).cast(MONEY).alias("prescription_value"),
        )
    )
    in_territory = Window.partitionBy("territory_id")
    total = F.sum("prescription_value").over(in_territory)
    return per.select(
        "territory_id",
        "specialty",
        "hcp_count",
        "prescription_count",
        "prescription_value",
        F.when(total != 0, pct(F.col("prescription_value"), total)).alias("territory_value_share_pct"),
        F.rank().over(in_territory.orderBy(F.col("prescription_value").desc())).alias(
            "specialty_rank_in_territory"
        ),
    )


def engaged_hcps_by_territory(activity: DataFrame) -> DataFrame:
    return activity.groupBy("territory_id").agg(F.countDistinct("hcp_id").alias("engaged"))


def target_penetration(territories: DataFrame, activity: DataFrame) -> DataFrame:
    """Engaged HCPs per territory against its target: gap and penetration %."""
    t = territories.join(engaged_hcps_by_territory(activity), "territory_id", "left")
    engaged = F.coalesce("engaged", F.lit(0)).cast("bigint")
    target = F.col("target_hcp_count")
    return t.select(
        "territory_id",
        "territory_name",
        "region",
        "target_hcp_count",
        engaged.alias("engaged_hcp_count"),
        (target.cast("bigint") - engaged).alias("hcp_gap_to_target"),
        pct(engaged, target).alias("target_penetration_pct"),
    )


REP_KEY = ["rep_id", "rep_name", "territory_id"]


def rep_productivity(activity: DataFrame) -> DataFrame:
    """Per (rep, name, territory): activities, distinct HCPs, duration, visits, calls, meetings, positive %."""
    t = F.col("activity_type")
    return activity.groupBy(*REP_KEY).agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.countDistinct("hcp_id").alias("unique_hcps_touched"),
        dec_mean("duration_minutes", 1).alias(
            "avg_duration_minutes"
        ),
        _count_if(t == "Visit").alias("visits"),
        _count_if(t == "Phone Call").alias("phone_calls"),
        _count_if(t == "Virtual Meeting").alias("virtual_meetings"),
        pct(_count_if(F.col("outcome") == "Positive"), F.count(F.lit(1))).alias("positive_outcome_rate_pct"),
    )


def rep_territory_value(
    activity: DataFrame, sales: DataFrame, hcps: DataFrame, rx: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Rep activity beside the territory's windowed sales revenue and all-time Rx value."""
    reps = rep_productivity(activity).select(*REP_KEY, "total_activities", "positive_outcome_rate_pct")
    s = (
        sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
        .groupBy("territory_id")
        .agg(F.sum("revenue").alias("_rev"))
    )
    r = rx_by_territory(rx, hcps).select("territory_id", "rx_value")
    j = reps.join(s, "territory_id", "left").join(r, "territory_id", "left")
    return j.select(
        *REP_KEY,
        "total_activities",
        "positive_outcome_rate_pct",
        F.coalesce("_rev", F.lit(0)).cast(MONEY).alias("territory_sales_revenue"),
        F.coalesce("rx_value", F.lit(0)).cast(MONEY).alias("territory_rx_value"),
    )


def sample_efficiency(activity: DataFrame) -> DataFrame:
    """Sample Drop rows per rep: events, samples, mean samples per drop, positive %."""
    drops = activity.filter(F.col("activity_type") == "Sample Drop")
    return drops.groupBy(*REP_KEY).agg(
        F.count(F.lit(1)).alias("sample_drop_events"),
        F.sum("samples_left").cast("bigint").alias("total_samples_distributed"),
        dec_mean("samples_left", 2).alias("avg_samples_per_drop"),
        pct(_count_if(F.col("outcome") == "Positive"), F.count(F.lit(1))).alias(
            "positive_sample_outcome_rate_pct"
        ),
    )


def rep_hcp_coverage(activity: DataFrame, hcps: DataFrame) -> DataFrame:
    """Share of a territory's master HCPs each rep touched; territories without HCPs drop out."""
    touched = (
        activity.filter(F.col("hcp_id").isNotNull())
        .groupBy(*REP_KEY)
        .agg(F.countDistinct("hcp_id").alias("hcp_covered"))
    )
    h = hcps.filter(F.col("territory_id").isNotNull()).groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("territory_hcp_count")
    )
    return touched.join(h, "territory_id").select(
        *REP_KEY,
        "hcp_covered",
        "territory_hcp_count",
        pct(F.col("hcp_covered"), F.col("territory_hcp_count")).alias("hcp_coverage_pct"),
    )


def campaign_lift(promos: DataFrame) -> DataFrame:
    """Per campaign: before/after prescriptions and revenue, increments, lift % and ROI multiple."""
    inc_rx = (F.col("prescriptions_after") - F.col("prescriptions_before")).cast("int")
    inc_rev = (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(15,2)")
    return promos.select(
        "campaign_id",
        "campaign_name",
        "drug_name",
        "channel",
        "budget",
        "prescriptions_before",
        "prescriptions_after",
        inc_rx.alias("incremental_prescriptions"),
        pct(inc_rx, F.col("prescriptions_before")).alias("prescription_lift_pct"),
        "revenue_before",
        "revenue_after",
        inc_rev.alias("incremental_revenue"),
        dec_ratio(inc_rev, F.col("budget"), 2).alias("revenue_roi_multiple"),
    )


def channel_roi(promos: DataFrame) -> DataFrame:
    """Per channel: campaigns, budget, increments, ROI as ratio of sums, reach as mean of ratios."""
    reach = F.when(F.col("hcps_targeted") != 0, F.col("hcps_reached").cast("double") / F.col("hcps_targeted"))
    agg = promos.groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        _money_sum("budget").alias("total_budget"),
        F.sum(F.col("revenue_after") - F.col("revenue_before")).cast(MONEY).alias("incremental_revenue"),
        F.sum(F.col("prescriptions_after") - F.col("prescriptions_before")).cast("bigint").alias(
            "incremental_prescriptions"
        ),
        F.avg(reach).alias("_reach"),
    )
    return agg.select(
        "channel",
        "campaign_count",
        "total_budget",
        "incremental_revenue",
        "incremental_prescriptions",
        dec_ratio("incremental_revenue", "total_budget", 2).alias("channel_roi_multiple"),
        F.round(F.col("_reach") * 100, 2).alias("avg_reach_rate_pct"),
    )


def campaign_efficiency(promos: DataFrame) -> DataFrame:
    """Per campaign: cost and incremental revenue per reached HCP, and reach rate %."""
    inc_rev = (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(15,2)")
    return promos.select(
        "campaign_id",
        "campaign_name",
        "drug_name",
        "channel",
        "budget",
        "hcps_targeted",
        "hcps_reached",
        dec_ratio("budget", "hcps_reached", 2).alias("cost_per_hcp_reached"),
        inc_rev.alias("incremental_revenue"),
        dec_ratio(inc_rev, "hcps_reached", 2).alias("incremental_revenue_per_hcp"),
        pct("hcps_reached", "hcps_targeted").alias("reach_rate_pct"),
    )


def campaign_window_sales(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Sales of each campaign's drug during the campaign against the same number of days before it.

    Sales are first reduced to one row per (drug, day), so the range join
    touches at most twice a campaign's length in rows per campaign, however
    many sales a drug has.  Campaigns without valid dates, ending before they
    start, or whose drug never sold keep a row with zero or NULL figures.
    """
    daily = sales.groupBy("drug_name", "sale_date").agg(
        F.sum("revenue").alias("_rev"), F.coalesce(F.sum("units_sold"), F.lit(0)).alias("_units")
    )
    days = F.datediff("end_date", "start_date") + 1
    c = promos.select(
        "campaign_id",
        F.col("drug_name").alias("_drug"),
        "start_date",
        "end_date",
        F.when(days > 0, days).cast("int").alias("window_days"),
    ).withColumn("_pre", F.date_sub("start_date", F.col("window_days")))
    j = c.join(
        daily,
        (daily["drug_name"] == c["_drug"]) & (daily["sale_date"] >= c["_pre"]) & (daily["sale_date"] <= c["end_date"]),
        "left",
    )
    during = F.col("sale_date") >= F.col("start_date")
    agg = j.groupBy("campaign_id", "_drug", "start_date", "end_date", "window_days").agg(
        F.coalesce(F.sum(F.when(~during, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("revenue_before"),
        F.coalesce(F.sum(F.when(during, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("revenue_during"),
        F.coalesce(F.sum(F.when(~during, F.col("_units"))), F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce(F.sum(F.when(during, F.col("_units"))), F.lit(0)).cast("bigint").alias("units_during"),
    )
    return agg.select(
        "campaign_id",
        F.col("_drug").alias("drug_name"),
        "start_date",
        "end_date",
        "window_days",
        "revenue_before",
        "revenue_during",
        "units_before",
        "units_during",
        F.when(F.col("revenue_before") != 0, pct(F.col("revenue_during") - F.col("revenue_before"), F.col("revenue_before"))).alias(
            "revenue_change_pct"
        ),
    )


def territory_rx_trend(rx: DataFrame, hcps: DataFrame) -> DataFrame:
    """Monthly prescription value and count per territory (through the prescriber's
    master territory), with growth against the territory's previous month with
    prescriptions.

    Prescriptions are reduced to (HCP, month) sums before the join to the
    prescriber dimension; the growth window is partitioned by territory and
    runs over at most one row per month.
    """
    per = rx.groupBy("hcp_id", F.trunc("prescription_date", "month").alias("year_month")).agg(
        F.sum("total_value").alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    monthly = (
        per.join(hcps.select("hcp_id", "territory_id"), "hcp_id")
        .groupBy("territory_id", "year_month")
        .agg(F.sum("_v").cast(MONEY).alias("rx_value"), F.sum("_n").cast("bigint").alias("rx_count"))
    )
    prev = F.lag("rx_value").over(Window.partitionBy("territory_id").orderBy("year_month"))
    return monthly.select(
        "territory_id", "year_month", "rx_value", "rx_count", _growth_pct(F.col("rx_value"), prev).alias("value_growth_pct")
    )


def hcp_engagement_gaps(
    rx: DataFrame, activity: DataFrame, hcps: DataFrame, quiet_days: int = 90, top_n: int = 50
) -> DataFrame:
    """Per territory, the ``top_n`` prescribers by prescription value that no rep has
    touched in the last ``quiet_days`` days of activity data.

    The anchor day is the last activity date of the whole table (a one-row
    aggregate).  Both facts are reduced to one row per HCP before they meet;
    the per-territory top-n is a window group limit, which keeps at most
    ``top_n`` rows per territory in every task before the shuffle, so a large
    territory never gathers all its prescribers in one task.
    """
    ref = activity.agg(F.max("activity_date").alias("_ref"))
    touched = activity.where(F.col("hcp_id").isNotNull()).groupBy("hcp_id").agg(
        F.max("activity_date").alias("last_activity_date")
    )
    prescribing = rx.groupBy("hcp_id").agg(
        F.sum("total_value").cast(MONEY).alias("rx_value"),
        F.count(F.lit(1)).alias("rx_count"),
        F.max("prescription_date").alias("last_prescription_date"),
    )
    j = attach_row(prescribing.join(touched, "hcp_id", "left"), ref).join(
        hcps.select("hcp_id", "territory_id"), "hcp_id", "left"
    )
    quiet = j.where(
        F.col("last_activity_date").isNull() | (F.col("last_activity_date") <= F.date_sub("_ref", quiet_days))
    )
    w = Window.partitionBy("territory_id").orderBy(F.col("rx_value").desc(), F.col("hcp_id").asc())
    ranked = quiet.withColumn("value_rank_in_territory", F.row_number().over(w)).where(
        F.col("value_rank_in_territory") <= top_n
    )
    return ranked.select(
        "territory_id",
        "hcp_id",
        "rx_value",
        "rx_count",
        "last_prescription_date",
        "last_activity_date",
        F.datediff("_ref", "last_activity_date").alias("days_since_activity"),
        F.col("value_rank_in_territory").cast("int"),
    )
