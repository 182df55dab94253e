"""Feature tables: monthly demand series, recency/frequency/monetary per
prescriber, and per-rep activity features; plus the calendar dimension.

Series features use one window spec partitioned by (drug, territory) and
ordered by month, so lags and rolling statistics share one shuffle and sort,
and each window partition is one short series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import attach_row, dec_mean, div_floor1, plain_mean
from rxpulse.operators.kpis import rx_by_territory
from rxpulse.storage import materialize, run_dir

MONEY = "decimal(38,2)"
SERIES = ["drug_name", "territory_id"]
DEMAND_COLUMNS = [
    "year_month",
    "drug_name",
    "territory_id",
    "units_sold",
    "revenue",
    "n_transactions",
    "avg_unit_price",
    "month",
    "quarter",
    "year",
    "day_of_week",
    "is_quarter_end",
    "lag_1",
    "lag_3",
    "lag_6",
    "rolling_mean_3",
    "rolling_std_3",
    "drug_encoded",
    "territory_encoded",
]


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Units, revenue, transaction count and plain mean price per (month, drug, territory)."""
    return (
        sales.where(F.col("drug_name").isNotNull() & F.col("territory_id").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("year_month"), "drug_name", "territory_id")
        .agg(
            F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.count("revenue").alias("n_transactions"),
            plain_mean("unit_price").alias("avg_unit_price"),
        )
    )


def calendar_features(df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """month, quarter, year, day_of_week (Monday 0) of the month's first day; is_quarter_end 0.

    is_quarter_end is tested on first days of months, so it is always 0.
    """
    m = F.col(month_col)
    return df.withColumns(
        {
            "month": F.month(m),
            "quarter": F.quarter(m),
            "year": F.year(m),
            "day_of_week": F.weekday(m),
            "is_quarter_end": F.when(F.last_day(m) == m, 1).otherwise(0).cast("int"),
        }
    )


def encode_categories(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``out = 0-based position of value among the sorted distinct values`` for each ``col: out``.

    The code tables hold one row per distinct value (drugs, territories), so
    the partitionless window that numbers them sorts a short list; the join
    back is left to adaptive execution, which broadcasts it when it is small.
    """
    for col, out in cols.items():
        codes = df.select(col).distinct().select(
            col, (F.row_number().over(Window.orderBy(F.col(col).asc())) - 1).cast("int").alias(out)
        )
        df = df.join(codes, df[col].eqNullSafe(codes[col]), "left").drop(codes[col])
    return df


def demand_features(sales: DataFrame, leak_free: bool = False) -> DataFrame:
    """Monthly demand series with calendar fields, lags, rolling statistics and category codes.

    Lags count rows, not months (missing months are not filled).  With
    ``leak_free`` the rolling statistics use only the three preceding rows and
    price and transaction count come from the previous row.  The monthly table
    is written once to the run's folder, so the series and both code lists
    share one pass over the sales.
    """
    spark = sales.sparkSession
    monthly = materialize(monthly_demand(sales), run_dir(spark, "monthly_demand"))
    w = Window.partitionBy(*SERIES).orderBy("year_month")
    frame = w.rowsBetween(-3, -1) if leak_free else w.rowsBetween(-2, 0)
    units = F.col("units_sold")
    out = calendar_features(monthly).withColumns(
        {
            "lag_1": F.lag(units, 1).over(w),
            "lag_3": F.lag(units, 3).over(w),
            "lag_6": F.lag(units, 6).over(w),
            "rolling_mean_3": F.avg(units.cast("double")).over(frame),
            "rolling_std_3": F.coalesce(F.stddev_samp(units.cast("double")).over(frame), F.lit(0.0)),
        }
    )
    if leak_free:
        out = out.withColumns(
            {
                "avg_unit_price": F.lag("avg_unit_price", 1).over(w),
                "n_transactions": F.lag("n_transactions", 1).over(w),
            }
        )
    out = encode_categories(out, {"drug_name": "drug_encoded", "territory_id": "territory_encoded"})
    return out.where(F.col("lag_1").isNotNull()).select(*DEMAND_COLUMNS)


def rfm_features(rx: DataFrame, hcps: DataFrame | None = None) -> DataFrame:
    """Recency, frequency, monetary and related features per prescribing HCP.

    Recency is measured against the last date of the whole table, a one-row
    aggregate broadcast to every HCP row.  It comes from the per-HCP figures,
    written once, so the prescriptions are read a single time.
    """
    per = rx.groupBy("hcp_id").agg(
        F.max("prescription_date").alias("_last"),
        F.min("prescription_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(MONEY).alias("monetary"),
        dec_mean("total_value", 2).alias("avg_rx_value"),
        F.countDistinct("drug_name").alias("unique_drugs"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
    )
    per = materialize(per, run_dir(rx.sparkSession, "prescriptions_per_hcp"))
    ref = per.agg(F.max("_last").alias("_ref"))
    out = attach_row(per, ref).select(
        "hcp_id",
        F.datediff("_ref", "_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
        "avg_rx_value",
        "unique_drugs",
        "total_quantity",
        F.datediff("_last", "_first").cast("int").alias("prescription_span"),
    )
    if hcps is None:
        attrs = [F.lit(None).cast(t).alias(c) for c, t in [("specialty", "string"), ("tier", "string"), ("years_experience", "int"), ("territory_id", "string")]]
        return out.select("*", *attrs)
    master = hcps.select("hcp_id", "specialty", "tier", "years_experience", "territory_id")
    return out.join(master, "hcp_id", "left")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _first_non_null(col: str, order: str = "line_no") -> F.Column:
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def rep_activity_features(activity: DataFrame) -> DataFrame:
    """Per rep: name, territory, activity counts by type and outcome, HCPs, days, duration, samples, rates."""
    t, o = F.col("activity_type"), F.col("outcome")
    agg = activity.groupBy("rep_id").agg(
        _first_non_null("rep_name").alias("rep_name"),
        _first_non_null("territory_id").alias("territory_id"),
        F.count("activity_type").alias("total_activities"),
        _count_if(t == "Visit").alias("total_visits"),
        _count_if(t == "Phone Call").alias("total_calls"),
        _count_if(t == "Virtual Meeting").alias("total_meetings"),
        _count_if(t == "Sample Drop").alias("total_sample_drops"),
        F.countDistinct("hcp_id").alias("unique_hcps_covered"),
        F.round(F.avg(F.col("duration_minutes").cast("double")), 1).alias("avg_duration"),
        F.coalesce(F.sum("samples_left"), F.lit(0)).cast("bigint").alias("total_samples"),
        _count_if(o == "Positive").alias("positive_outcomes"),
        _count_if(o == "Follow-up Required").alias("followup_outcomes"),
        F.countDistinct("activity_date").alias("active_days"),
    )
    return agg.withColumns(
        {
            "positive_outcome_rate": F.round(
                F.try_divide(F.col("positive_outcomes").cast("double"), F.col("total_activities").cast("double")), 4
            ),
            "avg_activities_per_day": F.round(div_floor1("total_activities", "active_days"), 2),
        }
    )


REP_FEATURE_COLUMNS = [
    "rep_id",
    "rep_name",
    "territory_id",
    "total_activities",
    "total_visits",
    "total_calls",
    "total_meetings",
    "total_sample_drops",
    "unique_hcps_covered",
    "avg_duration",
    "total_samples",
    "positive_outcomes",
    "followup_outcomes",
    "active_days",
    "positive_outcome_rate",
    "avg_activities_per_day",
    "territory_rx_revenue",
    "est_rx_lift_per_visit",
    "territory_total_hcps",
    "hcp_coverage_pct",
]


def rep_features(activity: DataFrame, rx: DataFrame, hcps: DataFrame) -> DataFrame:
    """Twenty activity, coverage and prescription-lift features per rep.

    Every rep of a territory is credited with the territory's whole
    prescription revenue; both territory tables are per-territory aggregates.
    """
    reps = rep_activity_features(activity)
    rev = rx_by_territory(rx, hcps).select("territory_id", F.col("rx_value").alias("_rev"))
    tot = hcps.groupBy("territory_id").agg(F.count(F.lit(1)).alias("_hcps"))
    j = reps.join(rev, "territory_id", "left").join(tot, "territory_id", "left")
    revenue = F.coalesce("_rev", F.lit(0)).cast(MONEY)
    total_hcps = F.coalesce("_hcps", F.lit(0)).cast("bigint")
    return j.withColumns(
        {
            "territory_rx_revenue": revenue,
            "est_rx_lift_per_visit": F.round(
                div_floor1(revenue, "total_visits") * F.col("positive_outcome_rate"), 2
            ),
            "territory_total_hcps": total_hcps,
            "hcp_coverage_pct": F.round(100 * div_floor1("unique_hcps_covered", total_hcps), 2),
        }
    ).select(*REP_FEATURE_COLUMNS)


def date_dimension(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Every calendar day from the first to the last date, with month, quarter and year attributes."""
    bounds = sales.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    d = F.col("date")
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date")).select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.trunc(d, "month").alias("month_start"),
        F.weekday(d).alias("day_of_week"),
        (F.last_day(d) == d).alias("is_month_end"),
    )
