"""Dashboard measures as aggregates at a chosen grain.

Ratios are unrounded fractions and 0 when the divisor is 0 or missing.  A
measure whose divisor ignores part of the filter context (brand share,
revenue contribution, coverage) computes that divisor at its own coarser
grain and joins it back, so filtering the result later leaves every
remaining row unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import attach_row, div_or_zero
from rxpulse.operators.executive import monthly_revenue_calendar
from rxpulse.operators.kpis import rx_by_territory

MONEY = "decimal(38,2)"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def sales_measures(sales: DataFrame, by=("year_month", "territory_id")) -> DataFrame:
    """Sales measures at grain ``by`` plus a total row per value of all but the last key
    (last key NULL, is_total true).  The default grain is (month, territory)."""
    by = list(by)
    m = sales.withColumn("year_month", F.trunc("sale_date", "month"))
    # Subtotals and distinct counts copy rows, so they start from sums, not from single sales.
    parts = m.groupBy(*dict.fromkeys([*by, "territory_id", "drug_name"])).agg(
        F.sum("revenue").alias("_revenue"),
        F.sum("units_sold").alias("_units"),
        F.count("revenue").alias("_with_revenue"),
        F.count(F.lit(1)).alias("_sales"),
    )
    agg = parts.groupingSets([by, by[:-1]], *by).agg(
        F.grouping_id().alias("_gid"),
        F.sum("_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_units_sold"),
        F.try_divide(F.sum("_revenue").cast("double"), F.sum("_with_revenue")).alias("avg_transaction"),
        F.countDistinct("territory_id").alias("active_territories"),
        F.countDistinct("drug_name").alias("active_brands"),
        F.sum("_sales").alias("sales_transactions"),
    )
    return agg.select(
        *by,
        (F.col("_gid") == 1).alias("is_total"),
        "total_revenue",
        "total_units_sold",
        "avg_transaction",
        "active_territories",
        "active_brands",
        "sales_transactions",
    )


def revenue_mom(sales: DataFrame, by=()) -> DataFrame:
    """Revenue change against the previous calendar month, for every calendar month of the sales.

    With ``by``, every group has its own series over all these months.
    """
    by = list(by)
    if not by:
        cal = monthly_revenue_calendar(sales)
    else:
        months = monthly_revenue_calendar(sales).select("year_month")
        sold = sales.groupBy(*by, F.trunc("sale_date", "month").alias("_m")).agg(F.sum("revenue").alias("_r"))
        # A group's months travel as one short map, so the calendar meets each group once.
        series = sold.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_m", "_r"))).alias("_sold"))
        calendar = months.agg(F.sort_array(F.collect_list("year_month")).alias("_months"))
        cal = attach_row(series, calendar).select(*by, "_sold", F.explode("_months").alias("year_month"))
        cal = cal.select(*by, "year_month", F.coalesce(F.expr("_sold[year_month]"), F.lit(0)).cast(MONEY).alias("revenue"))
    order = Window.partitionBy(*by).orderBy("year_month")
    prev = F.coalesce(F.lag("revenue").over(order), F.lit(0)).cast(MONEY)
    return cal.select(*by, "year_month", "revenue", prev.alias("previous_revenue")).select(
        *by,
        "year_month",
        "revenue",
        "previous_revenue",
        div_or_zero(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")).alias("revenue_mom"),
    )


def brand_share_measure(sales: DataFrame, by=("territory_id",)) -> DataFrame:
    """Each drug's share of the revenue of its ``by`` group (territory by default);
    the divisor ignores the drug filter and keeps the ``by`` keys."""
    by = list(by)
    per = sales.groupBy(*by, "drug_name").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    terr = per.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(
        F.sum("revenue").cast(MONEY).alias("territory_revenue")
    )
    return per.join(terr, _same_group(by)).select(
        *by,
        "drug_name",
        "revenue",
        "territory_revenue",
        div_or_zero("revenue", "territory_revenue").alias("brand_share"),
    )


def _same_group(by: list[str]) -> F.Column:
    """Condition that the columns ``by`` equal their copies named ``_by_<column>``, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by), F.lit(True))


def territory_measures(
    territories: DataFrame, hcps: DataFrame, rx: DataFrame, activity: DataFrame, by=("territory_id",)
) -> DataFrame:
    """Rx value and count, master HCPs, value per HCP and engaged / master HCPs, per territory or ``by`` any of
    its columns, such as region; an HCP engaged in two territories of a group counts once there."""
    by = list(by)
    places = territories.select(*dict.fromkeys(["territory_id", *by]))

    def placed(facts: DataFrame) -> DataFrame:
        return facts.join(places, "territory_id")

    stacked = places.select(*by).distinct()
    for part in (
        placed(rx_by_territory(rx, hcps)).groupBy(*by).agg(F.sum("rx_value").alias("_value"), F.sum("rx_count").alias("_count")),
        placed(hcps).groupBy(*by).agg(F.countDistinct("hcp_id").alias("_hcps")),
        placed(activity.select("territory_id", "hcp_id").distinct()).groupBy(*by).agg(F.countDistinct("hcp_id").alias("_engaged")),
    ):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = stacked.groupBy(*by).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_value", "_count", "_hcps", "_engaged")))
    return sums.select(
        *by,
        F.col("_value").cast(MONEY).alias("total_rx_value"),
        F.col("_count").cast("bigint").alias("total_prescription_count"),
        F.col("_hcps").cast("bigint").alias("hcp_count"),
        div_or_zero("_value", "_hcps").alias("rx_value_per_hcp"),
        div_or_zero("_engaged", "_hcps").alias("target_penetration"),
    )


def segment_measures(segments: DataFrame, by=("segment",)) -> DataFrame:
    """Per ``by`` group (segment by default): HCPs, mean frequency, recency, monetary and
    share of all segmented revenue, whatever filter applies to the groups."""
    per = segments.groupBy(*by).agg(
        F.countDistinct("hcp_id").alias("hcp_count"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.sum("monetary").alias("_m"),
    )
    total = segments.agg(F.sum("monetary").alias("_all"))
    return attach_row(per, total).select(
        *by,
        "hcp_count",
        "avg_frequency",
        "avg_recency",
        "avg_monetary",
        div_or_zero("_m", "_all").alias("revenue_contribution"),
    )


def segment_spotlight(segments: DataFrame, by=("territory_id",)) -> DataFrame:
    """Per ``by`` group (territory by default): Champions and At Risk counts, the Champions' share of the revenue
    of all groups, and the At Risk share of the group's HCPs."""
    seg = F.col("segment")
    per = segments.groupBy(*by).agg(
        F.countDistinct(F.when(seg == "Champions", F.col("hcp_id"))).alias("champions_count"),
        F.countDistinct(F.when(seg == "At Risk", F.col("hcp_id"))).alias("at_risk_count"),
        F.sum(F.when(seg == "Champions", F.col("monetary"))).alias("_champ"),
        F.countDistinct("hcp_id").alias("_hcps"),
    )
    total = segments.agg(F.sum("monetary").alias("_all"))
    return attach_row(per, total).select(
        *by,
        "champions_count",
        "at_risk_count",
        div_or_zero(F.coalesce("_champ", F.lit(0)), "_all").alias("champion_revenue_share"),
        div_or_zero("at_risk_count", "_hcps").alias("at_risk_hcp_share"),
    )


def segment_rx_drilldown(segments: DataFrame, rx: DataFrame, by: str = "drug_name") -> DataFrame:
    """Rx value, count and mean value per prescription by segment and drug (or ``by``,
    e.g. therapeutic_class).

    Prescriptions are reduced to (HCP, ``by``) partial sums before meeting the
    per-HCP segment table, so the join moves summaries, not prescriptions.
    """
    per = rx.groupBy("hcp_id", by).agg(
        F.sum("total_value").alias("_v"),
        F.count(F.lit(1)).alias("_n"),
        F.count("total_value").alias("_nv"),
    )
    j = per.join(segments.select("hcp_id", "segment"), "hcp_id")
    agg = j.groupBy("segment", by).agg(
        F.sum("_v").alias("_v"), F.sum("_n").alias("_n"), F.sum("_nv").alias("_nv")
    )
    return agg.select(
        "segment",
        by,
        F.col("_v").cast(MONEY).alias("total_rx_value"),
        F.col("_n").cast("bigint").alias("prescription_count"),
        F.try_divide(F.col("_v").cast("double"), F.col("_nv").cast("double")).alias("avg_rx_per_transaction"),
    )


def activity_measures(activity: DataFrame, by=("territory_id",)) -> DataFrame:
    """Per ``by`` group (territory by default): reps, activities, positive rate, mean duration,
    HCPs touched, counts by type."""
    t = F.col("activity_type")
    # The two distinct counts copy rows, so they start from counts per rep and HCP, not from single activities.
    parts = activity.groupBy(*dict.fromkeys([*by, "rep_id", "hcp_id"])).agg(
        F.count(F.lit(1)).alias("_n"),
        _count_if(F.col("outcome") == "Positive").alias("_pos"),
        F.sum(F.col("duration_minutes").cast("double")).alias("_minutes"),
        F.count("duration_minutes").alias("_timed"),
        _count_if(t == "Visit").alias("_visits"),
        _count_if(t == "Phone Call").alias("_calls"),
        _count_if(t == "Virtual Meeting").alias("_meetings"),
        _count_if(t == "Sample Drop").alias("_drops"),
    )
    agg = parts.groupBy(*by).agg(
        F.countDistinct("rep_id").alias("total_reps"),
        F.sum("_n").alias("total_activities"),
        F.sum("_pos").alias("_pos"),
        F.try_divide(F.sum("_minutes"), F.sum("_timed")).alias("avg_duration"),
        F.countDistinct("hcp_id").alias("unique_hcps_touched"),
        F.sum("_visits").alias("total_visits"),
        F.sum("_calls").alias("total_phone_calls"),
        F.sum("_meetings").alias("total_virtual_meetings"),
        F.sum("_drops").alias("total_sample_drops"),
    )
    return agg.select(
        *by,
        "total_reps",
        "total_activities",
        div_or_zero("_pos", "total_activities").alias("positive_outcome_rate"),
        "avg_duration",
        "unique_hcps_touched",
        "total_visits",
        "total_phone_calls",
        "total_virtual_meetings",
        "total_sample_drops",
    )


def sample_measures(activity: DataFrame, by=("rep_id",)) -> DataFrame:
    """Per ``by`` group (rep by default): samples distributed and positive outcome rate over
    Sample Drop activities."""
    drop = F.col("activity_type") == "Sample Drop"
    agg = activity.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(drop, F.col("samples_left"))), F.lit(0)).cast("bigint").alias(
            "total_samples_distributed"
        ),
        _count_if(drop & (F.col("outcome") == "Positive")).alias("_pos"),
        _count_if(drop).alias("_drops"),
    )
    return agg.select(
        *by, "total_samples_distributed", div_or_zero("_pos", "_drops").alias("positive_sample_outcome_rate")
    )


def coverage_measure(activity: DataFrame, hcps: DataFrame, by=("rep_id", "territory_id")) -> DataFrame:
    """Distinct HCPs touched per ``by`` group over the master HCP rows of its territory.

    Without ``territory_id`` in ``by``, the divisor is every master HCP row.
    """
    by = list(by)
    touched = activity.groupBy(*by).agg(F.countDistinct("hcp_id").alias("hcps_touched"))
    if "territory_id" in by:
        j = touched.join(hcps.groupBy("territory_id").agg(F.count(F.lit(1)).alias("_rows")), "territory_id", "left")
    else:
        j = attach_row(touched, hcps.agg(F.count(F.lit(1)).alias("_rows")))
    n = F.coalesce("_rows", F.lit(0)).cast("bigint")
    return j.select(*by, "hcps_touched", n.alias("territory_hcp_rows"), div_or_zero("hcps_touched", n).alias("hcp_coverage"))


def promotion_measures(promos: DataFrame, by=("channel",)) -> DataFrame:
    """Promotion measures per ``by`` group (channel by default), every ratio a ratio of sums."""
    agg = promos.groupBy(*by).agg(
        F.sum("budget").cast(MONEY).alias("total_budget"),
        (F.sum("revenue_after") - F.sum("revenue_before")).cast(MONEY).alias("incremental_revenue"),
        (F.sum("prescriptions_after") - F.sum("prescriptions_before")).cast("bigint").alias("rx_lift"),
        F.sum("prescriptions_before").alias("_before"),
        F.sum("hcps_reached").alias("_reached"),
        F.sum("hcps_targeted").alias("_targeted"),
    )
    return agg.select(
        *by,
        "total_budget",
        "incremental_revenue",
        div_or_zero("incremental_revenue", "total_budget").alias("roi_multiple"),
        "rx_lift",
        div_or_zero("rx_lift", "_before").alias("rx_lift_rate"),
        div_or_zero("total_budget", "_reached").alias("cost_per_hcp_reached"),
        div_or_zero("_reached", "_targeted").alias("reach_rate"),
        div_or_zero("incremental_revenue", "_reached").alias("incremental_revenue_per_hcp"),
    )


def forecast_measures(territory_fc: DataFrame, demand_fc: DataFrame, territories: DataFrame | None = None, by=("territory_id",)) -> DataFrame:
    """Forecasted revenue and units, and Σ predicted − Σ actual on the holdout, per forecast territory.

    ``by`` may name other columns of ``territories``, such as region; only territories with a forecast count.
    """
    by = list(by)
    var = demand_fc.groupBy("territory_id").agg((F.sum("predicted") - F.sum("actual")).alias("_var"))
    var = var.withColumnRenamed("territory_id", "_by_territory_id")
    per = territory_fc.join(var, _same_group(["territory_id"]), "left")
    if territories is not None:
        per = per.join(territories.select(*dict.fromkeys(["territory_id", *by])), "territory_id", "left")
    return per.groupBy(*by).agg(
        F.sum("total_forecasted_revenue").cast(MONEY).alias("forecasted_revenue"),
        F.sum("total_forecasted_units").cast("bigint").alias("forecasted_units"),
        F.coalesce(F.sum("_var"), F.lit(0)).cast("bigint").alias("variance_to_actuals"),
    )


def territory_page_totals(
    territories: DataFrame, hcps: DataFrame, sales: DataFrame, rx: DataFrame, activity: DataFrame
) -> DataFrame:
    """The territory page with its total rows: each territory (level 2), each region (1) and everything (0).

    Every fact is summed to its territory first; the sums and the pairs of territory and touched prescriber
    are then stacked and grouped once per level, so a prescriber touched in two territories of a region counts
    once there.  Facts without a known territory or prescriber enter level 0 alone.
    """
    per_hcp = rx.groupBy("hcp_id").agg(F.sum("total_value").alias("rx_value"), F.count("*").alias("rx_count"))
    places = hcps.select("hcp_id", "territory_id")
    facts = [
        territories.select("territory_id"),
        sales.groupBy("territory_id").agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units")),
        per_hcp.join(places, "hcp_id", "left").groupBy("territory_id").agg(F.sum("rx_value").alias("rx_value"), F.sum("rx_count").alias("rx_count")),
        hcps.groupBy("territory_id").agg(F.count("*").alias("hcps")),
        activity.where(F.col("hcp_id").isNotNull()).select("territory_id", "hcp_id").distinct(),
    ]
    stacked = facts[0]
    for fact in facts[1:]:
        stacked = stacked.unionByName(fact, allowMissingColumns=True)
    known = territories.select("territory_id", "region", F.lit(True).alias("_known"))
    level = F.explode(F.when(F.col("_known"), F.array(F.lit(0), F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0))))
    rows = stacked.join(known, "territory_id", "left").withColumn("level", level)
    out = rows.groupBy(
        "level",
        F.when(F.col("level") > 0, F.col("region")).alias("region"),
        F.when(F.col("level") > 1, F.col("territory_id")).alias("territory_id"),
    ).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in [("revenue", MONEY), ("units", "bigint"), ("rx_value", MONEY), ("rx_count", "bigint"), ("hcps", "bigint")]),
        F.countDistinct("hcp_id").alias("touched"),
    )
    return out.select(
        "level",
        "region",
        "territory_id",
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_units_sold"),
        F.col("rx_value").alias("total_rx_value"),
        F.col("rx_count").alias("total_prescription_count"),
        F.col("hcps").alias("hcp_count"),
        div_or_zero("rx_value", "hcps").alias("rx_value_per_hcp"),
        div_or_zero("touched", "hcps").alias("target_penetration"),
    )
