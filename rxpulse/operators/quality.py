"""Data quality and profiling: counts, key checks, constraint rules,
reconciliation, value domains, date ranges and distribution summaries.

Key checks reduce the child side to per-key counts before the anti join, so
the shuffle carries one row per distinct key rather than every fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import attach_row, dec_mean, div_or_null
from rxpulse.functions.ranking import medians
from rxpulse.storage import materialize, run_dir

MONEY = "decimal(38,2)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, cnt) per named table, repeated rows counted."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("tbl"), "cnt") for name, df in tables.items()]
    )


def catalog_table_counts(spark, database: str | None = None) -> DataFrame:
    """(tbl, cnt) for every table of a catalog database (the current one by default)."""
    tables = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    prefix = f"{database}." if database else ""
    return table_counts({t: spark.table(prefix + t) for t in tables})


def _orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str, null_is_orphan: bool) -> DataFrame:
    keys = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    if not null_is_orphan:
        keys = keys.where(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return keys.join(parents, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


# Relation name, child table, child key, parent table, parent key, whether a NULL key is an orphan.
ORPHAN_RULES = [
    ("hcp_territory", "hcp_master", "territory_id", "territories", "territory_id", True),
    ("sales_territory", "pharma_sales", "territory_id", "territories", "territory_id", False),
    ("rep_territory", "rep_activity", "territory_id", "territories", "territory_id", False),
    ("rx_hcp", "prescriptions", "hcp_id", "hcp_master", "hcp_id", True),
    ("rep_hcp", "rep_activity", "hcp_id", "hcp_master", "hcp_id", False),
]


def orphan_counts(tables: dict[str, DataFrame], rules=ORPHAN_RULES) -> DataFrame:
    """Orphan child rows per foreign key, with a per-key rule on whether NULL counts."""
    rows = [
        _orphan_rows(tables[child], ck, tables[parent], pk, null_orphan).select(F.lit(rel).alias("relation"), "orphans")
        for rel, child, ck, parent, pk, null_orphan in rules
    ]
    return _union(rows).select(
        "relation", "orphans", F.when(F.col("orphans") == 0, "OK").otherwise("ORPHANS").alias("status")
    )


# Check name, child table, child column, parent table, parent column.
KEY_CHECKS = [
    ("sales_territory", "pharma_sales", "territory_id", "territories", "territory_id"),
    ("hcp_territory", "hcp_master", "territory_id", "territories", "territory_id"),
    ("rx_hcp", "prescriptions", "hcp_id", "hcp_master", "hcp_id"),
    ("rx_drug", "prescriptions", "drug_name", "pharma_sales", "drug_name"),
    ("rep_territory", "rep_activity", "territory_id", "territories", "territory_id"),
    ("rep_hcp", "rep_activity", "hcp_id", "hcp_master", "hcp_id"),
    ("promo_drug", "promotion_campaigns", "drug_name", "pharma_sales", "drug_name"),
]


def orphan_keys(tables: dict[str, DataFrame], checks=KEY_CHECKS) -> DataFrame:
    """Distinct child values missing from the parent set (EXCEPT DISTINCT; NULL equals NULL), PASS or FAIL."""
    rows = []
    for name, child, ccol, parent, pcol in checks:
        # distinct on both sides first, so that keys are compared and not rows: some keys hold a tenth of a fact table
        children = tables[child].select(F.col(ccol).alias("_k")).distinct()
        missing = children.subtract(tables[parent].select(F.col(pcol).alias("_k")).distinct())
        rows.append(missing.agg(F.count(F.lit(1)).alias("missing_keys")).select(F.lit(name).alias("check_name"), "missing_keys"))
    return _union(rows).select(
        "check_name", "missing_keys", F.when(F.col("missing_keys") == 0, "PASS").otherwise("FAIL").alias("status")
    )


PRIMARY_KEYS = {
    "territories": "territory_id",
    "hcp_master": "hcp_id",
    "prescriptions": "prescription_id",
    "promotion_campaigns": "campaign_id",
}
UNIQUE_KEYS = {"hcp_master": ["npi_number"]}
NOT_NULL = {
    "territories": ["territory_name", "region"],
    "pharma_sales": ["sale_date"],
    "rep_activity": ["rep_id"],
}
# Declared maximum text lengths in characters, per column name, in every table holding the column.
MAX_LENGTH = {
    "territory_id": 10,
    "hcp_id": 10,
    "rep_id": 10,
    "prescription_id": 20,
    "campaign_id": 20,
    "tier": 20,
    "region": 50,
    "activity_type": 50,
    "outcome": 50,
    "channel": 50,
    "territory_name": 100,
    "first_name": 100,
    "last_name": 100,
    "specialty": 100,
    "city": 100,
    "hospital_affiliation": 200,
    "drug_name": 200,
    "rep_name": 200,
    "therapeutic_class": 200,
    "campaign_name": 200,
    "state": 10,
}


def _duplicate_rows(df: DataFrame, key: str, null_counts: bool) -> DataFrame:
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    bad = (F.col("_n") > 1) | (F.col("_k").isNull() if null_counts else F.lit(False))
    if not null_counts:
        bad = bad & F.col("_k").isNotNull()
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows violating the declared primary key, unique, not-null and length rules, per rule.

    Not-null and length rules of a table are counted in one aggregate pass;
    key rules need a per-key count each.
    """
    rows = []
    for table, df in tables.items():
        simple = []
        for col in NOT_NULL.get(table, []):
            simple.append((col, "not_null", F.count(F.when(F.col(col).isNull(), 1))))
        for col in [c for c in df.columns if c in MAX_LENGTH]:
            simple.append((col, "max_length", F.count(F.when(F.char_length(col) > MAX_LENGTH[col], 1))))
        if simple:
            agg = df.agg(*[e.alias(f"c{i}") for i, (_, _, e) in enumerate(simple)])
            stacked = agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"c{i}").alias("violations"))
                            for i, (c, r, _) in enumerate(simple)
                        ]
                    )
                ).alias("v")
            ).select(F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.violations")
            rows.append(stacked)
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            rows.append(
                _duplicate_rows(df, key, True).select(
                    F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("pk").alias("rule"), "violations"
                )
            )
        for key in UNIQUE_KEYS.get(table, []):
            rows.append(
                _duplicate_rows(df, key, False).select(
                    F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), "violations"
                )
            )
    return _union(rows).select("table_name", "column_name", "rule", F.col("violations").cast("bigint"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare (table_name, rows) on both sides: MATCH, MISMATCH, MISSING_SOURCE or MISSING_TARGET."""
    s = source.select("table_name", F.col("rows").cast("bigint").alias("source_rows"))
    t = target.select("table_name", F.col("rows").cast("bigint").alias("target_rows"))
    j = s.join(t, "table_name", "full_outer")
    return j.select(
        "table_name",
        "source_rows",
        "target_rows",
        F.when(F.col("source_rows").isNull(), "MISSING_SOURCE")
        .when(F.col("target_rows").isNull(), "MISSING_TARGET")
        .when(F.col("source_rows") == F.col("target_rows"), "MATCH")
        .otherwise("MISMATCH")
        .alias("status"),
    )


PROFILED_COLUMNS = {
    "pharma_sales": ["drug_name"],
    "territories": ["region"],
    "hcp_master": ["specialty", "tier", "state"],
    "rep_activity": ["activity_type", "outcome"],
    "prescriptions": ["therapeutic_class"],
    "promotion_campaigns": ["channel"],
}


def value_counts(tables: dict[str, DataFrame], profiled=PROFILED_COLUMNS) -> DataFrame:
    """(table, column, value, frequency) for the categorical columns; one scan per table."""
    frames = []
    for table, cols in profiled.items():
        if table not in tables:
            continue
        long = tables[table].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("v")
        )
        frames.append(
            long.groupBy("v.column_name", "v.value")
            .agg(F.count(F.lit(1)).alias("frequency"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "frequency")
        )
    return _union(frames)


def date_ranges(sales: DataFrame, rx: DataFrame, activity: DataFrame) -> DataFrame:
    """First and last date of each fact table."""
    parts = [("pharma_sales", sales, "sale_date"), ("prescriptions", rx, "prescription_date"), ("rep_activity", activity, "activity_date")]
    return _union(
        [
            df.agg(F.min(c).alias("first_date"), F.max(c).alias("last_date")).select(
                F.lit(name).alias("table_name"), "first_date", "last_date"
            )
            for name, df, c in parts
        ]
    )


def rep_home_territory(activity: DataFrame) -> DataFrame:
    """A rep's territory: the first non-NULL territory of its rows by line_no."""
    return (
        activity.where(F.col("territory_id").isNotNull())
        .groupBy("rep_id")
        .agg(F.min_by("territory_id", "line_no").alias("territory_id"))
    )


def territory_headcount(hcps: DataFrame, activity: DataFrame) -> DataFrame:
    """Master HCPs and reps per non-NULL territory, each rep counted in its first territory."""
    h = hcps.where(F.col("territory_id").isNotNull()).groupBy("territory_id").agg(F.count(F.lit(1)).alias("hcp_count"))
    r = rep_home_territory(activity).groupBy("territory_id").agg(F.count(F.lit(1)).alias("rep_count"))
    return h.join(r, "territory_id", "full_outer").select(
        "territory_id",
        F.coalesce("hcp_count", F.lit(0)).cast("bigint").alias("hcp_count"),
        F.coalesce("rep_count", F.lit(0)).cast("bigint").alias("rep_count"),
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue per observed month with unrounded % change from the previous observed month."""
    m = sales.groupBy(F.trunc("sale_date", "month").alias("year_month")).agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("year_month"))
    return m.select(
        "year_month",
        "revenue",
        F.when(prev != 0, (F.col("revenue") - prev).cast("double") * 100 / prev.cast("double")).alias("mom_change_pct"),
    )


def revenue_by_territory(sales: DataFrame) -> DataFrame:
    """Revenue per non-NULL territory with its unrounded share of all such revenue."""
    per = sales.where(F.col("territory_id").isNotNull()).groupBy("territory_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    total = per.agg(F.sum("revenue").alias("_all"))
    return attach_row(per, total).select(
        "territory_id", "revenue", F.try_divide(F.col("revenue").cast("double") * 100, F.col("_all").cast("double")).alias("share_pct")
    )


def price_ranges(sales: DataFrame) -> DataFrame:
    """Lowest, mean and highest unit price per drug, rounded to whole units."""
    return (
        sales.where(F.col("drug_name").isNotNull())
        .groupBy("drug_name")
        .agg(
            F.round(F.min("unit_price"), 0).cast("double").alias("min_price"),
            dec_mean("unit_price", 0).alias("avg_price"),
            F.round(F.max("unit_price"), 0).cast("double").alias("max_price"),
        )
    )


def rep_variation(activity: DataFrame) -> DataFrame:
    """Min, median and max across reps of activities, distinct HCPs and positive rate."""
    per = activity.groupBy("rep_id").agg(
        F.count("activity_type").cast("double").alias("activities"),
        F.countDistinct("hcp_id").cast("double").alias("unique_hcps"),
        (F.count(F.when(F.col("outcome") == "Positive", 1)) / F.count(F.lit(1))).alias("positive_rate"),
    )
    per = materialize(per, run_dir(activity.sparkSession, "rep_variation"))
    long = per.unpivot("rep_id", ["activities", "unique_hcps", "positive_rate"], "metric", "v")
    bounds = long.groupBy("metric").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    middle = medians(long, "metric", "v", "median_value")
    return bounds.join(middle, "metric", "left").select("metric", "min_value", "median_value", "max_value")


def hcp_penetration(activity: DataFrame, hcps: DataFrame) -> DataFrame:
    """Distinct HCPs touched over master HCP rows (one row)."""
    t = activity.agg(F.countDistinct("hcp_id").alias("touched_hcps"))
    h = hcps.agg(F.count(F.lit(1)).alias("total_hcps"))
    return attach_row(t, h).select("touched_hcps", "total_hcps", div_or_null("touched_hcps", "total_hcps").alias("penetration"))


def campaign_outcomes(promos: DataFrame) -> DataFrame:
    """SUCCESS / NEUTRAL / FAILED by revenue ROI, with the prescription lift %."""
    uplift = F.col("revenue_after") - F.col("revenue_before")
    roi = F.try_divide(uplift.cast("double"), F.col("budget").cast("double"))
    gain, spent = F.when(F.col("budget") < 0, -uplift).otherwise(uplift), F.abs("budget")
    status = (
        F.when((F.col("budget") == 0) & uplift.isNotNull(), F.when(uplift > 0, "SUCCESS").otherwise("FAILED"))
        .when(gain * 2 > spent, "SUCCESS")
        .when(gain * 10 > -spent, "NEUTRAL")
        .otherwise("FAILED")
    )
    lift = F.col("prescriptions_after") - F.col("prescriptions_before")
    return promos.select(
        "campaign_id",
        "drug_name",
        roi.alias("roi"),
        F.round(F.try_divide((lift * 100).cast("double"), F.col("prescriptions_before").cast("double")), 1).alias("rx_lift_pct"),
        status.alias("status"),
    )


def campaign_status_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("campaigns"))


def kpi_invariants(
    target_penetration: DataFrame,
    campaign_efficiency: DataFrame,
    activity: DataFrame,
    brand_share: DataFrame,
    territory_kpis: DataFrame,
    channel_roi: DataFrame,
    campaign_lift: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """The dashboard's sanity rules: (rule_name, observed, passed); a NULL observation fails."""

    def one(df: DataFrame, name: str, observed, passes) -> DataFrame:
        obs = df.agg(observed.cast("double").alias("observed"))
        return obs.select(F.lit(name).alias("rule_name"), "observed", F.coalesce(passes(F.col("observed")), F.lit(False)).alias("passed"))

    bs = brand_share.agg(F.sum("revenue_share_pct").alias("_s"), F.count(F.lit(1)).alias("_n"))
    ts = territory_kpis.agg(F.sum("revenue_contribution_pct").alias("_s"), F.count(F.lit(1)).alias("_n"))

    def share_rule(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("rule_name"),
            F.col("_s").cast("double").alias("observed"),
            F.coalesce(F.abs(F.col("_s") - 100) <= F.lit(0.005) * F.col("_n"), F.lit(False)).alias("passed"),
        )

    gap = attach_row(
        channel_roi.agg(F.sum("incremental_revenue").alias("_a")),
        campaign_lift.agg(F.sum("incremental_revenue").alias("_b")),
    )
    rules = [
        one(target_penetration, "max_target_penetration_pct", F.max("target_penetration_pct"), lambda o: o <= 100),
        one(campaign_efficiency, "max_reach_rate_pct", F.max("reach_rate_pct"), lambda o: o <= 100),
        one(activity, "overall_avg_duration", F.avg("duration_minutes"), lambda o: (o >= 10) & (o <= 90)),
        share_rule(bs, "brand_share_total"),
        share_rule(ts, "territory_share_total"),
        gap.select(
            F.lit("channel_increment_gap").alias("rule_name"),
            (F.col("_a") - F.col("_b")).cast("double").alias("observed"),
            F.coalesce(F.col("_a") - F.col("_b") == 0, F.lit(False)).alias("passed"),
        ),
        one(segments, "segment_count", F.countDistinct("segment"), lambda o: o == 5),
    ]
    return _union(rules)
