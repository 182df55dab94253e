"""Approximate distinct counts and quantiles, and grouping-set rollups.

Sketch aggregates (HyperLogLog++, Greenwald-Khanna) merge partial states
map-side, so a hot key costs one small sketch per task instead of a
shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def approx_hcps_touched(activity: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (activity month, territory): exact activity count and an HLL++ estimate of distinct HCPs.

    With rsd 0.02 the sketch has 4,096 registers (about 3 KB per group) and a
    relative standard error near 1.7%, so 5% is about three standard errors;
    small counts are kept exactly by the sketch's sparse mode.
    """
    return activity.groupBy(F.trunc("activity_date", "month").alias("year_month"), "territory_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.approx_count_distinct("hcp_id", rsd).cast("bigint").alias("hcps_touched_estimate"),
    )


def approx_unit_price_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per drug: price count and approximate quartiles; rank error at most 1/accuracy of the count."""
    priced = sales.where(F.col("drug_name").isNotNull() & F.col("unit_price").isNotNull())
    agg = priced.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "drug_name",
        "n_prices",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
    )


def sales_rollup(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue, units and transactions over (region, territory, quarter) with subtotals and a grand total.

    Sales are summed per territory and quarter before they meet the territories, so only sums are copied
    for the subtotals.
    """
    per = sales.groupBy("territory_id", F.trunc("sale_date", "quarter").alias("quarter_start")).agg(
        F.sum("revenue").alias("_revenue"), F.sum("units_sold").alias("_units"), F.count(F.lit(1)).alias("_sales")
    )
    dims = territories.select("territory_id", "region")
    j = per.join(dims, "territory_id", "left").withColumn(
        "territory_id", F.when(F.col("region").isNotNull(), F.col("territory_id"))
    )
    agg = j.rollup("region", "territory_id", "quarter_start").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_revenue").cast(MONEY).alias("revenue"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_sales").alias("transactions"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("level"), "region", "territory_id", "quarter_start", "revenue", "units", "transactions"
    )
