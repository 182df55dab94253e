"""Sketch estimates within their stated error, and measures at other grains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rxpulse.operators import measures, rollups
from rxpulse.plans.context import CleanTables


def test_hcps_touched_estimate_within_bound(spark, sf001):
    act = CleanTables(spark, sf001).rep_activity
    est = rollups.approx_hcps_touched(act)
    exact = act.groupBy(F.trunc("activity_date", "month").alias("year_month"), "territory_id").agg(
        F.countDistinct("hcp_id").alias("exact")
    )
    j = est.join(exact, [est.year_month.eqNullSafe(exact.year_month), est.territory_id.eqNullSafe(exact.territory_id)]).toPandas()
    ok = np.where(j["exact"] < 20, (j["hcps_touched_estimate"] - j["exact"]).abs() <= 1,
                  (j["hcps_touched_estimate"] - j["exact"]).abs() <= 0.05 * j["exact"])
    assert len(j) == est.count() and ok.mean() >= 0.95


def test_price_quantiles_within_rank_error(spark, sf001):
    sales = CleanTables(spark, sf001).pharma_sales
    got = {r.drug_name: r for r in rollups.approx_unit_price_quantiles(sales).collect()}
    prices = sales.where("drug_name IS NOT NULL AND unit_price IS NOT NULL").groupBy("drug_name").agg(
        F.sort_array(F.collect_list(F.col("unit_price").cast("double"))).alias("p")
    )
    for r in prices.collect():
        g, p = got[r.drug_name], np.array(r.p)
        assert g.n_prices == len(p) and g.p25 <= g.p50 <= g.p75
        for q, v in [(0.25, g.p25), (0.5, g.p50), (0.75, g.p75)]:
            lo, hi = np.searchsorted(p, float(v), "left"), np.searchsorted(p, float(v), "right")
            assert hi > lo  # the value is one of the drug's prices
            target = q * len(p)
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= max(0.01 * len(p), 1)


def test_measures_at_a_finer_grain_add_up(spark, sf001):
    t = CleanTables(spark, sf001)
    coarse = {r.channel: r for r in measures.promotion_measures(t.promotion_campaigns).collect()}
    fine = measures.promotion_measures(t.promotion_campaigns, by=["channel", "drug_name"])
    # budgets add up across the finer grain (differences of sums need not, when a side is NULL)
    sums = fine.groupBy("channel").agg(F.sum("total_budget").alias("b")).collect()
    for r in sums:
        assert r.b == coarse[r.channel].total_budget
    by_type = measures.activity_measures(t.rep_activity, by=["territory_id", "activity_type"])
    assert by_type.agg(F.sum("total_activities")).first()[0] == t.rep_activity.count()


def test_sales_measures_other_grain_and_filter(spark, sf001):
    sales = CleanTables(spark, sf001).pharma_sales
    out = measures.sales_measures(sales, by=["territory_id", "drug_name"])
    totals = out.where("is_total").select("territory_id", "total_revenue")
    parts = out.where("NOT is_total").groupBy("territory_id").agg(F.sum("total_revenue").alias("s"))
    j = totals.join(parts, totals.territory_id.eqNullSafe(parts.territory_id))
    assert j.where(F.col("total_revenue") != F.col("s")).count() == 0
    share = measures.brand_share_measure(sales)
    filtered = measures.brand_share_measure(sales).where(F.col("drug_name").startswith("A"))
    assert filtered.exceptAll(share.where(F.col("drug_name").startswith("A"))).count() == 0
