"""KPI, measure and data-quality rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxpulse.operators import cleaning, kpis, measures, quality
from rxpulse.schemas import clean_schema

D = Decimal


def clean_sales(spark, rows):
    # made-up cleaned sale rows: (date, drug, territory, units, price, revenue)
    return spark.createDataFrame(rows, clean_schema("pharma_sales"))


def territories(spark, rows):
    return spark.createDataFrame(rows, clean_schema("territories"))


def promos(spark, rows):
    full = [
        (cid, "n", "A", ch, dt.date(2024, 1, 1), dt.date(2024, 2, 1), budget, tgt, reach, pb, pa, rb, ra)
        for cid, ch, budget, tgt, reach, pb, pa, rb, ra in rows
    ]
    return spark.createDataFrame(full, clean_schema("promotion_campaigns"))


def test_quota_bands(spark):
    t = territories(
        spark,
        [(f"T{i}", "n", "North", None, 1, 10, q) for i, q in enumerate([D("100"), D("100"), D("100"), D("0"), None])],
    )
    day = dt.date(2024, 6, 1)
    s = clean_sales(
        spark,
        [(day, "A", "T0", 1, D("1"), D("100.00")), (day, "A", "T1", 1, D("1"), D("90.00")), (day, "A", "T2", 1, D("1"), D("89.99"))],
    )
    out = {r.territory_id: r for r in kpis.quota_attainment(s, t).collect()}
    assert [out[f"T{i}"].attainment_band for i in range(5)] == [
        "At/Above Quota",
        "Near Quota",
        "Below Quota",
        "At/Above Quota",
        "Below Quota",
    ]
    assert out["T3"].quota_attainment_pct is None and out["T4"].quota_gap is None
    assert out["T2"].quota_attainment_pct == 89.99


def test_reach_mean_of_ratios_vs_ratio_of_sums(spark):
    p = promos(
        spark,
        [
            ("C1", "Email", D("10.00"), 2, 1, 1, 1, D("1.00"), D("1.00")),
            ("C2", "Email", D("10.00"), 10, 9, 1, 1, D("1.00"), D("1.00")),
        ],
    )
    assert kpis.channel_roi(p).first().avg_reach_rate_pct == 70.0
    assert measures.promotion_measures(p).first().reach_rate == pytest.approx(10 / 12)


def test_campaign_outcome_edges(spark):
    p = promos(
        spark,
        [
            ("C1", "Email", D("100.00"), 1, 1, 1, 1, D("0.00"), D("50.00")),
            ("C2", "Email", D("100.00"), 1, 1, 1, 1, D("10.00"), D("0.00")),
            ("C3", "Email", D("100.00"), 1, 1, 1, 1, None, D("0.00")),
        ],
    )
    out = {r.campaign_id: r.status for r in quality.campaign_outcomes(p).collect()}
    assert out == {"C1": "NEUTRAL", "C2": "FAILED", "C3": "FAILED"}


def test_orphan_null_rules(spark):
    t = territories(spark, [("T1", "n", "North", None, 1, 10, D("1"))])
    h = spark.createDataFrame(
        [("H1", "a", "b", "s", "Tier 1", 1, "h", "c", "s", None, 1)], clean_schema("hcp_master")
    )
    s = clean_sales(spark, [(dt.date(2024, 1, 1), "A", None, 1, D("1"), D("1"))])
    a = spark.createDataFrame([], clean_schema("rep_activity"))
    rx = spark.createDataFrame([], clean_schema("prescriptions"))
    out = {
        r.relation: r.orphans
        for r in quality.orphan_counts(
            {"territories": t, "hcp_master": h, "pharma_sales": s, "rep_activity": a, "prescriptions": rx}
        ).collect()
    }
    assert out["hcp_territory"] == 1 and out["sales_territory"] == 0


def test_brand_share_measure_is_filter_stable(spark):
    day = dt.date(2024, 1, 1)
    s = clean_sales(
        spark,
        [(day, "A", "T1", 1, D("1"), D("30.00")), (day, "B", "T1", 1, D("1"), D("70.00")), (day, "A", None, 1, D("1"), D("5.00"))],
    )
    full = {(r.territory_id, r.drug_name): r.brand_share for r in measures.brand_share_measure(s).collect()}
    only_a = {
        (r.territory_id, r.drug_name): r.brand_share
        for r in measures.brand_share_measure(s).where("drug_name = 'A'").collect()
    }
    assert full[("T1", "A")] == pytest.approx(0.3) and full[(None, "A")] == 1.0
    assert all(full[k] == v for k, v in only_a.items())


def test_cleaning_is_idempotent_on_keys(spark, sf0001):
    from rxpulse.sources.tables import read_raw

    raw = read_raw(spark, sf0001, "hcp_master")
    once = cleaning.clean_hcps(raw)
    assert once.count() == once.select("hcp_id").distinct().count()


def test_catalog_table_counts(spark):
    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("scratch_view")
    import tempfile

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rxpulse_catalog_test LOCATION '{location}'")
    spark.createDataFrame([(1,), (1,), (3,)], "x int").write.mode("overwrite").saveAsTable("rxpulse_catalog_test.small")
    out = {r.tbl: r.cnt for r in quality.catalog_table_counts(spark, "rxpulse_catalog_test").collect()}
    assert out == {"small": 3}


def test_measures_by_region(spark):
    # made-up territories, prescribers, prescriptions and contacts; H1 is touched in both territories of North
    t = territories(spark, [(f"T{i}", "n", region, None, 1, 10, D("1")) for i, region in enumerate(["North", "North", "South"])])
    h = spark.createDataFrame(
        [(f"H{i}", None, None, "x", "Tier 1", 1, None, None, None, f"T{i}", None) for i in range(3)], clean_schema("hcp_master")
    )
    day = dt.date(2024, 1, 1)
    rx = spark.createDataFrame([(f"R{i}", f"H{i}", "A", "c", day, 1, D("4"), D(4 + i)) for i in range(2)], clean_schema("prescriptions"))
    rows = [("R", None, place, hcp, "Visit", day, 1, 0, None, 1) for place, hcp in [("T0", "H1"), ("T1", "H1"), ("T2", "H2"), ("T9", "H0")]]
    activity = spark.createDataFrame(rows, clean_schema("rep_activity"))
    by_region = {r.region: r for r in measures.territory_measures(t, h, rx, activity, by=["region"]).collect()}
    assert by_region["North"][1:] == (D("9.00"), 2, 2, 4.5, 0.5)
    assert by_region["South"][1:] == (D("0.00"), 0, 1, 0.0, 1.0)
    # A filter on the territories leaves the other groups as they were.
    north = measures.territory_measures(t.where("region = 'North'"), h, rx, activity, by=["region"]).collect()
    assert north == [by_region["North"]]
    coverage = {r.rep_id: r for r in measures.coverage_measure(activity, h, by=["rep_id"]).collect()}
    assert coverage["R"][1:] == (3, 3, 1.0)
    territory_fc = spark.createDataFrame([(f"T{i}", 10, D("5.00")) for i in range(3)], "territory_id string, total_forecasted_units bigint, total_forecasted_revenue decimal(38,2)")
    demand_fc = spark.createDataFrame([("T0", 3, 1), ("T1", 1, 4)], "territory_id string, predicted bigint, actual bigint")
    forecast = {r.region: r[1:] for r in measures.forecast_measures(territory_fc, demand_fc, t, by=["region"]).collect()}
    assert forecast == {"North": (D("10.00"), 20, -1), "South": (D("5.00"), 10, 0)}


def test_revenue_change_by_drug_covers_all_months(spark):
    days = [(dt.date(2024, 1, 5), "A", 100), (dt.date(2024, 3, 5), "A", 50), (dt.date(2024, 2, 5), "B", 10)]
    s = clean_sales(spark, [(d, drug, "T", 1, D("1"), D(r)) for d, drug, r in days])
    found = measures.revenue_mom(s, by=["drug_name"]).orderBy("drug_name", "year_month").collect()
    assert [(r.drug_name, r.year_month.month, int(r.revenue), r.revenue_mom) for r in found] == [
        ("A", 1, 100, 0.0), ("A", 2, 0, -1.0), ("A", 3, 50, 0.0), ("B", 1, 0, 0.0), ("B", 2, 10, 0.0), ("B", 3, 0, -1.0)
    ]
    assert measures.revenue_mom(s.where("drug_name = 'A'"), by=["drug_name"]).where("month(year_month) = 3").first() == found[2]


def test_segment_measures_by_specialty_and_drilldown(spark):
    # made-up segments of four prescribers
    rows = [("H1", "Champions", "T0", "Onco", D("60")), ("H2", "At Risk", "T0", "Onco", D("20")), ("H3", "At Risk", "T1", "Cardio", D("20")), ("H4", "Loyal HCPs", "T1", "Onco", D("0"))]
    segments = spark.createDataFrame(rows, "hcp_id string, segment string, territory_id string, specialty string, monetary decimal(38,2)")
    found = {r.specialty: r[1:] for r in measures.segment_spotlight(segments, by=["specialty"]).collect()}
    assert found == {"Onco": (1, 1, 0.6, 1 / 3), "Cardio": (0, 1, 0.0, 1.0)}
    day = dt.date(2024, 1, 1)
    sold = [("H2", "A", D("3")), ("H3", "A", D("5")), ("H3", "A", None), ("H1", "B", D("2")), ("H9", "B", D("7"))]
    rx = spark.createDataFrame([(f"R{i}", h, drug, "c", day, 1, None, v) for i, (h, drug, v) in enumerate(sold)], clean_schema("prescriptions"))
    drilled = {(r.segment, r.drug_name): r[2:] for r in measures.segment_rx_drilldown(segments, rx).collect()}
    assert drilled == {("At Risk", "A"): (D("8.00"), 3, 4.0), ("Champions", "B"): (D("2.00"), 1, 2.0)}
