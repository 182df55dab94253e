"""Plan properties: no Python in report plans, pruned scans, and results that
do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from rxpulse.operators import features
from rxpulse.plans import jobs
from rxpulse.plans.context import CleanTables

REPORTS = [
    "clean_sales",
    "sales_scorecard",
    "monthly_growth",
    "quota_attainment",
    "territory_scorecard",
    "specialty_mix",
    "rep_productivity",
    "rep_territory_value",
    "monthly_demand",
    "demand_features_leak_free",
    "territory_kpis",
    "sales_measures",
    "brand_share_measure",
    "territory_measures",
    "orphan_counts",
    "validate_warehouse",
    "constraint_violations",
    "sales_rollup",
    "approx_hcps_touched",
    "approx_unit_price_quantiles",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_sales_scan_is_pruned(spark, sf0001):
    plan = _plan(jobs.sales_scorecard(spark, sf0001))
    assert "loaded_at" not in plan
    plan = _plan(jobs.rep_productivity(spark, sf0001))
    assert "ReadSchema" in plan and "loaded_at" not in plan


@pytest.mark.parametrize("name", ["clean_prescriptions", "territory_scorecard", "specialty_mix", "promotion_kpis", "build_rep_features"])
def test_partitioning_does_not_change_results(spark, sf0001, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, sf0001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = getattr(jobs, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_sales_window_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.quota_attainment(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan and "LessThan(sale_date,2026-01-01)" in plan


def test_features_read_each_fact_once(spark, sf0001):
    # The plans start from the stored aggregates; the facts were read to write those.
    assert "pharma_sales" not in _plan(jobs.demand_features_leak_free(spark, sf0001))
    tables = CleanTables(spark, sf0001)
    plan = _plan(features.rfm_features(tables.prescriptions, tables.hcp_master))
    assert "prescriptions.parquet" not in plan and "hcp_master.parquet" in plan


def test_hot_key_is_reduced_before_the_shuffle(spark):
    from rxpulse.operators import cleaning
    from rxpulse.schemas import raw_schema

    # made-up prescriptions: one id carries a third of all rows
    rows = [(f"RX-{i}", "H1", "A", "C", "2024-01-01", 1, None, None, i) for i in range(200)]
    rows += [("RX-HOT", "H2", "B", "C", "2024-01-02", 2, None, None, 1000 + i) for i in range(100)]
    raw = spark.createDataFrame(rows, raw_schema("prescriptions")).repartition(4)
    out = cleaning.clean_prescriptions(raw)
    plan = _plan(out)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    hot = out.where("prescription_id = 'RX-HOT'").collect()
    assert len(hot) == 1 and hot[0].quantity == 2 and out.count() == 201
