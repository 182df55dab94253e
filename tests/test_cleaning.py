"""Cleaning rules on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rxpulse.operators import cleaning
from rxpulse.schemas import raw_schema

TS = dt.datetime(2024, 1, 1, 12, 0)


def sales(spark, rows):
    # made-up sale rows for the test: (date text, drug, territory, units, price, revenue)
    return spark.createDataFrame([(*r, TS) for r in rows], raw_schema("pharma_sales"))


def test_clean_sales_rules(spark):
    rows = [
        ("2024-01-05", "A", "T1", -3, Decimal("1.00"), Decimal("-5.00")),
        ("2024-01-05", "A", "T1", None, Decimal("1.00"), Decimal("5.00")),
        ("2024-01-05", "A", "T1", None, Decimal("1.00"), Decimal("5.00")),  # exact repeat
        ("2024-01-05", "A", "T1", -4, Decimal("1.00"), Decimal("-6.00")),  # equal to row 1 only after clipping
        ("2024-02-30", "A", "T1", 1, Decimal("1.00"), Decimal("1.00")),  # impossible day
        (" 2024-01-05", "A", "T1", 1, Decimal("1.00"), Decimal("1.00")),  # padded
        ("05/01/2024", "A", "T1", 1, Decimal("1.00"), Decimal("1.00")),  # other order
        ("", "A", "T1", 1, Decimal("1.00"), Decimal("1.00")),
        (None, "A", "T1", 1, Decimal("1.00"), Decimal("1.00")),
        ("2024-01-06", None, "T1", 1, Decimal("1.00"), Decimal("1.00")),
        ("2024-01-06", "A", "T1", 1, Decimal("1.00"), None),
        ("2024-01-07", "A ", "T1", 2, Decimal("1.00"), Decimal("2.00")),
    ]
    out = cleaning.clean_sales(sales(spark, rows)).collect()
    assert len(out) == 4
    units = sorted((r.units_sold is None, r.units_sold) for r in out)
    assert units == [(False, 0), (False, 0), (False, 2), (True, None)]
    assert all(r.revenue >= 0 for r in out)
    assert {r.drug_name for r in out} == {"A", "A "}


def test_clean_prescriptions_bad_first_copy_removes_id(spark):
    rows = [
        ("RX-1", "H1", "A", "C", "N/A", 2, Decimal("3.00"), Decimal("6.00"), 1),
        ("RX-1", "H1", "A", "C", "2024-01-01", 2, Decimal("3.00"), Decimal("6.00"), 2),
        ("RX-2", "H1", "A", "C", "2024-01-01", 0, Decimal("3.50"), Decimal("99.00"), 3),
        ("RX-3", "H1", "A", "C", "2024-01-01", None, Decimal("3.50"), Decimal("99.00"), 4),
    ]
    out = {r.prescription_id: r for r in cleaning.clean_prescriptions(spark.createDataFrame(rows, raw_schema("prescriptions"))).collect()}
    assert set(out) == {"RX-2", "RX-3"}
    assert out["RX-2"].quantity == 1 and out["RX-2"].total_value == Decimal("3.50")
    assert out["RX-3"].quantity is None and out["RX-3"].total_value is None


def test_clean_promotions_reach_and_budget(spark):
    base = ("C", "n", "A", "Email", "2024-01-01", "2023-12-01")
    rows = [
        ("C1", *base[1:], Decimal("-1.00"), 80, None, 1, 2, Decimal("1.00"), Decimal("2.00")),
        ("C2", *base[1:], None, None, None, 1, 2, Decimal("1.00"), Decimal("2.00")),
        ("C3", *base[1:], Decimal("5.00"), 10, 12, 1, 2, Decimal("1.00"), Decimal("2.00")),
    ]
    out = {r.campaign_id: r for r in cleaning.clean_promotions(spark.createDataFrame(rows, raw_schema("promotion_campaigns"))).collect()}
    assert out["C1"].hcps_reached == 80 and out["C1"].budget == Decimal("0.00")
    assert out["C2"].hcps_reached is None and out["C2"].budget is None
    assert out["C3"].hcps_reached == 10
    assert out["C1"].end_date < out["C1"].start_date  # kept, not dropped


def test_clean_hcps_first_row_and_fills(spark):
    rows = [
        ("H1", "a", "b", None, None, 75, "h", "c", "s", "T1", 1, 2),
        ("H1", "x", "y", "Oncology", "Tier 1", 5, "h", "c", "s", "T2", 1, 1),
        ("H2", "a", "b", None, None, -3, "h", "c", "s", None, None, 3),
    ]
    out = {r.hcp_id: r for r in cleaning.clean_hcps(spark.createDataFrame(rows, raw_schema("hcp_master"))).collect()}
    assert out["H1"].first_name == "x" and out["H1"].territory_id == "T2"
    assert out["H2"].specialty == "General Practice" and out["H2"].tier == "Tier 3"
    assert out["H2"].years_experience == 0


def test_clean_activity_collapses_records_to_lowest_line(spark):
    rec = ("R1", "n", "T1", "H1", "Visit", "2024-01-01", 500, -2, "Positive")
    rows = [(*rec, TS, 7), (*rec, TS, 3), ("R1", "n", "T1", "H1", "Visit", "2024-13-01", 5, 1, "Positive", TS, 9)]
    out = cleaning.clean_activity(spark.createDataFrame(rows, raw_schema("rep_activity"))).collect()
    assert len(out) == 1
    assert out[0].line_no == 3 and out[0].duration_minutes == 480 and out[0].samples_left == 0
