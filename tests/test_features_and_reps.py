"""Series features, rep scores and their summaries on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxpulse.operators import features
from rxpulse.schemas import clean_schema


def _series(spark):
    # made-up monthly sales of one drug in one territory: Jan 10, Feb 20, Apr 60 units
    rows = [(dt.date(2024, m, 3), "A", "T1", u, Decimal("2.00"), Decimal(u)) for m, u in [(1, 10), (2, 20), (4, 60)]]
    return spark.createDataFrame(rows, clean_schema("pharma_sales"))


def test_demand_features_rows_not_months(spark):
    out = {r.year_month.month: r for r in features.demand_features(_series(spark)).collect()}
    assert sorted(out) == [2, 4]
    apr = out[4]
    assert apr.lag_1 == 20 and apr.lag_3 is None
    assert apr.rolling_mean_3 == pytest.approx(30.0)
    assert apr.rolling_std_3 == pytest.approx(26.4575, abs=1e-4)
    assert apr.is_quarter_end == 0 and apr.day_of_week == 0  # 2024-04-01 is a Monday
    assert out[2].rolling_std_3 == pytest.approx(7.0711, abs=1e-4)


def test_demand_features_leak_free(spark):
    out = {r.year_month.month: r for r in features.demand_features(_series(spark), leak_free=True).collect()}
    assert out[2].rolling_mean_3 == 10.0 and out[2].rolling_std_3 == 0.0
    assert out[4].rolling_mean_3 == pytest.approx(15.0)
    assert out[4].n_transactions == 1


def _card(spark, scores):
    rows = [(f"R{i:02d}", f"n{i}", "T1", s) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "rep_id string, rep_name string, territory_id string, productivity_score double")


def test_rep_scoring_end_to_end_tiers_cover_all(spark, sf001):
    from rxpulse.plans import jobs

    card = jobs.score_sales_reps(spark, sf001)
    tiers = {r.performance_tier for r in card.collect()}
    assert tiers <= {"Underperformer", "Average", "Above Average", "Top Performer"}
    top = jobs.top_vs_bottom(spark, sf001).collect()
    assert [r.metric for r in top][0] == "Avg Activities" and len(top) == 6
