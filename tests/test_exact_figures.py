"""Figures on the edge of rounding, of a bin or of a status, and divisors of zero."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxpulse.functions import dec_mean, dec_ratio, plain_mean
from rxpulse.operators import quality


@pytest.mark.parametrize(
    ("a", "b", "places", "scale", "want"),
    [
        ("1234499.96", "10000000", 2, 100, 12.34),
        ("45996", "1021", 1, 1, 45.0),
        ("1", "8", 2, 1, 0.13),
        ("-1", "8", 2, 1, -0.13),
        ("-1", "-8", 2, 1, 0.13),
        ("5", "0", 2, 1, None),
        (None, "3", 2, 1, None),
    ],
)
def test_ratio_is_rounded_once(spark, a, b, places, scale, want):
    row = spark.range(1).select(dec_ratio(F.lit(a), F.lit(b), places, scale).alias("x")).first()
    assert row.x == want


def test_means(spark):
    prices = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "p string").select(F.col("p").cast("decimal(10,2)"))
    row = prices.agg(plain_mean("p").alias("plain"), dec_mean("p", 1).alias("rounded")).first()
    assert row.plain == pytest.approx(4 / 3, abs=1e-12)
    assert row.rounded == 1.3


def test_campaign_that_loses_a_tenth_has_failed(spark):
    promos = spark.createDataFrame(
        [("C1", "D", "89129.80", "10000.00", "1087.02", 10, 10), ("C2", "D", "100.00", "0.00", "50.00", 10, 10)],
        "campaign_id string, drug_name string, budget string, revenue_before string, revenue_after string, "
        "prescriptions_before int, prescriptions_after int",
    )
    promos = promos.withColumns({c: F.col(c).cast("decimal(14,2)") for c in ("budget", "revenue_before", "revenue_after")})
    found = {r.campaign_id: r.status for r in quality.campaign_outcomes(promos).collect()}
    assert found == {"C1": "FAILED", "C2": "NEUTRAL"}


def test_share_of_no_revenue_is_unknown(spark):
    sales = spark.createDataFrame([("T1", "0.00"), ("T2", "0.00")], "territory_id string, revenue string")
    rows = quality.revenue_by_territory(sales.withColumn("revenue", F.col("revenue").cast("decimal(14,2)"))).collect()
    assert [r.share_pct for r in rows] == [None, None]
