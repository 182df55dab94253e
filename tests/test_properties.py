"""Properties: cleaning is idempotent and keeps its laws on random input;
shares add up to the whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxpulse.operators import cleaning, quality
from rxpulse.plans import jobs
from rxpulse.schemas import raw_schema

# made-up sale rows: a few date texts (valid, impossible, padded, other order), drugs with case
# and space variants, and small signed amounts so repeats and clipping collisions are common
DATES = st.sampled_from(["2024-01-05", "2024-02-30", " 2024-01-05", "05/01/2024", "", None, "2023-12-31"])
DRUGS = st.sampled_from(["A", "A ", "a", None])
AMOUNTS = st.one_of(st.none(), st.integers(-3, 3))
ROWS = st.lists(st.tuples(DATES, DRUGS, st.sampled_from(["T1", None]), AMOUNTS, AMOUNTS), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_clean_sales_laws_and_idempotence(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    data = [
        (d, drug, terr, u, Decimal("1.00"), None if r is None else Decimal(r), ts) for d, drug, terr, u, r in rows
    ]
    raw = spark.createDataFrame(data, raw_schema("pharma_sales"))
    out = cleaning.clean_sales(raw)
    got = out.collect()
    assert all(r.revenue >= 0 and r.drug_name is not None and r.sale_date is not None for r in got)
    assert all(r.units_sold is None or r.units_sold >= 0 for r in got)
    assert len(got) <= len({tuple(x[:6]) for x in data})
    again = cleaning.clean_sales_rows(
        out.withColumn("sale_date", F.date_format("sale_date", "yyyy-MM-dd")).withColumn("loaded_at", F.lit(ts))
    )
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_shares_add_up(spark, sf001):
    brands = jobs.brand_share(spark, sf001)
    n = brands.count()
    assert abs(brands.agg(F.sum("revenue_share_pct")).first()[0] - 100) <= 0.005 * n + 1e-9
    terr = jobs.revenue_by_territory(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert terr == pytest.approx(100.0, abs=1e-9)
    counts = quality.value_counts({"hcp_master": jobs.clean_hcps(spark, sf001)}, {"hcp_master": ["tier", "state"]})
    per_col = {r.column_name: r.s for r in counts.groupBy("column_name").agg(F.sum("frequency").alias("s")).collect()}
    assert set(per_col.values()) == {jobs.clean_hcps(spark, sf001).count()}
