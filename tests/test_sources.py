"""Sources and sinks: label JSON flattening, wide-table melt, feed mapping,
file round trips and warehouse loading."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from rxpulse.sources import feeds, files, wide_sales
from rxpulse.schemas import raw_schema


def _pages(spark, bodies):
    rows = [(i + 1, dt.datetime(2025, 1, 1), json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, raw_schema("drug_label_pages"))


def test_unpivot_keeps_nulls_and_drops_bad_dates(spark):
    cols = wide_sales.ATC_CLASSES
    rows = [("1/2/2010", *[1.0] * 8), ("2010-01-03", -1.0, None, *[2.0] * 6), ("2010-02-30", *[1.0] * 8), ("n/a", *[1.0] * 8)]
    wide = spark.createDataFrame(rows, raw_schema("atc_sales_wide"))
    out = wide_sales.unpivot_sales(wide).collect()
    assert len(out) == 16
    neg = [r for r in out if r.drug_name == cols[0] and r.sale_date == dt.date(2010, 1, 3)][0]
    assert neg.units_sold == -1.0 and neg.revenue == 0.0
    null = [r for r in out if r.drug_name == cols[1] and r.sale_date == dt.date(2010, 1, 3)][0]
    assert null.units_sold is None and null.revenue is None


def test_feed_aliases_price_and_territory(spark):
    feed = spark.createDataFrame(
        [("2024-01-05", "A", 4.0, 10.0), ("bad", "B", 0.0, 3.0)], "Date string, Product string, Quantity double, Sales double"
    )
    out = feeds.standardize_columns(feed).collect()
    assert out[0].unit_price == 2.5 and out[1].unit_price == 3.0
    assert out[1].sale_date is None
    again = feeds.standardize_columns(feed).collect()
    assert [r.territory_id for r in out] == [r.territory_id for r in again]
    assert all(r.territory_id.startswith("TER-0") for r in out)
    assert feeds.missing_required(spark.createDataFrame([("x",)], "Product string")) == ["sale_date", "units_sold", "revenue"]


def test_csv_and_metrics_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a,b", 1, None), ('q"x', None, 2.5)], "s string, i int, d double")
    files.write_csv(df, os.path.join(folder, "csv"))
    back = files.read_csv(spark, os.path.join(folder, "csv"), "s string, i int, d double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    m = spark.createDataFrame([(5, 0.3713)], "k int, silhouette double")
    files.write_metrics(m, os.path.join(folder, "metrics"))
    assert files.read_metrics(spark, os.path.join(folder, "metrics"), "k int, silhouette double").first() == m.first()
