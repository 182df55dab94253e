"""Forecasts ahead, CSV exports, versioned warehouse tables, rejected rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxpulse.operators import cleaning, outlook, quarantine, response
from rxpulse.plans import batch, jobs
from rxpulse.plans.context import CleanTables
from rxpulse.schemas import clean_schema
from rxpulse.sources import files
from rxpulse.sources.tables import RawTables

DEMAND = "year_month date, drug_name string, territory_id string, units_sold bigint, avg_unit_price double"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _months(first: dt.date, n: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(n)]


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_forecasts_beat_the_mean(spark, request, data, folder):
    sales = CleanTables(spark, request.getfixturevalue(data)).pharma_sales
    forecasts = batch.forecast_next_months(spark, sales, folder)
    series = sales.where("drug_name is not null and territory_id is not null").select("drug_name", "territory_id").distinct().count()
    last = sales.agg(F.trunc(F.max("sale_date"), "month")).first()[0]
    assert forecasts.count() == 3 * series
    assert sorted(r.year_month for r in forecasts.select("year_month").distinct().collect()) == _months(last, 4)[1:]
    assert forecasts.where("forecast_units < 0 or forecast_units is null").isEmpty()
    tested = spark.read.parquet(folder + "/backtest")
    assert sorted(r.year_month for r in tested.collect()) == sorted(_months(dt.date(last.year - 1, last.month, 1), 13)[-3:])
    error = tested.agg(*(F.sum(F.col("forecasts") * F.col(c)).alias(c) for c in ("model_mae", "mean_mae"))).first()
    assert error.model_mae < error.mean_mae
    assert os.path.isdir(folder + "/model")


def test_forecasts_of_short_histories(spark):
    # made-up demand: one series with a gap and a late price, one that ended
    rows = [(dt.date(2024, 1, 1), "A", "T", 10, 2.5), (dt.date(2024, 3, 1), "A", "T", 10, None), (dt.date(2024, 1, 1), "B", "T", 4, None)]
    history = outlook.series_history(spark.createDataFrame(rows, DEMAND))
    assert {r.drug_name: (r.units, r.last_unit_price) for r in history.collect()} == {"A": ([10, 0, 10], 2.5), "B": ([4, 0, 0], None)}
    found = outlook.forecast_ahead(outlook.fit_next_month(history), history, 3).collect()
    assert sorted({r.year_month for r in found}) == _months(dt.date(2024, 4, 1), 3)
    for r in found:
        assert r.forecast_revenue == (None if r.drug_name == "B" else Decimal(str(r.forecast_units * 2.5)))
    single = outlook.series_history(spark.createDataFrame(rows[:1], DEMAND))
    assert outlook.fit_next_month(single) is None
    assert [r.forecast_units for r in outlook.forecast_ahead(None, single, 3).collect()] == [10, 10, 10]
    assert outlook.backtest(single, 3).count() == 0


def test_predicted_months_feed_later_ones(spark):
    """Series that double each month go on doubling, which takes the month predicted before."""
    start = _months(dt.date(2023, 1, 1), 14)
    rows = [(m, f"D{k}", "T", k * 2**i, 1.0) for k in range(1, 9) for i, m in enumerate(start)]
    history = outlook.series_history(spark.createDataFrame(rows, DEMAND))
    found = outlook.forecast_ahead(outlook.fit_next_month(history), history, 3)
    ratios = found.withColumn("known", F.expr("cast(substr(drug_name, 2) as int) * power(2, 13)"))
    for r in ratios.collect():
        step = (r.year_month.year - 2024) * 12 + r.year_month.month - 2
        assert r.forecast_units / r.known == pytest.approx(2**step, rel=0.05)


def test_csv_keeps_odd_texts(spark, folder):
    texts = ["a,b", 'say "x"', '"', "back\\slash", "\\", '\\"', "line\nbreak", "cr\rlf\r\n", " padded ", "\ttab\t", "é日本", "", None, "null", "#no comment", "'"]
    rows = [(t, i, Decimal("1.50"), dt.date(2024, 1, 1) if i % 2 else None, 0.1 * i) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[0]], "t string, i int, m decimal(10,2), d date, f double").repartition(3)
    files.write_csv(df, folder + "/csv")
    back = files.read_csv(spark, folder + "/csv", df.schema)
    assert {(r.i, r.t) for r in back.collect()} == {(i, t or None) for i, t in enumerate(texts)}
    assert tuple(files.changed_rows(df, back).first()) == (len(rows) + 1, len(rows) + 1, 0)


def test_changed_rows_match_repeats_one_to_one(spark):
    one = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "")], "x string, y string")
    two = spark.createDataFrame([("a", ""), (None, "a"), ("b", None), ("c", "c")], "x string, y string")
    assert tuple(files.changed_rows(one, two).first()) == (4, 4, 1)
    assert tuple(files.changed_rows(one.limit(0), two).first()) == (0, 4, 0)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_kept_and_rejected_rows_add_up(spark, request, data, folder):
    data_dir = request.getfixturevalue(data)
    raw = RawTables(spark, data_dir)
    report = batch.quarantine_rejected_rows(spark, data_dir, folder).collect()
    for name, rule in quarantine.RULES.items():
        table = getattr(raw, name)
        rejected = sum(r.rows for r in report if r.table_name == name)
        assert rejected + cleaning.CLEANERS[name](table).count() == table.count()
        kept = quarantine.with_reason(table, rule).where("reason is null").select(*rule.record)
        assert kept.count() == kept.distinct().count()
        assert spark.read.parquet(f"{folder}/{name}").drop("reason").exceptAll(table).isEmpty()


def test_contacts_on_one_day_both_count(spark):
    # made-up contacts and prescriptions
    day = dt.date(2023, 1, 31)
    contact = ("R", None, None, "H", "Visit", day, 10, 0, None, 1)
    activity = spark.createDataFrame([contact, (*contact[:9], 2), (*contact[:3], None, *contact[4:9], 3)], clean_schema("rep_activity"))
    dates = [dt.date(2022, 12, 31), dt.date(2023, 1, 1), day, dt.date(2023, 3, 2), dt.date(2023, 3, 2), dt.date(2023, 3, 3)]
    rx = spark.createDataFrame(
        [(f"RX{i}", "H", "D", None, d, 1, Decimal("2.00"), Decimal("2.00") if i != 4 else None) for i, d in enumerate(dates)],
        clean_schema("prescriptions"),
    )
    (row,) = response.contact_prescription_response(activity, rx).collect()
    assert tuple(row) == ("R", "Visit", 2, 2, 4, Decimal("4.00"), Decimal("4.00"), 1.0)


@pytest.fixture(scope="module")
def few_rounds():
    """Forecast model runs with few rounds, so that the jobs around them can be tested quickly."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs.models.run_forecast, "__defaults__", ("series", None, batch.forecasting.TreeSettings(rounds=3), None))
        yield


def test_dashboard_export_reads_back_unchanged(spark, sf0001, few_rounds):
    report = jobs.export_dashboard_csv(spark, sf0001).collect()
    assert len(report) == 9
    assert all(r.rows_written == r.rows_read > 0 and r.rows_changed == 0 for r in report)


def test_nightly_run_goes_on_where_it_stopped(spark, sf0001, monkeypatch):
    settings = batch.forecasting.TreeSettings(rounds=2)
    first = sorted(map(tuple, batch.nightly_run(spark, sf0001, forecast_settings=settings).collect()))

    def never(*_, **__):
        raise AssertionError("a finished stage was run again")

    for module, name in [(batch.features, "demand_features"), (batch.features, "rfm_features"), (batch.features, "rep_features"),
                         (batch.models, "run_segmentation"), (batch.models, "run_forecast")]:
        monkeypatch.setattr(module, name, never)
    assert sorted(map(tuple, batch.nightly_run(spark, sf0001, forecast_settings=settings).collect())) == first
