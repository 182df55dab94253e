"""Demand forecasts for months that have no sales yet.

Every drug and territory is one series of monthly units without gaps.  A linear
model learns next month's units from the series' last twelve months.  To look
further ahead, each predicted month joins the history that the next one is
predicted from.  A series travels as one short array (one number per month), so
no step shuffles data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import attach_row

WINDOW = 12
MEANS = (2, 3, 6, 12)
FEATURES = ["last_month", *(f"mean_{k}" for k in MEANS), "year_ago"]
MONEY = "decimal(38,2)"


def _month_number(date: str) -> Column:
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def _month_start(number: Column) -> Column:
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def series_history(demand: DataFrame) -> DataFrame:
    """One row per series: ``units`` of every month of the input, oldest first, its last known price, ``last_number``.

    Months without a row have 0 units, also those before a series began or after it ended.
    """
    numbered = demand.withColumn("_at", _month_number("year_month"))
    series = numbered.groupBy("drug_name", "territory_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_at", F.col("units_sold").cast("double")))).alias("_sold"),
        F.max_by("avg_unit_price", F.when(F.col("avg_unit_price").isNotNull(), F.col("_at"))).alias("last_unit_price"),
    )
    bounds = numbered.agg(F.min("_at").alias("_first"), F.max("_at").alias("last_number"))
    units = F.expr("transform(sequence(_first, last_number), m -> coalesce(_sold[m], 0D))")
    return attach_row(series, bounds).select("drug_name", "territory_id", units.alias("units"), "last_unit_price", "last_number")


def without_last(history: DataFrame, months: int) -> DataFrame:
    """The same series as they stood ``months`` earlier; those that had no units by then are left out."""
    earlier = F.slice("units", F.lit(1), F.greatest(F.size("units") - months, F.lit(0)))
    cut = history.withColumns({"units": earlier, "last_number": F.col("last_number") - months})
    return cut.where(F.exists("units", lambda u: u != 0))


def _features(units: str) -> dict[str, Column]:
    """Model inputs from the months in ``units``; a shorter history starts with months of 0 units."""
    padded = F.concat(F.array_repeat(F.lit(0.0), WINDOW), units)

    def mean(k: int) -> Column:
        return reduce(lambda a, b: a + b, (F.element_at(padded, -i) for i in range(1, k + 1))) / k

    return {
        "last_month": F.element_at(padded, -1),
        **{f"mean_{k}": mean(k) for k in MEANS},
        "year_ago": F.element_at(padded, -WINDOW),
    }


def _vectors(rows: DataFrame, units: str = "units") -> DataFrame:
    filled = rows.withColumns(_features(units))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled).drop(*FEATURES)


def fit_next_month(history: DataFrame) -> LinearRegressionModel | None:
    """Model of a month's units given the twelve before it, from every month of every series.

    Months without a full year before them are used only if there are no others.  None without any second month.
    """
    first = F.least(F.lit(WINDOW), F.size("units") - 1)
    months = history.where(F.size("units") > 1).select("units", F.explode(F.sequence(first, F.size("units") - 1)).alias("at"))
    before = F.slice("units", F.greatest(F.col("at") - WINDOW, F.lit(0)) + 1, F.least(F.col("at"), F.lit(WINDOW)))
    rows = _vectors(months.select(before.alias("units"), F.get("units", F.col("at")).alias("label"))).select("features", "label")
    if rows.isEmpty():
        return None
    return LinearRegression(regParam=1e-3, maxIter=50).fit(rows)


def forecast_ahead(model: LinearRegressionModel | None, history: DataFrame, months: int) -> DataFrame:
    """``drug_name``, ``territory_id``, ``year_month``, ``forecast_units`` for the ``months`` after the history.

    Without a model the last month is carried forward.  ``last_unit_price`` and the revenue at that price come with it.
    """
    rows = history
    for _ in range(months):
        if model is None:
            rows = rows.withColumn("prediction", F.element_at("units", -1))
        else:
            rows = model.transform(_vectors(rows)).drop("features")
        units = F.greatest(F.round("prediction"), F.lit(0.0))
        # Only the months that the next step looks at travel on, behind them those predicted so far.
        rows = rows.withColumn("units", F.concat(F.slice("units", F.greatest(F.size("units") - WINDOW - months, F.lit(0)) + 1, WINDOW + months), F.array(units)))
        rows = rows.drop("prediction")
    predicted = F.slice("units", -months, months)
    out = rows.select("drug_name", "territory_id", "last_unit_price", "last_number", F.posexplode(predicted).alias("step", "forecast"))
    units = F.col("forecast").cast("bigint")
    return out.select(
        "drug_name",
        "territory_id",
        _month_start(F.col("last_number") + F.col("step") + 1).alias("year_month"),
        units.alias("forecast_units"),
        "last_unit_price",
        F.round(units * F.col("last_unit_price"), 2).cast(MONEY).alias("forecast_revenue"),
    )


def backtest(history: DataFrame, months: int) -> DataFrame:
    """Error of forecasts for the last ``months`` known months, made from the months before them.

    One row per month: its forecasts, ``model_mae``, and ``mean_mae``, the error of predicting the mean
    monthly units of all series everywhere.  No rows if the history is too short.
    """
    earlier = without_last(history, months)
    mean = earlier.agg(F.avg(F.expr("aggregate(units, 0D, (a, u) -> a + u) / size(units)")).alias("_mean"))
    known = history.select("drug_name", "territory_id", "last_number", F.posexplode(F.slice(F.reverse("units"), 1, months)).alias("back", "actual"))
    known = known.select("drug_name", "territory_id", _month_start(F.col("last_number") - F.col("back")).alias("year_month"), "actual")
    forecasts = forecast_ahead(fit_next_month(earlier), earlier, months)
    both = attach_row(forecasts.join(known, ["drug_name", "territory_id", "year_month"]), mean)
    return both.groupBy("year_month").agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("_mean") - F.col("actual"))).alias("mean_mae"),
    )
