"""Sales on two time axes: when they happened and when they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import div_or_null
from rxpulse.operators.cleaning import SALES_SOURCE_COLUMNS, clean_sales_rows

MONEY = "decimal(38,2)"


def late_sales_restatement(raw_sales: DataFrame) -> DataFrame:
    """Revenue of each sale month by the month it arrived in, and the share known by then.

    A record arrives with the earliest of its equal deliveries, so a repeated delivery changes nothing.
    """
    records = raw_sales.groupBy(*SALES_SOURCE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    sales = clean_sales_rows(records, "loaded_at")
    months = sales.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), F.trunc(F.col("loaded_at").cast("date"), "month").alias("arrival_month")
    ).agg(F.count("*").alias("transactions"), F.sum("revenue").cast(MONEY).alias("revenue"))
    of_month = Window.partitionBy("sale_month")
    to_date = F.sum("revenue").over(of_month.orderBy("arrival_month")).cast(MONEY)
    return months.select(
        "sale_month",
        "arrival_month",
        F.months_between("arrival_month", "sale_month").cast("int").alias("lag_months"),
        "transactions",
        "revenue",
        to_date.alias("revenue_to_date"),
        div_or_null(to_date, F.sum("revenue").over(of_month)).alias("share_to_date"),
    )
