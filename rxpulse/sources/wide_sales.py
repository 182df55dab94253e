"""Wide daily sales by drug class: melt to long sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import iso_date

# Drug-class columns of the wide outlet table (ATC codes).
ATC_CLASSES = ["M01AB", "M01AE", "N02BA", "N02BE", "N05B", "N05C", "R03", "R06"]
WIDE_TERRITORY = "KAGGLE-MONTHLY"


def us_or_iso_date(c) -> F.Column:
    """Date from ``yyyy-MM-dd`` or ``M/d/yyyy`` text that names a real day, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    us = F.when(col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(col, "M/d/yyyy"))
    return F.coalesce(iso_date(col), us)


def unpivot_sales(wide: DataFrame, classes=ATC_CLASSES, territory: str = WIDE_TERRITORY) -> DataFrame:
    """One long row per (kept day, drug class): units as given, price 1, revenue = units clipped at 0."""
    dated = wide.withColumn("sale_date", us_or_iso_date("datum")).where(F.col("sale_date").isNotNull())
    long = dated.unpivot("sale_date", list(classes), "drug_name", "units_sold")
    u = F.col("units_sold").cast("double")
    return long.select(
        "sale_date",
        "drug_name",
        F.lit(territory).alias("territory_id"),
        u.alias("units_sold"),
        F.lit(1.0).alias("unit_price"),
        F.when(u < 0, F.lit(0.0)).otherwise(u).alias("revenue"),
    )
