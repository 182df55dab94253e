"""External sales feeds: map alias column names onto the sales schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from rxpulse.sources.wide_sales import us_or_iso_date

log = logging.getLogger(__name__)

# Case-sensitive source names accepted for each sales column.
COLUMN_ALIASES = {
    "datum": "sale_date",
    "date": "sale_date",
    "Date": "sale_date",
    "product": "drug_name",
    "Product": "drug_name",
    "Drug": "drug_name",
    "quantity": "units_sold",
    "Quantity": "units_sold",
    "amount": "revenue",
    "Amount": "revenue",
    "Sales": "revenue",
    "region": "territory_id",
    "Region": "territory_id",
    "Territory": "territory_id",
}
REQUIRED = ["sale_date", "drug_name", "units_sold", "revenue"]
N_TERRITORIES = 20


def missing_required(df: DataFrame) -> list[str]:
    mapped = {COLUMN_ALIASES.get(c, c) for c in df.columns}
    return [c for c in REQUIRED if c not in mapped]


def standardize_columns(feed: DataFrame, n_territories: int = N_TERRITORIES) -> DataFrame:
    """Rename aliases, parse the date (unparseable as NULL), derive price and territory if absent.

    The territory of a feed without one is ``TER-nnn`` with nnn in 1..n chosen
    by a hash of the row's values, so a row always gets the same territory.
    """
    df = feed.toDF(*[COLUMN_ALIASES.get(c, c) for c in feed.columns])
    missing = missing_required(feed)
    if missing:
        log.warning("sales feed lacks required columns: %s", ", ".join(missing))
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("double" if c in ("units_sold", "revenue") else "string"))
    dtype = df.schema["sale_date"].dataType
    if isinstance(dtype, DateType):
        date = F.col("sale_date")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        date = F.to_date("sale_date")
    else:
        date = us_or_iso_date(F.col("sale_date").cast("string"))
    df = df.withColumn("sale_date", date)
    if "unit_price" not in df.columns:
        units = F.col("units_sold").cast("double")
        df = df.withColumn(
            "unit_price",
            F.round(F.col("revenue").cast("double") / F.when(units < 1, F.lit(1.0)).otherwise(units), 2),
        )
    if "territory_id" not in df.columns:
        h = F.pmod(F.xxhash64(*[F.col(c) for c in ["sale_date", "drug_name", "units_sold", "revenue"]]), F.lit(n_territories))
        df = df.withColumn("territory_id", F.concat(F.lit("TER-"), F.lpad((h + 1).cast("string"), 3, "0")))
    return df.select(
        "sale_date",
        "drug_name",
        F.col("units_sold").cast("double"),
        F.col("revenue").cast("double"),
        "territory_id",
        F.col("unit_price").cast("double"),
    )
