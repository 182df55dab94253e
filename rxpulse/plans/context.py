"""Per-run access to raw and cleaned tables, and the run's output folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.operators import cleaning
from rxpulse.sources.tables import RawTables


class CleanTables:
    """Cleaned views of one data folder's raw tables, built lazily.

    The cleaned DataFrames are plain lazy plans; a job that reuses one many
    times writes it out first (``rxpulse.storage.materialize``) instead of
    caching in executor memory, so a lost executor costs a re-read, not a
    recompute.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)

    @cached_property
    def pharma_sales(self) -> DataFrame:
        return cleaning.clean_sales(self.raw.pharma_sales)

    def sales_between(self, start, end) -> DataFrame:
        """Cleaned sales dated in [start, end), with the range also applied to the raw text.

        A valid sale date is exactly ``yyyy-MM-dd``, which orders like the date
        itself, so the same range on the raw text keeps every row the cleaned
        filter keeps.  That text predicate reaches the Parquet scan, where
        row-group statistics skip data outside the window; copies of a row share
        their text, so filtering before deduplication changes nothing.
        """
        raw = self.raw.pharma_sales
        text = F.col("sale_date")
        windowed = raw.where((text >= F.lit(start.isoformat())) & (text < F.lit(end.isoformat())))
        cleaned = cleaning.clean_sales(windowed)
        return cleaned.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))

    @cached_property
    def hcp_master(self) -> DataFrame:
        return cleaning.clean_hcps(self.raw.hcp_master)

    @cached_property
    def territories(self) -> DataFrame:
        return cleaning.clean_territories(self.raw.territories)

    @cached_property
    def rep_activity(self) -> DataFrame:
        return cleaning.clean_activity(self.raw.rep_activity)

    @cached_property
    def prescriptions(self) -> DataFrame:
        return cleaning.clean_prescriptions(self.raw.prescriptions)

    @cached_property
    def promotion_campaigns(self) -> DataFrame:
        return cleaning.clean_promotions(self.raw.promotion_campaigns)
