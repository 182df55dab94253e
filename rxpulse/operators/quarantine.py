"""Raw rows that cleaning drops, each with the first reason that fits it.

A row is a ``repeat`` if another copy stands for it, else it lacks a required
value (``missing_value``) or has no usable date (``bad_date``).  Rows that
cleaning keeps have no reason, so kept and rejected rows add up to the raw ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import iso_date
from rxpulse.operators.cleaning import ACTIVITY_SOURCE_COLUMNS, SALES_SOURCE_COLUMNS


@dataclass(frozen=True)
class Rule:
    """What makes two rows one record, which of them stands for it, and what it needs."""

    record: list[str]
    first: str
    required: list[str]
    date: str | None = None


RULES = {
    "pharma_sales": Rule(SALES_SOURCE_COLUMNS, "loaded_at", ["drug_name", "revenue"], "sale_date"),
    "hcp_master": Rule(["hcp_id"], "line_no", []),
    "territories": Rule(["territory_id"], "line_no", []),
    "rep_activity": Rule(ACTIVITY_SOURCE_COLUMNS, "line_no", ["rep_id"], "activity_date"),
    "prescriptions": Rule(["prescription_id"], "line_no", ["hcp_id", "drug_name"], "prescription_date"),
}


def with_reason(raw: DataFrame, rule: Rule) -> DataFrame:
    """``raw`` with a column ``reason``, NULL for rows that cleaning keeps.

    One shuffle brings the copies of a record together and so decides kept and rejected rows alike.
    """
    copies = Window.partitionBy(*rule.record).orderBy(F.col(rule.first).asc_nulls_last())
    reason = F.when(F.row_number().over(copies) > 1, "repeat")
    for column in rule.required:
        reason = reason.when(F.col(column).isNull(), "missing_value")
    if rule.date:
        reason = reason.when(iso_date(rule.date).isNull(), "bad_date")
    return raw.withColumn("reason", reason)


def rejected_rows(raw: DataFrame, rule: Rule) -> DataFrame:
    """The rows that cleaning drops, values unchanged, with their ``reason``."""
    return with_reason(raw, rule).where(F.col("reason").isNotNull())
