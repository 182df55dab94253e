"""Prescribing around rep contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import div_or_null

MONEY = "decimal(38,2)"


def contact_prescription_response(activity: DataFrame, rx: DataFrame, days: int = 30) -> DataFrame:
    """Prescriptions of touched prescribers in the ``days`` before and after each contact, per rep and activity type.

    The contact's own day is in neither window.  Prescriptions are summed per prescriber and day first and
    then read off a window over the prescriber's days, so no row is formed for a contact and a prescription.
    A prescription near several contacts counts for each of them.
    """
    daily = rx.groupBy("hcp_id", F.col("prescription_date").alias("day")).agg(
        F.count("*").alias("rx"), F.coalesce(F.sum("total_value"), F.lit(0)).cast(MONEY).alias("value")
    )
    contacts = activity.where(F.col("hcp_id").isNotNull())
    contacts = contacts.groupBy("hcp_id", F.col("activity_date").alias("day"), "rep_id", "activity_type").agg(
        F.count("*").alias("contacts")
    )
    events = daily.unionByName(contacts, allowMissingColumns=True).withColumn("_day", F.datediff("day", F.lit("1970-01-01").cast("date")))
    order = Window.partitionBy("hcp_id").orderBy("_day")
    before, after = order.rangeBetween(-days, -1), order.rangeBetween(1, days)
    near = events.select(
        "rep_id",
        "activity_type",
        "contacts",
        *(F.coalesce(F.sum("rx").over(w), F.lit(0)).alias(f"rx_{n}") for n, w in (("before", before), ("after", after))),
        *(F.coalesce(F.sum("value").over(w), F.lit(0)).alias(f"value_{n}") for n, w in (("before", before), ("after", after))),
    ).where(F.col("contacts").isNotNull())
    sums = near.groupBy("rep_id", "activity_type").agg(
        F.sum("contacts").alias("contacts"),
        *(F.sum(F.col(c) * F.col("contacts")).alias(c) for c in ("rx_before", "rx_after")),
        *(F.sum(F.col(c).cast("decimal(28,2)") * F.col("contacts").cast("decimal(9,0)")).cast(MONEY).alias(c) for c in ("value_before", "value_after")),
    )
    return sums.withColumn("rx_lift", div_or_null(F.col("rx_after") - F.col("rx_before"), "rx_before"))
