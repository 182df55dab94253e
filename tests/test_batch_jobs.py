"""Batch jobs that write tables: cleaning all tables, KPI tables, the
warehouse load and reconciliation, and the resumable nightly run."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from rxpulse.plans import batch


def test_clean_raw_tables_reports_and_skips_missing(spark, sf0001):
    partial = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ["territories", "promotion_campaigns"]:
        os.symlink(os.path.join(sf0001, f"{t}.parquet"), os.path.join(partial, f"{t}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = {r.table_name: r for r in batch.clean_raw_tables(spark, partial, out).collect()}
    assert set(rep) == {"territories", "promotion_campaigns"}
    assert rep["promotion_campaigns"].rows_in == rep["promotion_campaigns"].rows_out
    assert spark.read.parquet(os.path.join(out, "territories")).count() == rep["territories"].rows_out


def test_reconcile_after_replace_load_all_match(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = batch.reconcile_loaded_counts(spark, sf0001, out).collect()
    assert len(rows) == 7 and all(r.status == "MATCH" for r in rows)


def test_kpi_invariants_agree_with_reports(spark, sf0001):
    from pyspark.sql import functions as F

    from rxpulse.plans import jobs

    rules = {r.rule_name: r for r in jobs.kpi_invariants(spark, sf0001).collect()}
    assert len(rules) == 7
    brand_total = jobs.brand_share(spark, sf0001).agg(F.sum("revenue_share_pct")).first()[0]
    assert rules["brand_share_total"].observed == brand_total
    assert rules["segment_count"].observed == 5.0 and rules["segment_count"].passed
    assert rules["channel_increment_gap"].observed == 0.0 and rules["channel_increment_gap"].passed
