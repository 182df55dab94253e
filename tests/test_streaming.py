"""Streaming jobs survive stops and restarts, dedupe across batches and
equal their batch reports once every file has arrived."""

from __future__ import annotations

import os
import tempfile

from rxpulse.operators import cleaning, features, kpis
from rxpulse.sources.tables import read_raw
from rxpulse.streaming import activity, common, hcp_merge, sales
from rxpulse.streaming.common import file_stream


def _stage(df, folder, order, parts):
    """Write ``df`` as ``parts`` arrival files, ordered by ``order``."""
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_load_restarts_without_loss_or_duplicates(spark, sf0001):
    raw = read_raw(spark, sf0001, "pharma_sales")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged, landing = os.path.join(base, "staged"), os.path.join(base, "landing")
    names = _stage(raw.unionAll(raw.limit(50)), staged, "loaded_at", 6)  # copies arrive in different batches
    os.makedirs(landing)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for i, name in enumerate(names):
        os.link(os.path.join(staged, name), os.path.join(landing, name))
        if i in (2, len(names) - 1):  # stop after three files, restart after the rest
            result = sales.incremental_sales_load(file_stream(spark, landing, "pharma_sales", 1), out, ckpt)
    # a further restart with nothing new changes nothing
    result = sales.incremental_sales_load(file_stream(spark, landing, "pharma_sales", 1), out, ckpt)
    assert _same(result, cleaning.clean_sales(raw))


def test_monthly_demand_stream_equals_batch(spark, odd):
    raw = read_raw(spark, odd, "pharma_sales")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    _stage(raw, landing, "loaded_at", 5)
    got = sales.sales_stream_monthly_demand(file_stream(spark, landing, "pharma_sales", 2), os.path.join(base, "out"), os.path.join(base, "ck"))
    assert _same(got, features.monthly_demand(cleaning.clean_sales(raw)))


def test_rep_counts_stream_equals_batch(spark, odd):
    raw = read_raw(spark, odd, "rep_activity")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    _stage(raw, landing, "loaded_at", 5)
    got = activity.activity_stream_rep_counts(file_stream(spark, landing, "rep_activity", 2), os.path.join(base, "out"), os.path.join(base, "ck"))
    assert _same(got, kpis.rep_productivity(cleaning.clean_activity(raw)))


def test_hcp_merge_first_wins_under_replay(spark, odd):
    raw = read_raw(spark, odd, "hcp_master")
    dim = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dim")
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    # later rows first, then earlier ones, then a replay of the first batch
    hcp_merge.merge_batch(halves[1], dim, 0)
    hcp_merge.merge_batch(halves[0], dim, 1)
    hcp_merge.merge_batch(halves[1], dim, 2)
    hcp_merge.merge_batch(halves[0], dim, 1)
    assert _same(hcp_merge.read_dimension(spark, dim), cleaning.clean_hcps(raw))


def test_hcp_merge_goes_on_after_a_lost_checkpoint(spark, odd):
    raw = read_raw(spark, odd, "hcp_master")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = os.path.join(base, "dim")
    for i, half in enumerate(raw.randomSplit([0.5, 0.5], seed=3)):
        _stage(half, f"{base}/landing{i}", "line_no", 2)
        merged = hcp_merge.hcp_master_merge(file_stream(spark, f"{base}/landing{i}", "hcp_master", 1), dim, f"{base}/checkpoint{i}")
    assert _same(merged, cleaning.clean_hcps(raw))


def test_demand_log_starts_anew_with_its_checkpoint_and_is_compacted(spark, sf0001, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    raw = read_raw(spark, sf0001, "pharma_sales").where("crc32(drug_name) % 7 = 0")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(base, "out")
    _stage(raw, f"{base}/all", "loaded_at", 5)
    sales.sales_stream_monthly_demand(file_stream(spark, f"{base}/all", "pharma_sales", 1), out, f"{base}/first")
    (run,) = os.listdir(out + "/updates")
    assert {"snapshot=1", "snapshot=3"} <= set(os.listdir(f"{out}/updates/{run}"))
    assert _same(sales.read_monthly_demand(spark, out), features.monthly_demand(cleaning.clean_sales(raw)))
    fewer = spark.read.parquet(sorted(f"{base}/all/{f}" for f in os.listdir(f"{base}/all") if f.endswith(".parquet"))[0])
    _stage(fewer, f"{base}/fewer", "loaded_at", 1)
    again = sales.sales_stream_monthly_demand(file_stream(spark, f"{base}/fewer", "pharma_sales", 1), out, f"{base}/second")
    assert _same(again, features.monthly_demand(cleaning.clean_sales(fewer)))
