"""Segmentation and forecasting: brute-force checks, laws and small cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def _points(spark, x, lab):
    rows = [(float(a), float(b), int(c)) for (a, b), c in zip(x, lab)]
    return spark.createDataFrame(rows, "z_a double, z_b double, cluster int")


SEGMENT_SQL = {
    "segment_measures": """
        SELECT segment, count(DISTINCT hcp_id) AS hcp_count, avg(CAST(frequency AS DOUBLE)) AS avg_frequency,
               avg(CAST(recency AS DOUBLE)) AS avg_recency, avg(CAST(monetary AS DOUBLE)) AS avg_monetary,
               COALESCE(CAST(sum(monetary) AS DOUBLE) / NULLIF(CAST((SELECT sum(monetary) FROM seg) AS DOUBLE), 0), 0.0)
                   AS revenue_contribution
        FROM seg GROUP BY segment""",
    "segment_spotlight": """
        SELECT territory_id,
               count(DISTINCT hcp_id) FILTER (WHERE segment = 'Champions') AS champions_count,
               count(DISTINCT hcp_id) FILTER (WHERE segment = 'At Risk') AS at_risk_count,
               COALESCE(CAST(COALESCE(sum(monetary) FILTER (WHERE segment = 'Champions'), 0) AS DOUBLE)
                        / NULLIF(CAST((SELECT sum(monetary) FROM seg) AS DOUBLE), 0), 0.0) AS champion_revenue_share,
               COALESCE(CAST(count(DISTINCT hcp_id) FILTER (WHERE segment = 'At Risk') AS DOUBLE)
                        / NULLIF(count(DISTINCT hcp_id), 0), 0.0) AS at_risk_hcp_share
        FROM seg GROUP BY territory_id""",
}


@pytest.mark.parametrize("name", sorted(SEGMENT_SQL))
def test_segment_measures_match_sql_given_segments(spark, sf001, name):
    import duckdb

    from rxpulse.operators import measures
    from rxpulse.plans import models
    from tests.helpers import _norm

    run = models.run_segmentation(spark, sf001)
    segs = run.hcp_segments
    def order(row):
        return tuple((v is not None, str(v)) for v in row)

    got = sorted((tuple(_norm(v) for v in r) for r in getattr(measures, name)(segs).collect()), key=order)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW seg AS SELECT * FROM read_parquet('{run.out_dir}/hcp_segments/*.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(SEGMENT_SQL[name]).fetchall()), key=order)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(x, float) else x == y


def test_segmentation_laws(spark, sf001):
    from rxpulse.plans import models

    run = models.run_segmentation(spark, sf001)
    segs = run.hcp_segments.toPandas()
    assert set(segs["segment"]) == {"Champions", "Loyal HCPs", "High Potential", "At Risk", "Low Value"}
    assert segs["hcp_id"].is_unique
    summary = spark.read.parquet(run.out_dir + "/segment_summary").toPandas()
    assert summary["hcp_count"].sum() == len(segs)
    assert abs(summary["hcp_pct"].sum() - 100) < 0.05 and abs(summary["revenue_contribution_pct"].sum() - 100) < 0.05
    # segment follows from the cluster by the value rule
    assert segs.groupby("cluster")["segment"].nunique().max() == 1
    metrics = spark.read.json(run.out_dir + "/metrics").first()
    assert -1 <= metrics.silhouette <= 1 and metrics.k == 5


def test_finished_runs_are_reused_while_inputs_are_unchanged(spark, sf0001):
    import os
    import shutil
    import tempfile

    from rxpulse.plans import models

    first = models.run_segmentation(spark, sf0001)
    assert models.run_segmentation(spark, sf0001).out_dir == first.out_dir
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ["prescriptions", "hcp_master"]:
        shutil.copy(os.path.join(sf0001, f"{t}.parquet"), os.path.join(copy, f"{t}.parquet"))
    other = models.run_segmentation(spark, copy)
    assert other.out_dir != first.out_dir
    again = models.run_segmentation(spark, copy)
    assert again.out_dir == other.out_dir
    os.utime(os.path.join(copy, "hcp_master.parquet"), (1, 1))  # the input changed: fit again
    assert models.run_segmentation(spark, copy).out_dir != other.out_dir
