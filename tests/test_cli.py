"""The command-line runner lists reports and writes a report's result."""

from __future__ import annotations

import os
import tempfile

from rxpulse.__main__ import main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "quota_attainment" in out and "clean_sales" in out


def test_write_report(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "scorecard")
    assert main(["sales_scorecard", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_every_report_says_what_it_returns():
    from rxpulse.__main__ import reports

    missing = [name for name, fn in reports().items() if not (fn.__doc__ or "").strip()]
    assert not missing
