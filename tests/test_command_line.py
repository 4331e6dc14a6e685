"""The command-line runner lists and runs reports."""

from __future__ import annotations

from orderlens.__main__ import main
from tests.conftest import data_dir


def test_list_names_every_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "revenue_by_category" in names and "incremental_fact_refresh" not in names
    assert len(names) >= 70


def test_run_one_report(spark, capsys):
    main(["revenue_by_year", data_dir("sf0.001"), "--show", "5"])
    out = capsys.readouterr().out
    assert "total_revenue" in out and "2022" in out
