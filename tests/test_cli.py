"""The command-line entry lists reports and writes one as CSV."""

from __future__ import annotations

import os

from closebook.__main__ import main, report_functions


def test_list_and_csv(spark, sf001, scratch_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "variance_ranking" in listed and listed == sorted(report_functions())
    out = os.path.join(scratch_dir, "rows")
    assert main(["table_row_counts", sf001, "--csv", out]) == 0
    assert "12 rows written" in capsys.readouterr().out
    assert spark.read.option("header", True).csv(out).count() == 12
