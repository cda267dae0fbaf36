"""Every report that has an independent SQL statement must agree with it."""

from __future__ import annotations

import os

import pytest

from closebook.operators.report_sql import report_sql, report_names
from closebook.plans import monthly_review
from tests.compare import assert_same_rows, duckdb_result

ORDERED = {"pnl_scenario_comparison", "variance_ranking", "arr_trend", "customer_concentration",
           "project_margin_exceptions", "headcount_trend", "ar_aging_summary",
           "past_due_customers", "table_row_counts", "close_controls", "source_audit_report", "load_finance_sources"}


FOLDERS = os.environ.get("SQL_TEST_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", report_names())
def test_report_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(monthly_review, name)(spark, path)
    columns, rows = duckdb_result(path, report_sql(name))
    assert_same_rows(df, columns, rows, ordered=name in ORDERED)
