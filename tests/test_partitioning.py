"""Reports give the same rows whatever the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest

from closebook.plans import monthly_review

REPORTS = ["customer_ttm", "variance_ytd", "mrr_movements", "monthly_tie_out", "sample_rows",
           "source_audit_report", "past_due_customers", "customer_cohort_retention"]


def _rows(df):
    return sorted((tuple(str(v) for v in row) for row in df.collect()))


@pytest.mark.parametrize("name", REPORTS)
def test_same_rows_with_3_and_11_shuffle_partitions(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(_rows(getattr(monthly_review, name)(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bridge_from_balances_foots_and_rolls_forward(spark, data_root, folder):
    rows = {r["month_start"]: r for r in
            monthly_review.arr_bridge_from_balances(spark, os.path.join(data_root, folder)).collect()}
    months = sorted(rows)
    for month in months:
        r = rows[month]
        assert r["ending_arr_usd"] == (r["opening_arr_usd"] + r["new_arr_usd"] + r["expansion_arr_usd"]
                                       - r["contraction_arr_usd"] - r["churn_arr_usd"])
    for previous, month in zip(months, months[1:]):
        assert rows[month]["opening_arr_usd"] == rows[previous]["ending_arr_usd"]
